"""Tests for memory and data transfer costs of large-vocabulary training, using synthetic sequences."""

import random

import pytest

from seqlake.operators.features import Vocabulary
from seqlake.queries import learning
from tests.support import mutate_sequence, rows_to_dicts, random_sequence, write_tables


@pytest.fixture
def archive(tmp_path, monkeypatch):
    """Write four sequence families and disable MLlib vectors, which cost 12 bytes per base."""
    monkeypatch.delattr(Vocabulary, "tf_idf")
    rng = random.Random(23)
    label_pairs = [
        (segment, subtype) for segment in (1, 4) for subtype in ("H1N1", "H5N2")
    ]
    base_records = [(*labels, random_sequence(rng, 200)) for labels in label_pairs]
    rows = [
        (f"A{i}", segment, subtype, mutate_sequence(rng, base_seq, 1))
        for i, (segment, subtype, base_seq) in enumerate(base_records * 15)
    ]
    table = rows_to_dicts(("accession", "segment", "subtype", "seq"), *rows)
    return write_tables(tmp_path, {"curated_sequences": table})


def test_markers_are_found_without_cached_vectors(spark, archive):
    markers = learning.segment_marker_kmers(spark, archive).collect()
    assert len(markers) == 40 and all(
        row.share_inside > row.share_outside for row in markers
    )


def test_loss_curve_is_computed_without_cached_vectors(spark, archive):
    losses = [
        row.loss
        for row in sorted(learning.training_convergence(spark, archive).collect())
    ]
    assert losses == sorted(losses, reverse=True) and 0 < losses[-1] < losses[0] / 100


def test_subtype_classifier_trains_and_scores_without_cached_vectors(spark, archive):
    rows = learning.subtype_from_surface_genes(spark, archive).collect()
    assert rows and all(
        row.predicted == row.actual and row.confidence > 0.9 for row in rows
    )
