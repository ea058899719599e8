"""Tests for the linear model's per-task memory usage outside Spark's cache."""

import random
from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegression

from seqlake.operators.features import Vocabulary
from seqlake.queries import learning
from tests.support import rows_to_dicts, random_sequence, write_tables


class FitStarted(Exception):
    """Raised to abort a job at its first fit call and report the configured block size."""


@pytest.fixture
def large_archive(spark, tmp_path, monkeypatch):
    """Write a small synthetic archive and patch its vocabulary to report 100 million k-mers per core."""
    rng = random.Random(17)
    original_fit = Vocabulary.fit
    prefix = random_sequence(rng, 60)
    total_kmers = spark.sparkContext.defaultParallelism * 10**8
    rows = [(f"A{i}", 1 + i % 2, prefix + random_sequence(rng, 20)) for i in range(20)]

    def fit_with_scaled_counts(sequences, k):
        vocab = original_fit(sequences, k)
        return replace(
            vocab,
            occurrences=vocab.occurrences * total_kmers // vocab.occurrences.sum(),
        )

    monkeypatch.setattr(Vocabulary, "fit", fit_with_scaled_counts)
    table = rows_to_dicts(("accession", "segment", "seq"), *rows)
    return write_tables(tmp_path, {"curated_sequences": table})


@pytest.mark.parametrize(
    "query",
    [
        learning.segment_logistic_regression,
        learning.segment_marker_kmers,
        learning.training_convergence,
    ],
)
def test_spilled_blocks_use_at_most_300_mb_per_task(
    spark, large_archive, monkeypatch, query
):
    def abort_fit(estimator, _):
        raise FitStarted(estimator.getMaxBlockSizeInMB())

    monkeypatch.setattr(LogisticRegression, "fit", abort_fit)
    with pytest.raises(FitStarted) as exc_info:
        query(spark, large_archive)
    retained_blocks = int(spark.conf.get("spark.serializer.objectStreamReset"))
    assert 0 < retained_blocks * exc_info.value.args[0] <= 300
