"""Tests for the sparse-vector random forest against a reference traversal over dense vectors."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from seqlake.kernels import trees
from seqlake.operators.features import Vocabulary
from seqlake.operators.forest import MAX_DEPTH, TREES, Forest
from seqlake.runtime import create_local_df
from tests.support import random_sequence


def test_node_counts_and_probabilities_match_reference_traversal(spark):
    rng = random.Random(12)
    rows = [(f"A{i}", i % 3, random_sequence(rng, i)) for i in range(90)]
    train_df = create_local_df(spark, rows, "accession string, label int, seq string")
    vocabulary = Vocabulary.fit(train_df, k=4)
    forest = Forest.fit(train_df, vocabulary, classes=3, seed=42)
    seed_col = xxhash64(lit(42), "accession")
    predictions = train_df.select(
        "label", seed_col, vocabulary.tf_idf(), forest.probabilities()
    ).collect()
    (feature, threshold, child), expected_counts = forest.nodes, np.zeros_like(
        forest.sizes
    )
    for label, seed, vector, probabilities in predictions:
        values, tree_probabilities = vector.toArray(), []
        for node, sample_weight in enumerate(
            trees.bootstrap_counts(np.array([seed]), TREES)[0]
        ):
            path = [node]
            while child[node] != node:
                node = child[node] + (values[feature[node]] > threshold[node])
                path.append(node)
            assert len(path) <= MAX_DEPTH + 1
            expected_counts[path, label] += sample_weight
            tree_probabilities.append(forest.sizes[node] / forest.sizes[node].sum())
        np.testing.assert_allclose(probabilities, np.mean(tree_probabilities, axis=0))
    np.testing.assert_array_equal(forest.sizes, expected_counts)
    assert expected_counts[:TREES].sum() == pytest.approx(TREES * len(rows), rel=0.05)


def test_best_split_minimizes_impurity_and_requires_positive_gain():
    histogram = np.zeros((2, 4, 2), np.int64)
    class_counts = np.array([4, 4])
    histogram[0, 1] = 2, 2
    assert trees.find_best_split(histogram, class_counts) is None
    histogram[1, 1:] = (3, 0), (0, 1), (0, 3)
    candidate, split_bin, right_counts = trees.find_best_split(histogram, class_counts)
    assert (candidate, split_bin, list(right_counts)) == (1, 1, [0, 4])


def test_batched_key_counts_match_bincount(monkeypatch):
    monkeypatch.setattr(trees, "_KEYS_AT_ONCE", 50)
    batches = np.random.default_rng(1).integers(80, size=(41, 7))
    totals = np.zeros(80, int)
    for keys, counts in trees.iter_key_counts(batches):
        totals[keys] += counts
    assert list(totals) == list(np.bincount(batches.ravel(), minlength=80))


def test_row_batch_handles_unsorted_and_highly_repeated_windows():
    batch = trees.RowBatch(
        idf=np.array([1.0, 2.0, 3.0]), place=np.array([2, 0, 1]), window=2
    )
    windows = [(0, 2), (0, -1), (0, 0), (0, 2), *[(1, 1)] * 70_000]
    batch.load(*np.transpose(windows), norms=np.array([2.0, 4.0, 0.0]))
    actual = batch.within(rows=np.array([0, 1, 2]), starts=np.array([1, 2, 0]))
    assert list(zip(*actual)) == [(0, 0, 2, 3.0), (0, 1, 0, 0.5), (1, 1, 1, 35_000.0)]
