"""Tests comparing the linear model on bundled k-mer counts with MLlib, using synthetic sequences."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression

from seqlake.kernels import bundles, descent, kmers
from seqlake.operators import linear
from seqlake.operators.classifiers import LOGISTIC_REGRESSION, Classifier, Experiment
from seqlake.plans import models
from seqlake.runtime import create_local_df
from tests.support import mutate_sequence, random_sequence


@pytest.fixture(scope="module")
def experiment(spark):
    rng = random.Random(21)
    base_seqs = [random_sequence(rng, 300) for _ in range(5)]
    seqs = [
        mutate_sequence(rng, base_seqs[i % 5], 6) + "A" * (6 + i) for i in range(150)
    ]
    rows = [
        (i, 1 + i % 2, "abcab"[i % 5 if i % 7 else 0], split, seq)
        for i, seq in enumerate([*seqs, "", "NNNNNNNN", seqs[0]])
        for split in ("train", "test")
    ]
    schema = "accession int, segment int, actual string, side string, seq string"
    return Experiment.prepare(create_local_df(spark, rows, schema).coalesce(2), k=6)


@pytest.fixture(scope="module")
def by_mllib(experiment):
    estimator = LogisticRegression(family="multinomial", regParam=0.01, maxIter=12)
    model = estimator.fit(experiment._vectors(experiment.train))
    return Classifier(
        LOGISTIC_REGRESSION, experiment.vocabulary, experiment.class_sizes, model
    )


def probabilities(classifier, df):
    scored = classifier.score(df).select("accession", "scores.probability")
    return [row.probability for row in sorted(scored.collect())]


@pytest.mark.parametrize("is_large", [False, True])
def test_high_dimensional_model_matches_mllib_without_building_vectors(
    experiment, by_mllib, lake, monkeypatch, is_large
):
    monkeypatch.delattr(Experiment, "_vectors")
    if is_large:
        monkeypatch.setattr(linear, "_TASK_WINDOWS_PER_FEATURE", 10)
        monkeypatch.setattr(linear, "_MAX_COLLECTED_BYTES", 0)
        monkeypatch.setattr(linear, "_PART_VALUES", 1000)
        monkeypatch.setattr(descent, "_MAX_DOUBLE_PARAMETERS", 0)
    trained = experiment.fit(LOGISTIC_REGRESSION, max_iterations=12)
    tolerance = 1e-4 if is_large else 1e-8
    np.testing.assert_allclose(trained.losses, by_mllib.losses, rtol=tolerance)
    np.testing.assert_allclose(
        trained.coefficients, by_mllib.coefficients, atol=tolerance
    )
    models.save_classifier(lake, "wide", trained)
    actual = probabilities(models.load_classifier(lake, "wide"), experiment.test)
    np.testing.assert_allclose(
        actual, probabilities(by_mllib, experiment.test), atol=tolerance
    )
    assert actual[0] == actual[-1]


@pytest.mark.parametrize("kept", [slice(None), slice(1, 2)])
def test_bundled_matrix_products_match_dense_products(kept):
    rng = random.Random(22)
    np_rng = np.random.default_rng(22)
    base_seq = random_sequence(rng, 200)
    groups = [
        [mutate_sequence(rng, base_seq, 2) for _ in range(64)],
        ["", "NNNN"],
        ["A" * 900, base_seq],
    ]
    matrices = [kmers.count(pa.array(group), 4) for group in groups[kept]]
    row_counts = [matrix.height for matrix in matrices]
    dense = [np.zeros((num_rows, 256)) for num_rows in row_counts]
    for block, matrix in zip(dense, matrices):
        block[matrix.rows, matrix.columns] = matrix.counts
    dense = np.vstack(dense)
    stacked = bundles.StackedBlocks(list(map(bundles.bundle, matrices)), row_counts)
    coefficients = np_rng.random((3, 256))
    factors = np_rng.random((3, len(dense)))
    np.testing.assert_allclose(stacked.times(coefficients), coefficients @ dense.T)
    stacked.add_to(totals := np.zeros((3, 256)), factors)
    np.testing.assert_allclose(totals, factors @ dense)
    stacked.add_to(sum_squares := np.zeros((3, 256)), factors, power=2)
    np.testing.assert_allclose(sum_squares, factors @ dense**2)


def test_fit_scans_training_data_once(spark, experiment, monkeypatch):
    monkeypatch.setattr(linear, "_TASK_WINDOWS_PER_FEATURE", 10)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = experiment.train.mapInArrow(count_rows, experiment.train.schema)
    replace(experiment, train=instrumented_df).fit(
        LOGISTIC_REGRESSION, max_iterations=1
    )
    assert rows_read.value == experiment.train_rows
