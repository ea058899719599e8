"""Tests comparing Naive Bayes fitted on per-partition class means with a fit on all rows."""

import random

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.sql.functions import col

from seqlake.operators.classifiers import NAIVE_BAYES, Experiment
from seqlake.runtime import create_local_df
from tests.support import random_sequence


def test_fit_on_per_partition_class_means_matches_full_fit(spark, monkeypatch):
    rng = random.Random(18)
    original_fit = NaiveBayes.fit
    row_counts = []
    rows = [
        (rng.choice("0012"), "train", random_sequence(rng, 7 * n)) for n in range(200)
    ]
    df = create_local_df(
        spark, rows, "actual string, side string, seq string"
    ).coalesce(2)
    experiment = Experiment.prepare(df, k=4)
    label = col("actual").cast("double")
    features = experiment.vocabulary.tf_idf()
    expected = NaiveBayes().fit(df.withColumns({"label": label, "features": features}))

    def spy_fit(estimator, vectors):
        row_counts.append(vectors.count())
        return original_fit(estimator, vectors)

    monkeypatch.setattr(NaiveBayes, "fit", spy_fit)
    model = experiment.fit(NAIVE_BAYES).model
    assert row_counts == [6]
    np.testing.assert_allclose(model.pi.toArray(), expected.pi.toArray(), rtol=1e-12)
    np.testing.assert_allclose(
        model.theta.toArray(), expected.theta.toArray(), rtol=1e-12
    )
