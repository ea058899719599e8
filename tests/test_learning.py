"""Tests for sampling, classifiers and training jobs, evaluated on held-out strains."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import avg, col, when

from seqlake import cli
from seqlake.errors import IntegrityError
from seqlake.operators import classifiers, evaluation, splits
from seqlake.operators.classifiers import Experiment
from seqlake.plans import landing, layout, models, silver
from seqlake.queries import learning, learning_sql
from seqlake.runtime import create_local_df
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import LAKE_SETTING, Lake
from tests.support import (
    assert_same_rows,
    reference_kmer_counts,
    read_table,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def sequences(spark, small_dir):
    return read_input(spark, small_dir, "curated_sequences")


@pytest.fixture(scope="module")
def segment_rows(sequences):
    return classifiers.select_task_rows(
        classifiers.build_labelled_examples(sequences), classifiers.SEGMENT_TASK
    )


def accuracy(predictions, label_col):
    return predictions.agg(
        avg((col("predicted") == col(label_col)).cast("int"))
    ).first()[0]


def held_out(data_dir):
    _, split_rows = run_sql(data_dir, learning_sql.STRAIN_SPLIT)
    return {(accession,) for accession, _, _, split in split_rows if split == "test"}


@pytest.fixture(scope="module")
def trained_lake(spark, medium_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("trained")))
    landing.import_tables(lake, medium_dir)
    silver.build_clean_table(lake)
    silver.initialize_archive(lake, read_input(spark, medium_dir, "curated_sequences"))
    cli.main(["train", "--lake", lake.root.path])
    return lake


def test_sampled_random_forest_uses_all_features_and_scores_all_rows(segment_rows):
    experiment = Experiment.prepare(segment_rows)
    forest = experiment.fit(
        classifiers.RANDOM_FOREST, max_rows=experiment.train_rows // 2
    )
    assert forest.model.numFeatures == len(experiment.vocabulary) > 20_000
    scored = forest.predict(experiment.test).dropna(subset="predicted")
    assert scored.count() == experiment.test.count()


@pytest.mark.parametrize(
    ("query", "actual", "least"),
    [
        (learning.segment_logistic_regression, "segment", 0.95),
        (learning.segment_random_forest, "segment", 0.9),
        (learning.subtype_from_surface_genes, "actual", 0.7),
        (learning.find_reassortant_candidates, "actual", 0.65),
    ],
)
def test_held_out_accuracy(spark, medium_dir, query, actual, least):
    predictions = query(spark, medium_dir)
    assert accuracy(predictions, actual) >= least
    assert set(collect_sorted_rows(predictions, "accession")) <= held_out(medium_dir)
    assert predictions.filter(~col("confidence").between(1 / 21, 1)).isEmpty()


def test_logistic_regression_input_has_bounded_partitions_and_is_not_cached(
    segment_rows, monkeypatch
):
    experiment = Experiment.prepare(segment_rows, k=4)
    cores = segment_rows.sparkSession.sparkContext.defaultParallelism
    total_kmers = int(experiment.vocabulary.occurrences.sum())
    monkeypatch.setattr(classifiers, "_MAX_TASK_WINDOWS", total_kmers // (2 * cores))
    monkeypatch.setattr(LogisticRegression, "fit", lambda _, df: (df, df.is_cached))
    vectors, is_cached = experiment.fit(classifiers.LOGISTIC_REGRESSION).model
    assert not is_cached and vectors.rdd.getNumPartitions() >= 2 * cores
    assert vectors.count() == experiment.train_rows


def test_held_out_labels_do_not_leak_into_predictions(segment_rows):
    def fit_predict(df):
        experiment = Experiment.prepare(df, k=5)
        predictions = experiment.fit(classifiers.NAIVE_BAYES).predict(experiment.test)
        return predictions.select("accession", "predicted", "confidence")

    corrupted_label = when(col("side") == splits.TEST, "4").otherwise(col("actual"))
    relabelled = segment_rows.withColumn("actual", corrupted_label)
    assert_same_rows(
        fit_predict(relabelled), collect_sorted_rows(fit_predict(segment_rows))
    )


@pytest.mark.parametrize("algorithm", classifiers.ALGORITHMS)
def test_save_and_load_preserves_predictions(lake, segment_rows, algorithm):
    experiment = Experiment.prepare(segment_rows, k=3)
    trained = experiment.fit(algorithm)
    models.save_classifier(lake, "segment", trained)
    loaded = models.load_classifier(lake, "segment")
    expected = collect_sorted_rows(trained.predict(experiment.test).drop("scores"))
    assert_same_rows(
        loaded.predict(experiment.test.repartition(3)).drop("scores"), expected
    )


@pytest.mark.parametrize(
    ("kept", "guess"), [("segment = 4", ("4", 1.0)), ("false", (None, None))]
)
def test_training_handles_single_class_or_empty_input(lake, segment_rows, kept, guess):
    trained = Experiment.prepare(segment_rows.filter(kept)).fit(
        classifiers.RANDOM_FOREST
    )
    models.save_classifier(lake, "poor", trained)
    predictions = models.load_classifier(lake, "poor").predict(segment_rows)
    assert set(collect_sorted_rows(predictions, "predicted", "confidence")) == {guess}


def test_model_selection_saves_best_model_per_task(trained_lake):
    lake = trained_lake
    results = lake.table(layout.MODEL_METRICS).read().collect()
    assert len(results) == 9
    for task, min_accuracy in {
        "segment": 0.9,
        "subtype_surface": 0.7,
        "subtype_internal": 0.65,
    }.items():
        task_results = [row for row in results if row.task == task]
        (best,) = (row for row in task_results if row.is_best)
        assert best.f1_macro == max(row.f1_macro for row in task_results)
        assert max(row.accuracy for row in task_results) >= min_accuracy
        assert best.log_loss < best.chance_log_loss
        assert models.load_classifier(lake, task).algorithm == best.algorithm
        cells = collect_sorted_rows(
            lake.table(layout.BEST_CONFUSION).read().filter(col("task") == task), "n"
        )
        assert (len(cells), sum(n for (n,) in cells)) == (
            best.classes**2,
            best.test_rows,
        )
    assert (
        lake.table(layout.TRAINING_LOSS).read().select("task").distinct().count() == 3
    )


def test_new_records_are_annotated_by_saved_models(
    spark, trained_lake, medium_dir, monkeypatch
):
    monkeypatch.delattr(Experiment, "fit")
    session = spark.newSession()
    session.conf.set(LAKE_SETTING, trained_lake.root.path)
    annotated = learning.annotate_new_records(session, medium_dir)
    rows = annotated.collect()
    assert len(rows) == silver.read_clean_table(trained_lake).count()
    assert (
        np.mean([row.predicted_segment == row.segment for row in rows if row.segment])
        >= 0.9
    )
    for row in rows:
        accepted_segment = (
            row.predicted_segment if row.segment_confidence >= 0.9 else None
        )
        assert row.filled_segment == (row.segment or accepted_segment)
        assert (row.predicted_subtype is None) == (row.filled_segment is None)
    classes = dict(
        collect_sorted_rows(
            learning.subtype_classes(spark, medium_dir), "subtype", "class_name"
        )
    )
    for segments, min_accuracy in (((4, 6), 0.7), ((1, 2, 3, 5, 7, 8), 0.5)):
        labelled_rows = [
            row for row in rows if row.filled_segment in segments and row.subtype
        ]
        correct = [
            row.predicted_subtype == classes.get(row.subtype, "OTHER")
            for row in labelled_rows
        ]
        assert np.mean(correct) >= min_accuracy


def test_downstream_jobs_reuse_saved_models_and_skip_completed_work(
    trained_lake, monkeypatch, capsys
):
    monkeypatch.delattr(Experiment, "fit")
    best_algorithms = trained_lake.read_report("models")["best"]
    archive = trained_lake.table(layout.ARCHIVE)
    imputed = models.impute_missing_segments(trained_lake, archive.read())
    assert set(collect_sorted_rows(imputed, "algorithm")) == {
        (best_algorithms["segment"],)
    }
    assert (
        accuracy(models.flag_reassortants(trained_lake, archive.read()), "actual")
        >= 0.65
    )
    for command, status in (
        ("train", "skipped"),
        ("annotate", "finished"),
        ("annotate", "skipped"),
    ):
        cli.main([command, "--lake", trained_lake.root.path])
        assert capsys.readouterr().out.split()[:2] == [command, status]
    assert trained_lake.read_report("annotation")["algorithms"] == best_algorithms


def test_imputed_segments_match_nearest_labelled_neighbour(spark, medium_dir):
    table = read_table(medium_dir, "curated_sequences")
    kmer_sets = {
        row["accession"]: set(reference_kmer_counts(row["seq"])) for row in table
    }
    labels = {row["accession"]: row["segment"] for row in table if row["segment"]}
    matches = []
    for row in learning.impute_segments(spark, medium_dir).collect():
        kmers = kmer_sets[row.accession]
        overlap = {
            name: len(kmers & kmer_sets[name]) / (len(kmers) + len(kmer_sets[name]))
            for name in labels
        }
        matches.append(row.predicted_segment == labels[max(overlap, key=overlap.get)])
        assert row.accepted == (row.confidence >= 0.9)
    assert np.mean(matches) >= 0.9


def test_imputation_is_empty_when_no_segments_are_missing(lake, sequences):
    assert models.impute_missing_segments(
        lake, sequences.dropna(subset="segment")
    ).isEmpty()
    assert lake.read_report("imputation")["accepted"] == 0


def test_training_loss_strictly_decreases(spark, small_dir):
    curve = (
        learning.training_convergence(spark, small_dir).orderBy("iteration").collect()
    )
    assert [row.iteration for row in curve] == list(range(len(curve)))
    assert 2 <= len(curve) <= 31
    assert all(
        0 < current.loss < previous.loss for previous, current in pairwise(curve)
    )


def test_marker_kmer_prevalence_is_exact(spark, small_dir, segment_rows):
    train_rows = collect_sorted_rows(
        segment_rows.filter("side = 'train'"), "segment", "seq"
    )
    markers = learning.segment_marker_kmers(spark, small_dir).collect()
    assert set(Counter(row.segment for row in markers).values()) == {20}
    for row in markers:
        in_segment = [
            row.kmer in seq for segment, seq in train_rows if segment == row.segment
        ]
        in_other_segments = [
            row.kmer in seq for segment, seq in train_rows if segment != row.segment
        ]
        assert (row.share_inside, row.share_outside) == (
            np.mean(in_segment),
            np.mean(in_other_segments),
        )
    assert np.mean([row.share_inside > row.share_outside for row in markers]) > 0.6


def test_all_kmer_lengths_are_evaluated_on_same_split(spark, small_dir):
    results = learning.kmer_width_accuracy(spark, small_dir).collect()
    assert [row.k for row in results] == [4, 6, 8, 10]
    assert len({(row.train_rows, row.test_rows) for row in results}) == 1
    assert all(
        0 < row.vocabulary_size <= 4**row.k and row.accuracy > 0.5 for row in results
    )


def test_surface_genes_predict_subtype_better_than_internal_genes(spark, medium_dir):
    contrast = learning.subtype_feature_contrast(spark, medium_dir).first()
    assert contrast.f1_surface > contrast.f1_internal >= 0.4
    assert contrast.large_gap == (contrast.f1_surface - contrast.f1_internal > 0.15)


def test_samples_have_expected_size_and_are_independent_of_partitioning(
    spark, medium_dir
):
    samples = learning.seeded_samples(spark, medium_dir)
    sizes = dict(samples.groupBy("percent").count().collect())
    for percent, size in sizes.items():
        expected = sizes[100] * percent / 100
        assert abs(size - expected) <= 5 * math.sqrt(expected * (1 - percent / 100)) + 1
    resampled = splits.build_nested_samples(
        samples.filter("percent = 100").drop("percent").repartition(5)
    )
    assert collect_sorted_rows(resampled) == collect_sorted_rows(samples)


def test_strain_leakage_across_splits_raises(spark):
    split_df = create_local_df(
        spark, [("s", "train"), ("s", "test")], "strain string, side string"
    )
    with pytest.raises(IntegrityError):
        splits.ensure_no_strain_leaks(split_df)


def test_macro_and_weighted_f1_differ_on_imbalanced_classes(spark):
    label_pairs = [("a", "a")] * 8 + [("b", "a"), ("b", "b")]
    rows = [
        (actual, [{"label": predicted, "probability": 1.0}])
        for actual, predicted in label_pairs
    ]
    schema = "actual string, scores array<struct<label: string, probability: double>>"
    metrics = evaluation.metrics(create_local_df(spark, rows, schema), keys=()).first()
    assert (metrics.f1_macro, metrics.f1_weighted) == pytest.approx(
        (0.8039, 0.8863), abs=1e-4
    )
