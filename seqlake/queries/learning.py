"""Queries for train/test splitting, classifier training and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqlake.operators import classifiers, splits, studies
from seqlake.operators.classifiers import Experiment, Task
from seqlake.operators.copies import get_labelled_representatives
from seqlake.plans import landing, models, silver
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake


def seeded_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible samples of the unique labelled sequences, from 1% to 100%."""
    return splits.build_nested_samples(
        get_labelled_representatives(_read_sequences(spark, data_dir))
    )


def strain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unique labelled sequence to the training or test set by strain."""
    return models.store_split(Lake.scratch(spark), _read_sequences(spark, data_dir))


def split_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test leakage caused by splitting by record or keeping duplicates."""
    return splits.audit_leakage(_read_sequences(spark, data_dir))


def subtype_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 20 most frequent subtypes to their own classes and the rest to ``OTHER``."""
    unique_sequences = get_labelled_representatives(
        _read_sequences(spark, data_dir), "subtype"
    )
    return splits.build_subtype_class_table(unique_sequences)


def segment_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segments for held-out strains with logistic regression."""
    return _predict_segments(spark, data_dir, classifiers.LOGISTIC_REGRESSION)


def segment_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segments for held-out strains with a random forest."""
    return _predict_segments(spark, data_dir, classifiers.RANDOM_FOREST)


def segment_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segments for held-out strains with multinomial naive Bayes."""
    return _predict_segments(spark, data_dir, classifiers.NAIVE_BAYES)


def subtype_from_surface_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict subtype classes from held-out surface genes with logistic regression."""
    experiment = Experiment.prepare(
        _read_task_examples(spark, data_dir, classifiers.SURFACE_TASK)
    )
    predictions = experiment.fit(classifiers.LOGISTIC_REGRESSION).predict(
        experiment.test
    )
    return predictions.select(
        "accession", "segment", "actual", "predicted", "confidence"
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three algorithms on three tasks, evaluate on held-out strains, and save the best."""
    return models.compare_models(Lake.scratch(spark), _read_sequences(spark, data_dir))


def impute_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing segment labels and flag which predictions are reliable."""
    imputed = models.impute_missing_segments(
        Lake.scratch(spark), _read_sequences(spark, data_dir)
    )
    return imputed.drop("title", "algorithm")


def find_reassortant_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag held-out internal genes whose confidently predicted subtype differs from their label."""
    predictions = models.flag_reassortants(
        Lake.scratch(spark), _read_sequences(spark, data_dir)
    )
    return predictions.drop("region", "collection_year", "host")


def annotate_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segment and subtype of newly cleaned records with the lake's best saved models."""
    staging_lake = Lake.scratch(spark)
    landing.import_tables(staging_lake, data_dir)
    records = silver.build_clean_table(staging_lake)
    archive = _read_sequences(spark, data_dir)
    return models.annotate(Lake.configured(spark), records, archive).drop(
        "title", "seq_length"
    )


def subtype_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the macro F1 gap between subtype classifiers using surface and internal genes."""
    return studies.gene_group_contrast(
        classifiers.build_labelled_examples(_read_sequences(spark, data_dir))
    )


def training_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear segment model's loss per iteration and whether it converged."""
    experiment = Experiment.prepare(
        _read_task_examples(spark, data_dir, classifiers.SEGMENT_TASK)
    )
    return studies.loss_curve(
        spark, experiment.fit(classifiers.LOGISTIC_REGRESSION).losses
    )


def training_scale_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the linear segment model's quality, runtime and throughput by sample size."""
    return models.record_scale_curve(
        Lake.scratch(spark), _read_sequences(spark, data_dir)
    )


def kmer_width_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure subtype classification accuracy on surface genes for each k-mer length."""
    return studies.width_accuracy(
        _read_task_examples(spark, data_dir, classifiers.SURFACE_TASK)
    )


def segment_marker_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most predictive 8-mers for each segment and how specific they are to it."""
    experiment = Experiment.prepare(
        _read_task_examples(spark, data_dir, classifiers.SEGMENT_TASK)
    )
    markers = studies.marker_kmers(experiment).withColumnRenamed("actual", "segment")
    return markers.withColumn("segment", col("segment").cast("int"))


def _read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "curated_sequences")


def _read_task_examples(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    return classifiers.select_task_rows(
        classifiers.build_labelled_examples(_read_sequences(spark, data_dir)), task
    )


def _predict_segments(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    experiment = Experiment.prepare(
        _read_task_examples(spark, data_dir, classifiers.SEGMENT_TASK)
    )
    predictions = experiment.fit(algorithm).predict(experiment.test)
    return predictions.select(
        "accession", "segment", col("predicted").cast("int"), "confidence"
    )
