"""Evaluate classifiers from ``actual``, ``scores`` and the columns added by `get_predictions`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    ln,
    min_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from seqlake.functions.scores import (
    get_label_probability,
    filter_valid_scores,
    with_prediction,
)
from seqlake.operators.classifiers import ALGORITHMS, INTERNAL_TASK, SEGMENT_TASK

MODEL_KEYS = ("task", "algorithm")
CANDIDATE_CONFIDENCE = 0.8
ACCEPTED_CONFIDENCE = 0.9

_PROBABILITY_EPSILON = 1e-15


def get_predictions(scored: DataFrame) -> DataFrame:
    """Return the rows with a valid score, adding ``predicted`` and ``confidence``."""
    return with_prediction(scored).filter(col("predicted").isNotNull())


def is_candidate() -> Column:
    """Flag reassortment candidates: confident predictions that differ from the recorded subtype."""
    return (col("predicted") != col("actual")) & (
        col("confidence") >= CANDIDATE_CONFIDENCE
    )


def is_accepted(confidence_col: str = "confidence") -> Column:
    """Flag predictions that are confident enough to impute a missing label."""
    return zeroifnull(confidence_col) >= ACCEPTED_CONFIDENCE


def metrics(scored: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute accuracy, macro/weighted F1 and model/chance log loss per ``keys`` in one scan."""
    support = col("support")
    true_positives = col("right")
    f1 = when(support > 0, 2 * true_positives / (support + col("chosen")))
    num_rows = zeroifnull(F.sum(support))
    num_classes = count_if("listed")
    accuracy = try_divide(F.sum(true_positives), num_rows)
    per_class = _aggregate_class_totals(_aggregate_confusion_cells(scored, keys), keys)
    return per_class.groupBy(*keys).agg(
        num_rows.alias("n"),
        num_classes.cast("int").alias("classes"),
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("hamming_loss"),
        avg(f1).alias("f1_macro"),
        try_divide(F.sum(f1 * support), num_rows).alias("f1_weighted"),
        try_divide(F.sum("loss"), num_rows).alias("log_loss"),
        ln(num_classes).alias("chance_log_loss"),
    )


def build_confusion_matrix(
    scored: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the count ``n`` per ``keys``, ``actual`` and ``predicted`` class, including zeros."""

    def make_zero_cell(actual: Column, predicted: Column) -> Column:
        return struct(
            actual.alias("actual"), predicted.alias("predicted"), lit(0).alias("n")
        )

    def sum_cells(df: DataFrame, entries: Column) -> DataFrame:
        cells = df.select(*keys, inline(entries)).groupBy(*keys, "actual", "predicted")
        return cells.agg(F.sum("n").alias("n"))

    cell = struct("actual", "predicted", "n")
    diagonal = transform("labels", lambda label: make_zero_cell(label, label))
    sparse_matrix = sum_cells(
        _aggregate_confusion_cells(scored, keys), concat(array(cell), diagonal)
    )
    per_model = sparse_matrix.groupBy(*keys).agg(
        collect_set("actual").alias("classes"), collect_list(cell).alias("cells")
    )
    zero_matrix = transform(
        "classes",
        lambda actual: transform(
            "classes", lambda predicted: make_zero_cell(actual, predicted)
        ),
    )
    return sum_cells(per_model, concat("cells", flatten(zero_matrix)))


def f1_by_algorithm(
    model_metrics: DataFrame, algorithms: Sequence[str] = ALGORITHMS
) -> DataFrame:
    """Pivot macro F1 into one column per algorithm and report the best algorithm per task."""
    algorithm = col("algorithm")
    f1 = col("f1_macro")
    sort_key = struct(-F.round(f1, 9), algorithm)
    return (
        model_metrics.filter(algorithm.isin(*algorithms))
        .groupBy("task")
        .agg(
            *(F.max(when(algorithm == name, f1)).alias(name) for name in algorithms),
            min_by(algorithm, sort_key).alias("best_algorithm"),
            min_by(f1, sort_key).alias("best_f1"),
        )
    )


def find_confident_misclassifications(
    scored: DataFrame, members: DataFrame
) -> DataFrame:
    """Return confident misclassifications by internal-gene models, with strain and origin."""
    misclassified = get_predictions(
        scored.filter(col("task") == INTERNAL_TASK.name)
    ).filter(is_candidate())
    metadata_cols = [
        "strain",
        "segment",
        "country",
        "region",
        "collection_year",
        "host",
    ]
    enriched = misclassified.join(
        members.select("accession", *metadata_cols), "accession", "left"
    )
    return enriched.select(
        "algorithm", "accession", "actual", "predicted", "confidence", *metadata_cols
    )


def get_unknown_segment_predictions(scored: DataFrame) -> DataFrame:
    """Return the predictions for records whose segment is unknown."""
    is_unknown = (col("task") == SEGMENT_TASK.name) & col("actual").isNull()
    return get_predictions(scored.filter(is_unknown))


def _aggregate_confusion_cells(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate row counts and log loss per confusion matrix cell and label set.

    This is the only aggregation over all rows; later steps use its small result.
    """
    labeled = get_predictions(scored.filter(col("actual").isNotNull()))
    clipped_prob = least(
        greatest(get_label_probability(col("actual")), lit(_PROBABILITY_EPSILON)),
        lit(1 - _PROBABILITY_EPSILON),
    )
    labels = sort_array(filter_valid_scores()["label"])
    losses = labeled.withColumns({"labels": labels, "loss": -ln(clipped_prob)})
    return losses.groupBy(*keys, "actual", "predicted", "labels").agg(
        count("*").alias("n"), F.sum("loss").alias("loss")
    )


def _aggregate_class_totals(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    label = col("label")
    exploded_labels = explode(array_union("labels", array("actual", "predicted")))
    is_actual = label == col("actual")
    is_predicted = label == col("predicted")

    def sum_if(condition: Column, value_col: str = "n") -> Column:
        return F.sum(when(condition, col(value_col)).otherwise(0))

    return (
        cells.withColumn("label", exploded_labels)
        .groupBy(*keys, "label")
        .agg(
            sum_if(is_actual).alias("support"),
            sum_if(is_predicted).alias("chosen"),
            sum_if(is_actual & is_predicted).alias("right"),
            sum_if(is_actual, "loss").alias("loss"),
            bool_or(array_contains("labels", label)).alias("listed"),
        )
    )
