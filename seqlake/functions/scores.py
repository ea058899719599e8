"""Derive predictions from ``scores``, an array of (``label``, ``probability``) structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    isnan,
    struct,
    transform,
    zeroifnull,
)

from seqlake.functions.text import with_columns_evaluated_once


def filter_valid_scores(scores: Column | str = "scores") -> Column:
    """Drop entries with a null label or a null or NaN probability."""
    return F.filter(
        scores,
        lambda entry: entry.label.isNotNull()
        & entry.probability.isNotNull()
        & ~isnan(entry.probability),
    )


def get_label_probability(label: Column, scores: Column | str = "scores") -> Column:
    """Return the highest probability for ``label``, or 0 if it has no valid score."""
    label_scores = filter_valid_scores(
        F.filter(scores, lambda entry: entry.label == label)
    )
    return zeroifnull(array_max(label_scores["probability"]))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the top label as ``predicted`` with its ``confidence``, breaking ties by lowest label."""

    def with_sort_key(entry: Column) -> Column:
        return struct((-entry.probability).alias("rank"), entry.alias("entry"))

    top_score = array_min(transform(filter_valid_scores(), with_sort_key))["entry"]
    return with_columns_evaluated_once(scored_df, _best=top_score).select(
        *scored_df.columns,
        col("_best.label").alias("predicted"),
        col("_best.probability").alias("confidence"),
    )
