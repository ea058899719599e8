"""Single-pass data profiling of the cleaned archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    length,
    min_by,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from seqlake.functions.numbers import percent
from seqlake.runtime import create_local_df

KEY_COLUMNS = ("segment", "subtype", "host", "country", "collection_year")

# The rank error of an approximate quartile is at most the row count divided by this value.
QUANTILE_ACCURACY = 20_000

_VALUE_COUNTS_SCHEMA = "column_name string, value string, count bigint"


def profile_columns(df: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Compute each column's fill rate, distinct count and most frequent value."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    counts = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = create_local_df(
        df.sparkSession, ((name, None, 0) for name in columns), _VALUE_COUNTS_SCHEMA
    )
    non_null_count = when(col("value").isNotNull(), col("count"))
    non_null_total = zeroifnull(F.sum(non_null_count))
    by_column = counts.unionByName(zero_counts).groupBy("column_name")
    return by_column.agg(
        non_null_total.alias("filled"),
        percent(non_null_total, F.sum("count"), 2).alias("filled_pct"),
        count("value").alias("distinct_values"),
        min_by("value", struct(-zeroifnull(non_null_count), "value")).alias(
            "top_value"
        ),
        zeroifnull(F.max(non_null_count)).alias("top_count"),
    )


def summarize_lengths(sequences: DataFrame) -> DataFrame:
    """Compute length range, quartiles and mean, and the share of sequences with no ambiguous bases."""
    metrics = sequences.select(
        length("seq").alias("length"), col("seq").rlike(r"\A[ACGT]*\z").alias("clean")
    )
    quartiles = percentile_approx("length", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return metrics.agg(
        count("*").alias("sequences"),
        F.min("length").alias("min_length"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(["p25", "p50", "p75"])
        ),
        F.max("length").alias("max_length"),
        F.round(avg("length"), 1).alias("mean_length"),
        percent(count_if("clean"), count("*"), 1).alias("clean_pct"),
    )
