"""Ranking, running totals and top-N queries. Every ``order_by`` should end in a unique tie-breaker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from seqlake.runtime import checkpoint

SortOrder = Sequence[Column | str]


def rank_top_n(df: DataFrame, limit: int, order_by: SortOrder) -> DataFrame:
    """Return the top rows with a 1-based ``position``. Each task emits at most ``limit`` rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def rank_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], limit: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    For limits up to 1000, Spark applies the group limit both before and after the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_running_totals(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a running sum of each value along ``order_by``, without sorting a group in one task.

    Rows are range-partitioned. Each partition computes its own running sum, offset by the total of
    the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_by, "_range"]
    start = Window.unboundedPreceding
    offset_window = (
        Window.partitionBy(*group_by).orderBy("_range").rowsBetween(start, -1)
    )
    running_window = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(start, 0)
    partition_sums = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset = struct(
        *(zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in values)
    )
    running_totals = (
        (col("_offset")[name] + F.sum(value).over(running_window)).alias(name)
        for name, value in values.items()
    )
    offsets = partition_sums.select(*keys, offset.alias("_offset"))
    return partitioned.join(offsets, keys).select(*df.columns, *running_totals)


def limit_ordered(
    df: DataFrame, limit: int, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, for limits too large for one task."""
    df = checkpoint(df)
    if df.groupBy(*group_by).count().filter(col("count") > limit).isEmpty():
        return df
    numbered = with_running_totals(df, order_by, group_by, _place=lit(1))
    return numbered.filter(col("_place") <= limit).drop("_place")
