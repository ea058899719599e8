"""Skew-resistant aggregation, join and sharding helpers for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from seqlake.runtime import checkpoint

NUM_SALT_BUCKETS = 4096
HOT_KEY_THRESHOLD = 8192

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_HOT_KEY_SAMPLE_ROWS = 32


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    A window would sort a whole group in one task, as would an unsalted join to the aggregates.
    Instead, groups are aggregated map-side and the result is replicated once per salt present in
    the group, so small groups incur no extra replication. ``salt_by`` should vary within a group,
    and the key must not be null. ``rows`` is evaluated twice.
    """
    salted = _with_salt(rows, salt_by)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(key).agg(*agg_exprs, collect_set("_salt").alias("_salts"))
    replicated = groups.select(key, *aggregates, explode("_salts").alias("_salt"))
    return salted.join(replicated, [key, "_salt"]).select(*rows.columns, *aggregates)


def with_small_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: Sequence[str],
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    **aggregates: Column,
) -> DataFrame:
    """Like `with_group_aggregates`, with one shuffle instead of three for mostly small groups.

    Groups of up to about ``hot_key_threshold`` rows use a window, and only hot keys are salted. Hot
    keys are detected by sampling, which affects how a row is routed but never its aggregates.
    """
    is_sampled = (
        pmod(xxhash64(key, *salt_by), lit(hot_key_threshold)) < _HOT_KEY_SAMPLE_ROWS
    )
    sample_counts = rows.filter(is_sampled).groupBy(key).count()
    hot_keys = broadcast(
        checkpoint(sample_counts.filter(col("count") >= _HOT_KEY_SAMPLE_ROWS))
    )
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    if hot_keys.isEmpty():
        return rows.withColumns(window_exprs)
    hot_key_rows = with_group_aggregates(
        rows.join(hot_keys, key, "left_semi"), key, salt_by, **aggregates
    )
    combined = hot_key_rows.unionByName(
        rows.join(hot_keys, key, "left_anti").withColumns(window_exprs)
    )
    return combined.select(*rows.columns, *aggregates)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Each lookup row is replicated once per salt that its key has in ``rows``, so a hot key is spread
    across many tasks regardless of session config, and a rare key is not replicated. ``salt_by``
    should vary within a key. The join keys and salts of ``rows`` are evaluated twice.
    """
    salted = _with_salt(rows, salt_by)
    replicated = lookup.join(
        salted.select(*join_keys, "_salt").distinct(), list(join_keys)
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _with_salt(rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(*salt_by), lit(NUM_SALT_BUCKETS)))


def max_struct(*fields: Column | str) -> Column:
    """Aggregate a group to its maximum struct of ``fields``, compared left to right.

    Unlike a ranking window, this reduces each group to one row before the shuffle.
    """
    return F.max(struct(*fields))


def shard_count(group_size: Column | str, shard_size: int) -> Column:
    """Return the number of shards needed for a group of ``group_size`` rows."""
    return greatest(ceil(try_divide(group_size, lit(shard_size))), lit(1)).cast("int")


def assign_shard(member: Column | str, num_shards: Column) -> Column:
    """Hash a member to one of its group's shards."""
    return pmod(F.hash(member), num_shards)


def explode_shards(num_shards: Column) -> Column:
    """Return a generator column that replicates a row to every shard of its group."""
    return explode(sequence(lit(0), num_shards - 1))
