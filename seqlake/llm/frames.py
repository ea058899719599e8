"""Shared DataFrame utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seqlake.llm.arrays import CHUNK_BYTES, chunks
from seqlake.operators.graph.components import connected_components
from seqlake.operators.skew import salted_join, with_group_aggregates
from seqlake.runtime import stage

ROW_KEY = ["key_id", "key_hash"]
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]


def materialize(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` in shared storage and let Spark clean up the upstream shuffle files.

    This limits a multi-step job's peak shuffle disk usage to that of its largest step.
    """
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def annotate(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``kernel`` receives size-bounded chunks of ``text`` and ``extra_cols`` and returns one array per
    output column. No other columns leave the JVM. Invalid UTF-8 bytes in ``text`` are converted to
    replacement characters.
    """
    output_schema = StructType.fromDDL(schema)
    output_names = output_schema.names
    arrow_type = to_arrow_type(output_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for inputs in (batch.flatten() for batch in batches):
            for chunk_slice in chunks(inputs[0], chunk_bytes):
                outputs = kernel(*(column[chunk_slice] for column in inputs))
                yield pa.StructArray.from_arrays(outputs, output_names).cast(arrow_type)

    result = arrow_udf(apply_kernel, output_schema)(
        struct(make_valid_utf8(text), *extra_cols)
    )
    # Wrap the UDF in explode so it runs once, however many filters and projections use its result.
    annotated_df = rows.select(
        struct("*").alias("row"), explode(array(result)).alias("added")
    )
    passthrough_cols = (
        col("row")[name].alias(name) for name in rows.drop(*output_names).columns
    )
    return annotated_df.select(*passthrough_cols, "added.*")


def row_key() -> list[Column]:
    """Return a composite key that identifies documents even if ``doc_id`` is null or duplicated."""
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("key_id"),
        xxhash64("doc_id", "text").alias("key_hash"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs`` by row key, which must be unique in ``results``."""
    result_cols = results.drop(*ROW_KEY).columns
    return (
        with_row_key(docs.drop(*result_cols))
        .join(results, ROW_KEY, "left")
        .select("row.*", *result_cols)
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow, materialized table if it has few rows, else use a salted join."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), keys, how)
    return salted_join(rows, lookup_df, keys, salt_by, how)


def bounded_sample(rows: DataFrame, size: int, sample_hash: Column) -> DataFrame:
    """Sample at most ``size`` rows by hash, prefiltering to about twice that before the sort."""
    row_count = max(rows.count(), 1)
    return (
        rows.where(pmod(sample_hash, lit(row_count)) < 2 * size)
        .orderBy(sample_hash)
        .limit(size)
    )


def with_component_minimum(
    vertices: DataFrame, links: DataFrame, value_col: str
) -> DataFrame:
    """Add ``smallest``, the minimum ``value_col`` in the connected component of each ``id``."""
    components_df = connected_components(links).join(vertices, "id")
    minimums_df = with_group_aggregates(
        components_df, "component", ["id"], smallest=F.min(value_col)
    )
    joined_df = vertices.join(minimums_df.select("id", "smallest"), "id", "left")
    return joined_df.withColumn("smallest", coalesce("smallest", value_col))
