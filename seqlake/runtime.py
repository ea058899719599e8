"""Helpers for running jobs: shared scratch space, checkpointing and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from seqlake.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default codec lacks entropy coding, which is needed to compress nucleotide sequences well.
COMPRESSION = "zstd"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables, accessible to all executors.

    The path comes from ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary folder that is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that executors share"
            )
        folder = _create_temp_folder(spark, f"file://{tempfile.gettempdir()}").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder on shared storage that is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark))


def _create_temp_folder(spark: SparkSession, parent: str) -> Folder:
    return Folder(spark, parent).make_temporary(f"seqlake-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage in a checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Like `checkpoint`, but write Parquet to allow column pruning and accurate size statistics.

    Iterative self-joins need this. A checkpoint inherits its plan's size estimate, and every join
    multiplies that estimate until big-integer arithmetic dominates planning time.
    ``options`` are passed to the writer.
    """
    path = create_scratch_folder(rows.sparkSession).child("rows").path
    rows.write.options(**options or {}).parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores only if it would use fewer than half of them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows, so reading it launches no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_broadcast_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Broadcast a model-sized Arrow table as a DataFrame, since inlined rows slow down planning."""
    broadcast_table = spark.sparkContext.broadcast(table)

    def emit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield from broadcast_table.value.to_batches()

    return spark.range(1, numPartitions=1).mapInArrow(
        emit_batches, from_arrow_schema(table.schema)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
