"""Input sources for streaming jobs: read files as they arrive in a folder, or replay a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from seqlake.runtime import create_scratch_folder

BYTES_PER_BATCH = 256 << 30


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_path``, regardless of file age."""
    return spark.readStream.schema(schema).load(
        input_path,
        "parquet",
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        maxFileAge="36500d",
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    partition_keys: Sequence[str],
    num_batches: int = 3,
) -> None:
    """Replay a table through a streaming job in hash-partitioned batches, as in a backfill.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    staging_dir = scratch_dir.child("pending")
    input_dir = scratch_dir.child("inbox").make()
    batch_index = pmod(xxhash64(*partition_keys), lit(num_batches))
    df.withColumn("delivery", batch_index).write.parquet(
        staging_dir.path, partitionBy="delivery"
    )
    if not staging_dir.names():
        df.write.parquet(staging_dir.child("empty").path)
    for name in staging_dir.names():
        staging_dir.child(name).move_to(input_dir.child(name))
        run_available_now(job(read_parquet_stream(spark, input_dir.path, df.schema)))
