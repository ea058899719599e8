"""FASTA reader and writer. A record is a ``>`` header line and any number of sequence lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    lit,
    monotonically_increasing_id,
    nullifzero,
    substr,
    when,
)

from seqlake.runtime import create_local_df

# Setting the file open cost to the maximum partition size makes each task read exactly one split.
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_MAX_PARTITIONS_SETTING = "spark.sql.files.maxPartitionNum"
_ROW_NUMBER_BITS = 33


def read_fasta(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name`` and ``raw_text`` of each record in plain or compressed FASTA files.

    Records are split only on a ``>`` at the start of a line, so headers may contain ``>``. Large
    uncompressed files are split across tasks, and files are never loaded into memory in full.
    """
    chunks_df = _create_scan_session(spark).read.text(
        path, lineSep="\n>", recursiveFileLookup=True
    )
    is_partition_start = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
    is_file_start = is_partition_start & (col("_metadata.file_block_start") == 0)
    # The separator strips ">" from every chunk except a file's first, which may not be a record.
    text = when(is_file_start, col("value")).otherwise(concat(lit(">"), "value"))
    caller_session_df = create_local_df(spark, [], "file_name string, raw_text string")
    records_df = caller_session_df.union(chunks_df.select("_metadata.file_name", text))
    return records_df.filter(col("raw_text").startswith(">"))


def write_fasta(df: DataFrame, path: str) -> None:
    """Write ``raw_text`` rows, each holding one or more records, as gzip files in a new folder.

    Each task writes its own file, so files stay small enough to read in parallel even if source
    file sizes were skewed. Text before a row's first record is dropped.
    """
    text = col("raw_text")
    start = when(text.startswith(">"), 1).otherwise(nullifzero(instr(text, "\n>")) + 1)
    records_df = df.select(substr(text, start).alias("value")).dropna()
    records_df.write.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression="gzip"
    )


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Clone the session to plan a single scan without changing the caller's configuration."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set(_OPEN_COST_SETTING, spark.conf.get(_MAX_PARTITION_BYTES_SETTING))
    session.conf.unset(_MAX_PARTITIONS_SETTING)
    return session
