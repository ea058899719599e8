"""Readers for text corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlake.sources.folders import Folder

_SMALL_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is a single small file."""
    df = read_table(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) > 1:
        return df
    is_small = (
        Folder(spark, f"{data_dir}/{table}.parquet").size()
        < cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df
