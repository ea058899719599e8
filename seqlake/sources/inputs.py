"""Readers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlake.schemas import INPUT_TABLES
from seqlake.sources.folders import Folder


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether an optional table exists. Corruption is only detected on read."""
    return Folder(spark, f"{data_dir}/{table}.parquet").exists()
