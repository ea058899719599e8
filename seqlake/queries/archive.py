"""End-to-end pipeline queries, from raw records to the data mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlake.plans import archive, landing
from seqlake.sources.lake import Lake


def run_archive_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the raw tables and return each stage's output row counts."""
    return archive.count_stage_outputs(_build_lake(spark, data_dir))


def lake_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the raw tables and return each zone's file count and size in bytes."""
    return _build_lake(spark, data_dir).inventory()


def _build_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    landing.import_tables(lake, data_dir)
    archive.run_stages(lake)
    return lake
