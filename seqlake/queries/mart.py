"""Queries for building and publishing the star schema and dashboard aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seqlake.operators import mart
from seqlake.plans import mart as mart_job
from seqlake.queries import cleaning, networks, scoring
from seqlake.runtime import run_concurrently, spread
from seqlake.sources.database import Database
from seqlake.sources.inputs import has_input, read_input
from seqlake.sources.lake import Lake


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and its three dimension tables, and return the fact table."""
    return mart_job.build_star_schema(
        Lake.scratch(spark), spread(_read_sequences(spark, data_dir))
    )


def dim_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment dimension: all eight segments, their genes and share of the archive."""
    return mart.segment_dimension(_read_sequences(spark, data_dir))


def dim_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subtype dimension: sequence count, year range, country count and H/N numbers."""
    return mart.subtype_dimension(_read_sequences(spark, data_dir))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country and region dimension: sequence count, subtype count and year range."""
    return mart.country_dimension(_read_sequences(spark, data_dir))


def subtype_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sequences per year for the six most frequent subtypes."""
    return mart.yearly_subtypes(_read_sequences(spark, data_dir))


def regional_subtype_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's dominant subtype and year-to-year changes in subtype share."""
    return mart.regional_shifts(_read_sequences(spark, data_dir))


def dashboard_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top countries, subtypes and regions with their share of sequences."""
    return mart.rankings(_read_sequences(spark, data_dir))


def publish_mart_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard tables over JDBC and return the row counts reported by the database.

    Model and graph tables are skipped if their inputs are missing.
    """
    return _publish(
        Database.from_environment(spark), _get_dashboard_builders(spark, data_dir)
    )


def mart_database_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish any missing tables, then read row counts and storage from the database catalog."""
    database = Database.from_environment(spark)
    builders = _get_dashboard_builders(spark, data_dir)
    _publish(
        database,
        {name: builders[name] for name in builders.keys() - database.table_names()},
    )
    return mart_job.read_catalog(database)


def _publish(
    database: Database, builders: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    tables = run_concurrently(database.spark, *builders.values())
    return mart_job.publish(database, dict(zip(builders, tables)))


def _get_dashboard_builders(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return builder functions, keyed by table name, for tables whose inputs are available."""
    queries = [dim_segment, dim_subtype, dim_country]
    queries += [cleaning.quality_gate_ledger, cleaning.label_provenance]
    builders = {
        mart_job.FACT_TABLE: lambda: mart.sequence_facts(
            _read_sequences(spark, data_dir)
        )
    }
    has_members = has_input(spark, data_dir, "lineage_members")
    if has_input(spark, data_dir, "model_scores"):
        queries += [scoring.classifier_metrics, scoring.mart_imputation]
        queries += [scoring.mart_candidates] if has_members else []
    if has_members:
        queries.append(networks.country_centrality)
        builders["lineage_centrality"] = lambda: mart_job.leading_lineages(
            networks.lineage_centrality(spark, data_dir)
        )
        builders["country_spread_edges"] = lambda: mart_job.leading_spread_edges(
            networks.country_spread_edges(spark, data_dir)
        )
    return builders | {
        query.__name__: partial(query, spark, data_dir) for query in queries
    }


def _read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "curated_sequences")
