"""Build the data mart as a star schema and publish it to a SQL database for dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from seqlake.errors import ensure
from seqlake.operators import mart
from seqlake.plans import layout
from seqlake.runtime import checkpoint, run_concurrently, create_local_df
from seqlake.sources.database import Database
from seqlake.sources.lake import Lake

FACT_TABLE = "fact_sequences"
STAR_SCHEMA = {
    FACT_TABLE: mart.sequence_facts,
    "dim_segment": mart.segment_dimension,
    "dim_subtype": mart.subtype_dimension,
    "dim_country": mart.country_dimension,
}

MAX_DASHBOARD_LINEAGES = 500
MAX_DASHBOARD_SPREAD_EDGES = 2000


def build_star_schema(lake: Lake, sequences: DataFrame) -> DataFrame:
    """Overwrite the fact and dimension tables and return the stored fact table."""

    def build_table(name: str) -> int:
        table = lake.table(layout.MART_TABLE.format(name=name))
        return table.write(STAR_SCHEMA[name](sequences)).count()

    counts = run_concurrently(
        lake.spark, *(partial(build_table, name) for name in STAR_SCHEMA)
    )
    lake.write_report("mart", rows=dict(zip(STAR_SCHEMA, counts)))
    return read_mart_table(lake, FACT_TABLE)


def read_mart_table(lake: Lake, name: str) -> DataFrame:
    return lake.table(layout.MART_TABLE.format(name=name)).read()


def leading_lineages(scores: DataFrame) -> DataFrame:
    """Return the top lineages by centrality score for the dashboard."""
    return scores.orderBy(desc("score"), "lineage_id").limit(MAX_DASHBOARD_LINEAGES)


def leading_spread_edges(edges: DataFrame) -> DataFrame:
    """Return the top spread edges by shared lineage count for the dashboard."""
    return edges.orderBy(desc("shared_lineages"), "src", "dst").limit(
        MAX_DASHBOARD_SPREAD_EDGES
    )


def get_dashboard_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return the tables to publish, keyed by name, skipping any that have not been built yet."""
    sources = {
        **{name: (layout.MART_TABLE.format(name=name), None) for name in STAR_SCHEMA},
        "quality_gate_ledger": (layout.QUALITY_GATE_AUDIT, None),
        "label_provenance": (layout.LABEL_PROVENANCE, None),
        "model_metrics": (layout.MODEL_METRICS, None),
        "training_scale_curve": (layout.SCALE_CURVE, None),
        "mart_candidates": (layout.CANDIDATES, mart.candidate_summary),
        "mart_imputation": (layout.IMPUTED_SEGMENTS, _summarize_imputed),
        "lineage_centrality": (layout.LINEAGE_CENTRALITY, leading_lineages),
        "country_centrality": (layout.COUNTRY_CENTRALITY, None),
        "country_spread_edges": (layout.SPREAD_EDGES, leading_spread_edges),
    }
    return {
        name: transform(df) if transform else df
        for name, (source, transform) in sources.items()
        if (df := lake.table(source).read_if_exists()) is not None
    }


def publish(database: Database, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the tables in the database and return the verified ``row_count`` of each."""
    spark = database.spark
    checkpointed = run_concurrently(
        spark, *(partial(checkpoint, df) for df in tables.values())
    )
    for name, df in zip(tables, checkpointed):
        database.overwrite(name, df)
    catalog = database.table_names()

    def verify_table(name: str, df: DataFrame) -> tuple[str, int]:
        ensure(name in catalog, f"the database does not list {name}")
        expected = df.count()
        actual = database.row_count(name)
        ensure(
            expected == actual,
            f"{expected} rows were written to {name}, but it has {actual}",
        )
        return name, actual

    counts = run_concurrently(
        spark, *(partial(verify_table, *table) for table in zip(tables, checkpointed))
    )
    return create_local_df(spark, counts, "table_name string, row_count bigint")


def read_catalog(database: Database) -> DataFrame:
    """Return the ``row_count`` and ``size_kb`` of every table in the database schema."""
    spark = database.spark
    sizes = database.table_bytes()
    counts = run_concurrently(
        spark, *(partial(database.row_count, name) for name in sizes)
    )
    rows = zip(sizes, counts, (size / 1024 for size in sizes.values()))
    table_stats = create_local_df(
        spark, rows, "table_name string, row_count bigint, size_kb double"
    )
    return table_stats.withColumn("size_kb", F.round("size_kb", 1))


def _summarize_imputed(imputed: DataFrame) -> DataFrame:
    predicted = col("predicted_segment").cast("string")
    return mart.imputation_summary(imputed.withColumn("predicted", predicted))
