"""Tests for the graph store and the SQL database."""

import pytest
from pyspark.sql.functions import desc, lit

from seqlake.errors import IntegrityError
from seqlake.operators.networks import reassortment_edges
from seqlake.plans.graph_store import GraphStore
from seqlake.plans.mart import STAR_SCHEMA, publish
from seqlake.queries.mart import mart_database_catalog, publish_mart_database
from seqlake.queries.mart_sql import PUBLISHED_ROW_COUNTS
from seqlake.sources.inputs import read_input
from tests.awkward import make_edge_case_tables
from tests.support import collect_sorted_rows, write_tables


def test_graph_store_keeps_top_weighted_edges_and_upserts_idempotently(
    spark, lake, small_dir
):
    members = read_input(spark, small_dir, "lineage_members")
    store = GraphStore(lake)
    store.load(members)
    store.load(members, max_pairs=7, max_arcs=1)
    top_edges = (
        reassortment_edges(members).orderBy(desc("strains"), "src", "dst").limit(7)
    )
    pairs = store.edges.read().filter("kind = 'pairs_with'")
    assert collect_sorted_rows(pairs, "src", "dst") == collect_sorted_rows(
        top_edges, "src", "dst"
    )
    counts = lake.read_report("graph_store")["counts"]
    assert (counts["country"], counts["precedes"]) == (2, 1)

    snapshot = collect_sorted_rows(store.contents())
    store.upsert(store.vertices.read().limit(5), pairs)
    with pytest.raises(IntegrityError):
        store.upsert(
            store.vertices.read().limit(0), pairs.withColumn("dst", lit("nowhere"))
        )
    assert collect_sorted_rows(store.contents()) == snapshot


def test_tables_without_input_are_not_published(spark, tmp_path):
    tables = make_edge_case_tables()
    del tables["model_scores"], tables["lineage_members"]
    published = publish_mart_database(spark, write_tables(tmp_path, tables))
    expected = {*STAR_SCHEMA, "quality_gate_ledger", "label_provenance"}
    assert dict(published.collect()).keys() == expected
