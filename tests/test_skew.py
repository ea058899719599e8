"""Tests that skew-handling operators return the same results as their naive equivalents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from seqlake.operators.graph.communities import with_communities
from seqlake.operators.graph.components import connected_components
from seqlake.operators.lineages import propagate_lineages_to_duplicates
from seqlake.operators.networks import candidate_lineages, reassortment_edges
from seqlake.operators.pairing import find_cooccurrences
from seqlake.operators.ranking import limit_ordered, with_running_totals
from seqlake.operators.skew import (
    salted_join,
    with_group_aggregates,
    with_small_group_aggregates,
)
from seqlake.runtime import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows


def test_group_aggregates_spread_hot_key_across_partitions(spark, many_tasks):
    df = (
        spark.range(30_000).withColumn("key", greatest("id", lit(14_999))).hint("merge")
    )
    totals = with_group_aggregates(df, "key", ["id"], size=count("*"))
    assert dict(totals.groupBy("size").count().collect()) == {15_000: 15_000, 1: 15_000}
    partition_sizes = totals.groupBy(spark_partition_id()).agg(count("size")).collect()
    assert max(size for _, size in partition_sizes) < 30_000 / 8 * 1.2


@pytest.fixture
def plain(spark):
    """Return a session with AQE and automatic broadcast joins disabled so they cannot mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def assert_balanced(df, expected_count):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < expected_count / 8 * 1.2
    )


def test_salted_left_join_spreads_hot_key_and_keeps_unmatched_rows(plain):
    df = plain.range(30_000).withColumn(
        "key", expr("nullif(greatest(id, 9999), 29999)")
    )
    lookup_df = plain.range(20_000).selectExpr("id AS key", "1 AS found")
    joined = salted_join(df, lookup_df, ["key"], ["id"], "left")
    assert_balanced(joined, 30_000)
    assert joined.agg(F.sum("found")).first()[0] == 20_000


def test_small_group_aggregates_spread_hot_key_and_shuffle_once_without_skew(
    plain, capsys
):
    df = plain.range(30_000).withColumn("key", greatest("id", lit(14_999)))
    totals = with_small_group_aggregates(df, "key", ["id"], 1000, size=count("*"))
    assert dict(totals.groupBy("size").count().collect()) == {15_000: 15_000, 1: 15_000}
    assert_balanced(totals.filter("size > 0"), 30_000)
    with_small_group_aggregates(
        df.filter("id > 15000"), "key", ["id"], size=count("*")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_skewed_component_strain_lineage_and_sequence_keys_are_balanced(plain):
    ids_df = plain.range(30_000)
    unique_key = col("id").cast("string")
    skewed_key = greatest("id", lit(9999)).cast("string")
    skewed_lineage_key = least("id", lit(20_000)).cast("string")
    edges = ids_df.select(
        concat(unique_key, lit("x")).alias("src"), skewed_key.alias("dst")
    )
    assert_balanced(connected_components(edges), 50_001)

    members = ids_df.select(
        skewed_key.alias("strain"), skewed_lineage_key.alias("lineage_id")
    )
    candidates = members.selectExpr("'any' AS algorithm", "strain")
    scores = ids_df.selectExpr("string(id) AS lineage_id", "1 AS degree", "1 AS score")
    assert_balanced(candidate_lineages(candidates, members, scores), 30_000)

    meta_cols = ["isolate", "subtype", "host", "country", "region", "collection_year"]
    sequences = ids_df.withColumns(
        {
            "accession": unique_key,
            "seq": skewed_key,
            **dict.fromkeys(meta_cols, unique_key),
        }
    )
    assignments = plain.range(9999, 30_000).select(unique_key, unique_key, lit(1))
    assignments = assignments.toDF("accession", "lineage_id", "segment")
    assert_balanced(propagate_lineages_to_duplicates(assignments, sequences), 30_000)


def test_community_join_spreads_hub_edges_across_partitions(plain, monkeypatch):
    monkeypatch.setattr("seqlake.operators.graph.communities._ARCS_PER_SHARD", 10)
    edges = plain.range(1, 30_001).selectExpr("id AS src", "id DIV 40000 AS dst")
    communities = plain.range(30_001).selectExpr("id", "id AS community")
    assert_balanced(with_communities(edges, communities), 30_000)


def test_running_totals_continue_across_range_partitions(spark, many_tasks):
    df = spark.range(500).withColumn("odd", col("id") % 2)
    totals = with_running_totals(df, [desc("id")], ["odd"], total=col("id"))
    groups = (range(498, -1, -2), range(499, 0, -2))
    expected = [
        (n, n % 2, total) for ids in groups for n, total in zip(ids, accumulate(ids))
    ]
    assert_same_rows(totals, expected)
    assert_same_rows(limit_ordered(spark.range(500), 321, ["id"]), zip(range(321)))


@pytest.mark.parametrize("crowd_size", [1, 4, 1000])
def test_finds_all_cooccurrences_of_recurring_pairs(spark, crowd_size):
    rng = random.Random(10)
    samples = ((rng.paretovariate(0.5), rng.paretovariate(0.4)) for _ in range(900))
    memberships = {(int(group) % 40, int(item) % 50) for group, item in samples}
    groups = defaultdict(list)
    for group, item in sorted(memberships):
        groups[group].append((item, group))
    df = create_local_df(
        spark, [(g, i, g) for g, i in memberships], "group int, item int, value int"
    )

    def filter_recurring(pairs):
        pair_counts = Counter((a[0], b[0]) for a, b in pairs)
        return sorted(
            (tuple(a), tuple(b)) for a, b in pairs if pair_counts[a[0], b[0]] > 1
        )

    expected = [
        pair for members in groups.values() for pair in combinations(members, 2)
    ]
    assert filter_recurring(
        find_cooccurrences(df, crowd_size).collect()
    ) == filter_recurring(expected)


def test_placeholder_strains_do_not_cause_pair_explosion(spark):
    """Enumerating pairs within the two huge strains would produce ten billion rows for one edge."""
    lineage = col("id")

    def make_members(strain, start, end):
        return spark.range(start, end).select(
            strain.alias("strain"),
            lineage.cast("string").alias("lineage_id"),
            (lineage % 8 + 1).cast("int").alias("segment"),
        )

    members = make_members(lit("unknown"), 0, 100_002).union(
        make_members(lit("n/a"), 100_000, 200_000)
    )
    members = members.union(make_members(lineage.cast("string"), 0, 200_000))
    assert collect_sorted_rows(reassortment_edges(members)) == [
        ("100000", "100001", 1, 2, 2)
    ]
