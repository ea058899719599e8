"""Shuffle volume tests based on Spark's own metrics. All sequences are synthetic."""

import random
import re
import uuid
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from seqlake import schemas
from seqlake.operators.classifiers import LOGISTIC_REGRESSION, Experiment
from seqlake.operators.copies import representatives, with_sequence_hash
from seqlake.operators.graph import communities
from seqlake.operators.similarity import SimilaritySearch
from seqlake.operators.transport import compress_sequences, decompress_sequences
from seqlake.plans import graph_zone, layout, silver
from seqlake.runtime import create_local_df, stage
from seqlake.sources.lake import Lake
from tests.support import mutate_sequence, random_sequence, collect_sorted_rows

SEQUENCES_SCHEMA = "accession string, segment int, seq string"
ROWS, LENGTH = 400, 2000


@pytest.fixture
def shuffled(spark):
    """Return a function that runs an action and reports its jobs' total shuffle write bytes."""
    sc = spark.sparkContext

    def measure_shuffle_bytes(action):
        group_id = uuid.uuid4().hex
        tracker = sc.statusTracker()
        jvm_sc = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        stages = map(
            jvm_sc.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
        return sum(stage_data.shuffleWriteBytes() for stage_data in stages)

    return measure_shuffle_bytes


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled, so joins shuffle as they do at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def strangers(session):
    rng = random.Random(12)
    rows = [(f"A{i}", 1 + i % 8, random_sequence(rng, LENGTH)) for i in range(ROWS)]
    return stage(create_local_df(session, rows, SEQUENCES_SCHEMA).coalesce(1))


def add_missing_columns(df):
    empty_df = df.sparkSession.createDataFrame([], schemas.SEQUENCES).limit(0)
    return empty_df.unionByName(df, allowMissingColumns=True)


def test_compression_round_trips_arbitrary_text(spark):
    texts = [None, "", "A", "acgtNRY-*", "ACGTé\n\0", "ACGT" * 50_000]
    df = create_local_df(spark, enumerate(texts), "id int, seq string")
    assert collect_sorted_rows(
        decompress_sequences(compress_sequences(df).repartition(2))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("rows", [1, 5000])
def test_compression_round_trip_yields_small_batches(strangers, monkeypatch, rows):
    udfs = []
    sequence = random_sequence(random.Random(16), LENGTH).encode()
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: udfs.append(func) or lit)
    decompress_sequences(compress_sequences(strangers))
    compress, decompress = udfs
    batches = list(decompress(compress(iter([pa.array([sequence] * rows)]))))
    assert pa.concat_arrays(batches).to_pylist() == [sequence] * rows
    assert max(batch.nbytes for batch in batches) < 2**20


def test_deduplication_shuffles_under_three_bits_per_base(strangers, shuffled):
    duplicates_df = strangers.withColumn("accession", concat(lit("B"), "accession"))
    df = stage(strangers.union(duplicates_df).coalesce(1))
    results = []
    shuffle_bytes = shuffled(
        lambda: results.append(representatives(df, "segment", "seq"))
    )
    assert 0 < shuffle_bytes < ROWS * LENGTH * 3 / 8
    assert collect_sorted_rows(
        results[0].filter("copies = 2"), *strangers.columns
    ) == collect_sorted_rows(strangers)


def test_placement_deduplicates_search_queries_and_uses_short_ids(
    spark, lake, monkeypatch
):
    rng = random.Random(14)
    original_closest = SimilaritySearch.closest
    query_ids = set()
    known_seq = random_sequence(rng, LENGTH)
    similar_seq = mutate_sequence(rng, known_seq, 1)
    unrelated_seq = random_sequence(rng, LENGTH)

    def spy_closest(search, queries_df, archive_df):
        query_ids.update(
            query_id for (query_id,) in collect_sorted_rows(queries_df, "accession")
        )
        return original_closest(search, queries_df, archive_df)

    monkeypatch.setattr(SimilaritySearch, "closest", spy_closest)
    members_df = create_local_df(
        spark, [("K", "S_4_K")], "accession string, lineage_id string"
    )
    lake.table(layout.LINEAGE_MEMBERS).write(members_df)
    new_records = [
        ("A", 4, similar_seq),
        ("B", 4, similar_seq),
        ("C", None, similar_seq),
        ("D", 6, similar_seq),
        ("E", 4, unrelated_seq),
    ]
    new_records, archive_df = (
        create_local_df(spark, rows, SEQUENCES_SCHEMA)
        for rows in (new_records, [("K", 4, known_seq)])
    )
    placed_df = graph_zone.place_records(
        lake, with_sequence_hash(new_records), archive_df
    )
    expected = dict.fromkeys("ABC", "S_4_K") | dict.fromkeys("DE")
    assert collect_sorted_rows(placed_df, "accession", "lineage_id") == list(
        expected.items()
    )
    assert len(query_ids) == 4 and max(map(len, query_ids)) <= 13


def test_archive_init_and_merge_shuffle_under_four_bits_per_base(
    strangers, shuffled, tmp_path
):
    lake = Lake(strangers.sparkSession, str(tmp_path))
    df = add_missing_columns(strangers)
    initial_df = df.filter("accession <> 'A0'")
    incremental_df = df.filter("accession IN ('A0', 'A1')")
    assert (
        0
        < shuffled(lambda: silver.initialize_archive(lake, initial_df))
        < ROWS * LENGTH / 2
    )
    assert (
        0
        < shuffled(lambda: silver.merge_into_archive(lake, incremental_df))
        < ROWS * LENGTH / 2
    )
    assert collect_sorted_rows(
        lake.table(layout.ARCHIVE).read(), *strangers.columns
    ) == collect_sorted_rows(strangers)


def test_louvain_iterations_do_not_reshuffle_edges(session, monkeypatch):
    original_wishes = communities._wishes
    plans = []
    cached_dfs = []

    def capture_plan(routes_df, state_df, total_weight):
        proposed_moves_df = original_wishes(routes_df, state_df, total_weight)
        plans.append(proposed_moves_df._jdf.queryExecution().executedPlan().toString())
        cached_dfs.append(routes_df)
        return proposed_moves_df

    monkeypatch.setattr(communities, "_wishes", capture_plan)
    edges_df = create_local_df(
        session, combinations("abc", 2), "src string, dst string"
    )
    assert (
        collect_sorted_rows(communities.louvain_communities(edges_df), "community")
        == [("a",)] * 3
    )
    shard_exchange_pattern = (
        r"Exchange hashpartitioning\(src#\d+, shard#\d+, \d+\), ENSURE_REQUIREMENTS"
    )
    assert {len(re.findall(shard_exchange_pattern, plan)) for plan in plans} == {1}
    assert not any(routes_df.storageLevel.useMemory for routes_df in cached_dfs)


def test_community_join_shuffles_edges_once_per_endpoint(session, shuffled):
    edges_df = session.range(60_000, numPartitions=1).selectExpr(
        "id % 200 AS src", "id % 301 AS dst"
    )
    membership_df = session.range(301).selectExpr("id", "id % 7 AS community")
    is_correct = "src_community = src % 7 AND dst_community = dst % 7"
    counts = []

    def join_and_count():
        counts.append(
            communities.with_communities(edges_df, membership_df)
            .filter(is_correct)
            .count()
        )

    single_shuffle_bytes = shuffled(lambda: stage(edges_df.repartition("src")))
    assert 0 < shuffled(join_and_count) < 4 * single_shuffle_bytes and counts == [
        60_000
    ]


def test_logistic_regression_fit_shuffles_under_four_bits_per_base(strangers, shuffled):
    label_columns = {"actual": col("segment").cast("string"), "side": lit("train")}
    experiment = Experiment.prepare(strangers.withColumns(label_columns), k=6)
    shuffle_bytes = shuffled(
        lambda: experiment.fit(LOGISTIC_REGRESSION, max_iterations=3)
    )
    assert 0 < shuffle_bytes < ROWS * LENGTH / 2


def test_metadata_enrichment_uses_shuffled_hash_join_without_sort(session, strangers):
    metadata_schema = ", ".join(
        f"{name} string" for name in ("accession", *schemas.METADATA_FIELDS)
    )
    metadata_df = stage(create_local_df(session, [], metadata_schema))
    records_df = strangers.select("accession", lit("").alias("header"), "seq")
    enriched_df = silver.enrich_records(records_df, metadata_df)
    plan = enriched_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
