"""Tests for lake tables, keyed upserts, reports and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from seqlake import runtime, schemas
from seqlake.runtime import create_local_df
from seqlake.sources.keyed import KeyedTable
from seqlake.sources.lake import LAKE_SETTING, SHARED_DISK_SETTING, Lake
from tests.support import collect_sorted_rows


def create_parts_df(spark, *rows):
    return create_local_df(spark, rows, "name string, part int")


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("zone/table")
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("stop")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.write(failing_df.toDF("part"))
    assert table.read_if_exists() is None
    table.write(create_parts_df(spark, ("kept", 1)))
    with pytest.raises(PySparkException):
        table.write(failing_df.toDF("part"))
    assert collect_sorted_rows(table.read()) == [("kept", 1)]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, lake):
    table = lake.table("zone/table", "part")
    table.write(create_parts_df(spark, ("a", 1), ("b", 11), ("c", -1), ("d", 2)))
    table.replace_partitions(create_parts_df(spark, ("new", 1)), [1, 2])
    assert collect_sorted_rows(table.read()) == [("b", 11), ("c", -1), ("new", 1)]


def test_empty_table_preserves_schema(spark, lake):
    stored_df = lake.table("zone/table", "part").write(create_parts_df(spark))
    assert (stored_df.dtypes, stored_df.count()) == (
        [("name", "string"), ("part", "int")],
        0,
    )


def test_small_upserts_do_not_rewrite_large_table(spark, lake):
    def create_batch_df(start, end, version):
        return spark.range(start, end).select("id", lit(version).alias("mark"))

    table = KeyedTable(lake, "zone/keyed", ["id"])
    table.upsert(create_batch_df(0, 200_000, 0))
    initial_files = set(table.read().inputFiles())
    initial_size = lake.root.size()
    for version in range(1, 5):
        table.upsert(
            create_batch_df(199_920 + 10 * version, 199_970 + 10 * version, version)
        )
    assert (
        initial_files < set(table.read().inputFiles())
        and lake.root.size() < 1.05 * initial_size
    )
    counts_by_version = dict(table.read().groupBy("mark").count().collect())
    assert counts_by_version == {0: 199_930, 1: 10, 2: 10, 3: 10, 4: 50}

    table.upsert(create_batch_df(100, 400_000, 5))
    assert not initial_files & set(table.read().inputFiles())
    assert dict(table.read().groupBy("mark").count().collect()) == {0: 100, 5: 399_900}


def test_appends_are_compacted_to_keep_commits_small(spark, lake):
    table = lake.table("zone/table")
    for batch_id in range(18):
        table.append(create_parts_df(spark, ("a", batch_id)), batch_id=batch_id)
    assert len(table.folder_sizes()) == 3 and table.properties() == {"batch_id": 17}
    assert sorted(collect_sorted_rows(table.read())) == [
        ("a", batch_id) for batch_id in range(18)
    ]


def test_tables_use_zstd_regardless_of_session_codec(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    df = create_parts_df(session, ("a", 1))
    for stored_df in (lake.table("zone/table").write(df), runtime.stage(df)):
        assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {"zstd"}


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, lake):
    table = lake.table("zone/table", "part")
    table.write(create_parts_df(spark, ("old", 1)))
    table.write(create_parts_df(spark, ("new", 1)))
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.folder.path)


def test_cluster_rejects_local_lake_unless_configured_as_shared(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("seqlake.sources.lake.is_single_process", lambda _: False)
    session = spark.newSession()
    with pytest.raises(ValueError, match="is local"):
        Lake(session, str(tmp_path))
    runtime.get_shared_folder(session)
    assert Lake.scratch(session).root.exists()
    session.conf.set(SHARED_DISK_SETTING, "true")
    session.conf.set(LAKE_SETTING, str(tmp_path))
    assert Lake.configured(session).root.path == f"file:{tmp_path}"


def test_read_report_returns_latest_version(lake):
    assert lake.read_report("note") is None
    for number in range(11):
        lake.write_report("note", number=number, place="Ålund")
    assert lake.read_report("note").items() >= {"number": 10, "place": "Ålund"}.items()


def test_inventory_counts_all_files_per_zone(lake):
    lake.folder("one/deep/down").write_text("a.txt", "12345")
    lake.folder("one/_commits").write_text("b.txt", "123")
    lake.folder("two").write_text("c.txt", "1")
    assert collect_sorted_rows(lake.inventory()) == [("one", 2, 8), ("two", 1, 1)]


def test_scratch_folder_is_created_in_configured_checkpoint_dir(spark, tmp_path):
    original_folder = runtime.get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    assert (
        Path(runtime.create_scratch_folder(session).path.removeprefix("file:")).parent
        == tmp_path
    )
    assert runtime.get_shared_folder(spark) == original_folder


def test_enforce_schema_reports_all_mismatched_columns(spark):
    with pytest.raises(
        schemas.SchemaMismatch, match="part should be string but is int; size"
    ):
        schemas.enforce_schema(
            create_parts_df(spark), "name string, part string, size int"
        )
