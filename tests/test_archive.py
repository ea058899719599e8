"""Tests for the end-to-end pipeline and the CLI."""

import pytest

from seqlake import cli
from seqlake.plans import archive, layout
from seqlake.queries.archive import lake_zone_inventory
from seqlake.queries.archive_sql import STAGE_OUTPUT_COUNTS
from seqlake.sources.inputs import read_input
from seqlake.streaming import jobs


def get_stages_with_status(lake, target_status):
    return {
        name
        for name, status in lake.read_report("run")["stages"].items()
        if status == target_status
    }


def test_stream_command_ingests_each_file_once(spark, lake, awkward_dir, tmp_path):
    read_input(spark, awkward_dir, "metadata_rows").write.parquet(
        str(tmp_path / "inbox")
    )
    for _ in range(2):
        cli.main(
            [
                "stream",
                "metadata",
                "--lake",
                lake.root.path,
                "--inbox",
                f"{tmp_path}/inbox",
            ]
        )
        assert lake.table(jobs.METADATA).version() == 1


def test_newly_landed_files_invalidate_all_stages(lake, monkeypatch):
    for name, (_, dependencies) in archive.STAGES.items():
        monkeypatch.setitem(archive.STAGES, name, (lambda _: None, dependencies))
    archive.run_stages(lake)
    assert set(archive.run_stages(lake).values()) == {"skipped"}
    lake.folder(layout.FASTA_FILES).write_text("late.fasta", ">LATE.1 a title\nACGT\n")
    assert set(archive.run_stages(lake).values()) == {"finished"}


def test_cli_lists_queries_and_writes_query_output(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.available_queries())
    cli.main(
        ["query", "dim_segment", "--data", small_dir, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8
