"""Restarts and replayed batches of the streaming jobs."""

import re
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from seqlake.queries import cleaning_sql, streams, streams_sql
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Journal
from seqlake.streaming import jobs
from seqlake.streaming.feeds import read_parquet_stream, run_available_now, replay
from tests.support import assert_matches_sql, read_table, run_sql


def verdicts(lake):
    both = (
        lake.table(jobs.PASSED_RECORDS)
        .read()
        .union(lake.table(jobs.QUARANTINED_RECORDS).read())
    )
    return both.select("record_id", "accession", "seq_length", "verdict")


CASES = {
    jobs.gate_records: ("fasta_records", verdicts, cleaning_sql.QUALITY_GATE_RESULTS),
    jobs.upsert_metadata: (
        "metadata_rows",
        partial(jobs.read_upserted, name=jobs.METADATA),
        cleaning_sql.DEDUPLICATED_METADATA_WITH_COUNTS,
    ),
    jobs.track_first_seen: (
        "lineage_members",
        partial(jobs.read_upserted, name=jobs.FIRST_SEEN),
        streams_sql.LINEAGE_FIRST_SEEN,
    ),
    jobs.count_kmers: (
        "curated_sequences",
        lambda lake: lake.table(jobs.KMER_COUNTS).read(),
        streams_sql.KMER_TOTALS,
    ),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_a_batch_stored_just_before_a_crash_counts_once(
    spark, lake, awkward_dir, monkeypatch, job
):
    table, result, statement = CASES[job]
    rows = read_input(spark, awkward_dir, table)
    inbox = lake.folder("inbox").path
    add = Journal.add

    def add_then_crash(journal, document):
        add(journal, document)
        raise OSError("power cut")

    def run():
        run_available_now(job(lake, read_parquet_stream(spark, inbox, rows.schema)))

    rows.filter("hash(*) < 0").write.parquet(f"{inbox}/first")
    run()
    rows.filter("hash(*) >= 0").write.parquet(f"{inbox}/second")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Journal, "add", add_then_crash)
        run()
    run()
    assert_matches_sql(result(lake), awkward_dir, statement)


def test_a_run_without_new_files_lands_nothing(spark, lake, awkward_dir):
    raw = read_input(spark, awkward_dir, "fasta_records")
    inbox = lake.folder("inbox").path
    raw.repartition(3).write.parquet(inbox)
    for _ in range(2):
        run_available_now(
            jobs.land_records(
                lake, read_parquet_stream(spark, inbox, raw.schema, batch_bytes=1)
            )
        )
        assert jobs.read_appended(lake, jobs.LANDED_RECORDS).count() == raw.count()


def test_an_empty_table_leaves_an_empty_result(spark, lake, awkward_dir):
    nothing = read_input(spark, awkward_dir, "lineage_members").limit(0)
    replay(nothing, partial(jobs.track_first_seen, lake), ["accession"])
    assert jobs.read_upserted(lake, jobs.FIRST_SEEN).isEmpty()


def test_streamed_records_get_the_segment_of_their_header(spark, medium_dir):
    scores = streams.stream_segment_scoring(spark, medium_dir).collect()
    _, judged = run_sql(medium_dir, cleaning_sql.QUALITY_GATE_RESULTS)
    passed = sorted(record for record, _, _, verdict in judged if verdict == "passed")
    assert sorted(row.record_id for row in scores) == passed
    texts = {
        row["record_id"]: row["raw_text"]
        for row in read_table(medium_dir, "fasta_records")
    }
    named = [
        (row, re.search(r"segment ([1-8])\b", texts[row.record_id])) for row in scores
    ]
    assert (
        np.mean(
            [row.predicted_segment == int(found[1]) for row, found in named if found]
        )
        >= 0.9
    )
