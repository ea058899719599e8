"""Tests for landing and scanning downloads against Python's csv, json and gzip modules."""

import csv
import gzip
import hashlib
import io
import json
import random
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from seqlake.functions.replies import extract_json_int
from seqlake.operators.downloads import validate_csv
from seqlake.plans import landing, layout
from seqlake.queries import ingestion
from seqlake.runtime import create_local_df
from seqlake.sources.delimited import read_metadata
from seqlake.sources.fasta import read_fasta
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Journal
from tests.awkward import HEADER
from tests.support import (
    assert_same_rows,
    random_sequence,
    read_table,
    collect_sorted_rows,
)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_csv_records(body):
    return list(csv.reader(io.StringIO(body, newline="")))


def csv_verdict(body):
    if not body:
        return "empty", 0, None
    if body[-1] not in "\r\n":
        return "truncated", 0, None
    header, *records = parse_csv_records(body)
    if "AccVer_s" not in header:
        return "unknown_header", 0, None
    for index, record in enumerate(records):
        if len(record) != len(header):
            return "wrong_width", index, index + 2
    return "ok", len(records), None


def parse_json_count(response):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            re.sub("[\x00-\x1f]", " ", response), parse_constant=reject_constant
        )["k"]
    except (ValueError, TypeError, KeyError):
        return None
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def visible_files(lake, name):
    directory = Path(lake.folder(name).path.removeprefix("file:"))
    return {path.name: path for path in directory.iterdir() if path.name[0] not in "._"}


def test_csv_integrity(spark, folder):
    expected = [
        (row["attempt_id"], row["file_name"], *csv_verdict(row["body"]))
        for row in read_table(folder, "metadata_files")
    ]
    assert_same_rows(ingestion.csv_integrity(spark, folder), expected)


def test_validate_csv_matches_reference_on_random_text(spark):
    rng = random.Random(1)
    tokens = ["AccVer_s", '"', '""', ",", "\n", "\r\n", "\r", "x", " "]
    headers = ["AccVer_s,b\n", "AccVer_s\n", ""]
    bodies = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=7)) + "\n"
        for _ in range(3000)
    ]
    bodies.append('AccVer_s\n"' + 'a""' * 60_000 + '"\n')
    validated_df = validate_csv(
        create_local_df(spark, enumerate(bodies), "n int, body string")
    )
    assert_same_rows(
        validated_df, [(n, *csv_verdict(body)) for n, body in enumerate(bodies)]
    )


def test_metadata_csv_scan(spark, folder):
    expected = [
        (row["attempt_id"], *(field or None for field in record))
        for row in read_table(folder, "metadata_files")
        if re.match(f"{HEADER}\r?\n", row["body"] or "") and row["body"].endswith("\n")
        for record in parse_csv_records(row["body"])[1:]
        if len(record) == 12
    ]
    assert_same_rows(ingestion.metadata_csv_scan(spark, folder), expected)


def test_records_with_wrong_field_count_are_quarantined(spark, tmp_path):
    empty_fields = "," * 11
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\nA{empty_fields}\n\nshort,row\r\n\r\nB{empty_fields},\nC{empty_fields}\n"
    )
    scan = read_metadata(spark, str(tmp_path))
    assert collect_sorted_rows(scan.rows, "accver_s") == [("A",), ("C",)]
    assert collect_sorted_rows(scan.malformed) == [
        ("a.csv", f"B{empty_fields},"),
        ("a.csv", "short,row"),
    ]


def test_very_wide_record_does_not_corrupt_adjacent_records(spark, tmp_path):
    empty_fields, wide_record = "," * 11, "," * 21_000
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\nA{empty_fields}\n{wide_record}\nB{empty_fields}\n"
    )
    scan = read_metadata(spark, str(tmp_path))
    assert collect_sorted_rows(scan.rows, "accver_s") == [("A",), ("B",)]
    assert collect_sorted_rows(scan.malformed) == [("a.csv", wide_record)]


def test_read_metadata_maps_columns_by_name_and_matches_csv_module(spark, tmp_path):
    rng, expected = random.Random(4), []
    for i in range(40):
        tokens = rng.choices(
            ['"', '""', ",", ",", "\n", "\r\n", "\r", "é", " ", "\\"], k=400
        )
        body = "Host_s,Other,AccVer_s\n" + "".join(tokens)
        (tmp_path / f"{i}.csv").write_bytes(body.encode())
        valid_records = (
            record for record in parse_csv_records(body)[1:] if len(record) == 3
        )
        expected += [
            (record[2] or None, record[0] or None, None) for record in valid_records
        ]
    scan = read_metadata(spark, str(tmp_path), lone_cr_ends=True)
    assert_same_rows(scan.rows.select("accver_s", "host_s", "region_s"), expected)


def test_quoted_carriage_return_at_end_of_record_is_preserved(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{HEADER}\n{"," * 11}"title\r"\n')
    assert collect_sorted_rows(
        read_metadata(spark, str(tmp_path)).rows, "definition_s"
    ) == [("title\r",)]


def test_land_metadata_files(spark, folder):
    attempts = read_table(folder, "metadata_files")
    attempts.sort(key=lambda row: (row["fetched_at"], row["attempt_id"]))
    expected = []
    for name in {row["file_name"] for row in attempts}:
        file_attempts = [row for row in attempts if row["file_name"] == name]
        validations = [
            (row["attempt_id"], *csv_verdict(row["body"])) for row in file_attempts
        ]
        valid_attempts = [
            (attempt_id, row_count)
            for attempt_id, result, row_count, _ in validations
            if result == "ok"
        ]
        attempt_id, row_count = valid_attempts[0] if valid_attempts else (None, None)
        status = {None: "failed", 0: "no_rows"}.get(row_count, "landed")
        expected.append(
            (
                name,
                status,
                len(file_attempts),
                len(file_attempts) - len(valid_attempts),
                attempt_id,
                row_count,
            )
        )
    assert_same_rows(ingestion.land_metadata_files(spark, folder), expected)


def test_metadata_landing_preserves_content_and_is_idempotent(spark, lake, awkward_dir):
    attempts_df = read_input(spark, awkward_dir, "metadata_files")
    bodies = dict(collect_sorted_rows(attempts_df, "attempt_id", "body"))
    status_df = landing.land_metadata_attempts(lake, attempts_df)
    landed = collect_sorted_rows(status_df.dropna(), "file_name", "attempt_id")
    files = visible_files(lake, layout.METADATA_FILES)
    assert {name: path.read_bytes() for name, path in files.items()} == {
        name: bodies[attempt_id].encode() for name, attempt_id in landed
    }
    assert collect_sorted_rows(
        landing.land_metadata_attempts(lake, attempts_df)
    ) == collect_sorted_rows(status_df)
    report = lake.read_report("metadata_landing")
    assert report["written"] == 0
    assert report["rejections"].keys() == {
        "empty",
        "truncated",
        "unknown_header",
        "wrong_width",
    }


def test_fasta_landing_resumes_and_exposes_only_complete_files(
    spark, lake, awkward_dir
):
    pages_df = read_input(spark, awkward_dir, "fasta_pages")
    landing.land_fasta_pages(lake, pages_df.filter("file_name = 'whole.fasta.gz'"))
    first_file = visible_files(lake, layout.FASTA_FILES)["whole.fasta.gz"]
    written_at = first_file.stat().st_mtime_ns
    first_file.with_name(".left-by-a-lost-task.part").write_bytes(b"half a file")

    status_df = landing.land_fasta_pages(lake, pages_df)
    files = visible_files(lake, layout.FASTA_FILES)
    texts = [gzip.decompress(path.read_bytes()) for path in files.values()]
    assert first_file.stat().st_mtime_ns == written_at
    assert lake.read_report("fasta_landing")["files"] == {"incomplete": 2, "landed": 3}
    assert sorted(
        (hashlib.sha256(text).hexdigest(),) for text in texts
    ) == collect_sorted_rows(status_df.dropna(), "sha256")


def test_fasta_landing_backfills_checksums_after_journal_failure(
    spark, lake, awkward_dir
):
    pages_df = read_input(spark, awkward_dir, "fasta_pages")
    with mock.patch.object(Journal, "add", side_effect=OSError), pytest.raises(OSError):
        landing.land_fasta_pages(lake, pages_df)
    status_df = landing.land_fasta_pages(lake, pages_df)
    assert lake.read_report("fasta_landing")["written"] == 0
    assert collect_sorted_rows(status_df) == collect_sorted_rows(
        ingestion.land_fasta_files(spark, awkward_dir)
    )


def test_read_fasta_returns_each_record_once_across_input_splits(spark, tmp_path):
    rng = random.Random(2)
    records = [
        f">{'>' * (n % 2)}R{n} A>G\n{random_sequence(rng, 90)}" for n in range(300)
    ]
    (tmp_path / "split.fasta").write_text("; a comment\n" + "\n".join(records[:200]))
    for start in (200, 251):
        text = "\n".join(records[start : start + 51])
        (tmp_path / f"{start}.fasta.gz").write_bytes(gzip.compress(text.encode()))
    settings = {
        "spark.sql.files.maxPartitionBytes": 5000,
        "spark.sql.files.openCostInBytes": 1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert_same_rows(
            read_fasta(spark, str(tmp_path)).select("raw_text"), zip(records)
        )
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_extract_json_int_matches_strict_parser(spark):
    # Generate synthetic responses, most of them intentionally invalid.
    rng = random.Random(3)
    values = [
        "1",
        "-0",
        "01",
        "1.0",
        "1e2",
        '"1"',
        "null",
        "true",
        "NaN",
        "[1]",
        '{"k":5}',
        "+1",
    ]
    values += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 50,
        '"a\x01b"',
        '"\\x"',
        "'1'",
    ]
    keys = ['"k"', '"k"', '"K"', '"\\u006b"', '"other"', "k"]
    responses = [None, "", "7", '[{"k":1}]', '{"k":1},{"k":2}', '{"k":1}]', '{"k":1,}']
    for _ in range(3000):
        members = (
            f"{rng.choice(keys)}:\t{rng.choice(values)}"
            for _ in range(rng.randint(1, 2))
        )
        responses.append(
            "{" + ",".join(members) + rng.choice(["}", "}", "}\x00", "} x", ""])
        )
    parsed_df = create_local_df(spark, zip(responses), "reply string").select(
        "reply", extract_json_int(col("reply"), "k")
    )
    assert_same_rows(
        parsed_df, [(response, parse_json_count(response)) for response in responses]
    )


def test_tolerant_json_parse(spark, small_dir):
    events = read_table(small_dir, "events")
    expected = []
    for event_type in {event["event_type"] for event in events}:
        counts = [
            parse_json_count(event["props"])
            for event in events
            if event["event_type"] == event_type
        ]
        valid_counts = [count for count in counts if count is not None]
        expected.append((event_type, len(counts), len(valid_counts), sum(valid_counts)))
    assert_same_rows(ingestion.tolerant_json_parse(spark, small_dir), expected)


def test_manifest_reconciliation_and_download_plan_reports(spark, lake, small_dir):
    raw_df = read_input(spark, small_dir, "fasta_records")
    metadata_df = read_input(spark, small_dir, "metadata_rows")
    landing.write_manifest(lake, raw_df, metadata_df)
    landing.reconcile_sources(lake, raw_df, metadata_df)
    batches_df = landing.plan_downloads(lake, metadata_df)
    manifest = lake.read_report("manifest")
    metrics = {row["metric"]: row["n"] for row in manifest["metrics"]}
    assert manifest["run_id"] == lake.run_id
    assert (
        metrics["shared_accessions"]
        == lake.read_report("accessions")["accessions"]["both"]
    )
    assert len(lake.read_report("download_plan")["largest_years"]) == 6
    exported_df = spark.read.csv(
        f"{lake.root.path}/exports/download_plan/*", header=True
    )
    assert exported_df.count() == batches_df.count()
