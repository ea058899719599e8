"""Tests for ingesting downloads into the archive and assigning new records to existing lineages."""

import random
from datetime import datetime
from unittest import mock

import pytest

from seqlake import cli
from seqlake.plans import ingest, layout, silver
from seqlake.queries import ingestion, lineages
from tests.support import (
    assert_same_rows,
    reference_kmer_counts,
    mutate_sequence,
    random_sequence,
    collect_sorted_rows,
    write_tables,
)

RNG = random.Random(12)
FOUNDER, LONER, STRANGER = (random_sequence(RNG, 900) for _ in range(3))
COUSIN, CHILD = (mutate_sequence(RNG, FOUNDER, 1) for _ in range(2))
NOON = datetime(2024, 1, 1, 12)

CURATED = [
    {"accession": accession, "title": "old", "seq": seq, "segment": segment}
    for accession, seq, segment in [
        ("A", FOUNDER, 4),
        ("B", COUSIN, 4),
        ("C", LONER, 4),
    ]
]


def record(header, seq):
    return f">{header}\n{seq}\n"


def write_download_tables(data_dir, late_page):
    new_record = record("N1.1 segment 4 (H5N1)", CHILD)
    duplicate = record("N2.1 nothing", STRANGER)
    pages = [
        (
            "a.fasta.gz",
            1,
            1,
            new_record + record("S.1 short", "ACGT" * 9) + record("B.2", COUSIN[:600]),
        ),
        ("a.fasta.gz", 1, 1, new_record),
        (
            "b c.fasta.gz",
            1,
            1,
            duplicate + duplicate + record("A.2 segment 6", FOUNDER),
        ),
        ("b.fasta.gz", 1, 1, duplicate),
        ("late.fasta.gz", 1, 2, record("L1.1", LONER)),
        ("late.fasta.gz", 2, 2, late_page),
    ]
    attempts = [
        ("m.csv", "Segment_s,AccVer_s\nNA,N2.1\n"),
        ("cut.csv", "AccVer_s\nN1.1"),
    ]
    fields = "file_name", "page_no", "page_count", "body"
    tables = {
        "fasta_pages": [
            dict(zip(fields, page), reply_id=n, fetched_at=NOON)
            for n, page in enumerate(pages)
        ],
        "metadata_files": [
            {"attempt_id": n, "file_name": name, "fetched_at": NOON, "body": body}
            for n, (name, body) in enumerate(attempts)
        ],
        "curated_sequences": CURATED,
    }
    tables["fasta_pages"] = [page for page in tables["fasta_pages"] if page["body"]]
    data_dir.mkdir()
    return write_tables(data_dir, tables)


def test_ingest_downloads_reports_every_fasta_file(spark, tmp_path):
    assert collect_sorted_rows(
        ingestion.ingest_downloads(
            spark, write_download_tables(tmp_path / "early", None)
        )
    ) == [
        ("a.fasta.gz", "landed", 3, 2, 2, 0, 1, 1, 1, 0),
        ("b c.fasta.gz", "landed", 3, 3, 2, 1, 2, 0, 1, 1),
        ("b.fasta.gz", "landed", 1, 1, 0, 0, 0, 0, 0, 0),
        ("late.fasta.gz", "incomplete", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_ingestion_resumes_skips_completed_stages_and_loads_late_arriving_pages(
    lake, tmp_path
):
    def run_ingest(data_dir):
        cli.main(["ingest", "--lake", lake.root.path, "--data", data_dir])
        stages = lake.read_report("ingestion")["stages"]
        return [name for name in ingest.STAGES if stages[name] == "finished"]

    initial_dir = write_download_tables(tmp_path / "early", None)
    failing_merge = mock.patch.object(silver, "merge_into_archive", side_effect=OSError)
    with failing_merge, pytest.raises(OSError):
        run_ingest(initial_dir)
    assert run_ingest(initial_dir) == ["merge"]
    assert run_ingest(initial_dir) == []
    assert run_ingest(
        write_download_tables(tmp_path / "later", record("L2.1", LONER))
    ) == ["pages", "clean", "merge"]
    assert collect_sorted_rows(
        lake.table(layout.ARCHIVE).read(), "accession", "segment_part", "copies"
    ) == [
        *[("A", 6, 1), ("B", 4, 1), ("C", 4, 3)],
        *[("L1", -1, 3), ("L2", -1, 3), ("N1", 4, 1), ("N2", 6, 1)],
    ]
    assert (
        lake.read_report("manifest")
        and lake.read_report("quality")["records_kept"] == 6
    )


@pytest.fixture
def arrivals(tmp_path):
    texts = [
        record("A.2 segment 4", FOUNDER),
        record("N1.1 segment 4", CHILD),
        record("N2.1 of no segment", CHILD),
        record("N3.1 segment 5", CHILD),
        record("N4.1 segment 4", LONER),
        record("N5.1 segment 4", STRANGER),
        record("N6.1 segment 4", STRANGER + "A"),
    ]
    raw_records = [{"record_id": n, "raw_text": text} for n, text in enumerate(texts)]
    tables = {
        "fasta_records": raw_records,
        "metadata_rows": [],
        "curated_sequences": CURATED,
    }
    return write_tables(tmp_path, tables)


def test_new_records_are_assigned_lineage_of_nearest_archive_sequence(spark, arrivals):
    child_kmers = reference_kmer_counts(CHILD).keys()
    founder_kmers = reference_kmer_counts(FOUNDER).keys()
    jaccard = round(
        len(child_kmers & founder_kmers) / len(child_kmers | founder_kmers), 4
    )
    assert collect_sorted_rows(lineages.place_new_sequences(spark, arrivals)) == [
        ("A", 4, "A", 1.0, "S_4_A", "placed"),
        ("N1", 4, "A", jaccard, "S_4_A", "placed"),
        ("N2", None, "A", jaccard, "S_4_A", "placed"),
        ("N3", 5, None, None, None, "novel"),
        ("N4", 4, "C", 1.0, None, "unlinked"),
        ("N5", 4, None, None, None, "novel"),
        ("N6", 4, None, None, None, "novel"),
    ]


def test_placement_is_skipped_on_rerun(lake, arrivals, capsys):
    cli_args = ["--lake", lake.root.path, "--data", arrivals]
    cli.main(["land", *cli_args])
    silver.build_clean_table(lake)
    for _ in range(2):
        cli.main(["place", *cli_args])
    assert capsys.readouterr().out.split() == ["place", "finished", "place", "skipped"]


def test_coverage_counts_sequences_without_lineage(spark, arrivals):
    expected = [(4, "HA", 3, 3, 1, 2, 1, 100 / 3)]
    assert_same_rows(lineages.lineage_coverage(spark, arrivals), expected)
