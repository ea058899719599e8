"""Tests for the clean table, its data quality report and the archive merge."""

import pytest

from seqlake.operators import records
from seqlake.plans import landing, layout, silver
from seqlake.queries import cleaning
from seqlake.runtime import create_local_df
from seqlake.schemas import METADATA, SEQUENCES
from tests.support import read_table, collect_sorted_rows


def parse(spark, *texts):
    return records.parse_records(create_local_df(spark, zip(texts), "raw_text string"))


def sequences(spark, *rows):
    padded = [
        (accession, "", seq, segment, *[None] * 7) for accession, seq, segment in rows
    ]
    return create_local_df(spark, padded, SEQUENCES)


def test_parsing_normalizes_sequence_whitespace_and_case(spark):
    parsed = parse(
        spark, ">AB1.1 mut A>G\nACGTACGN", ">AB1.1 mut A>G \r\nac g\r\n\ntACGn\n"
    )
    actual = collect_sorted_rows(
        parsed, "accession", "header", "seq", "ambiguous_pct", "gc_pct"
    )
    assert actual == [("AB1", "AB1.1 mut A>G", "ACGTACGN", 12.5, 50.0)] * 2


@pytest.mark.parametrize(
    ("title", "fields", "labels"),
    [
        ("segment 6 (h05n1)", (None, " pb2 "), (1, "metadata", "H5N1", "header")),
        (
            "segment 6 (HA) H1N1",
            ("h3n2", "9"),
            (6, "header_segment", "H3N2", "metadata"),
        ),
        ("M1 and M2 genes", ("H3", None), (7, "header_gene", None, "unknown")),
        ("HA-NP=fusion H5N1v", (None, None), (None, "unknown", None, "unknown")),
    ],
)
def test_labels_follow_source_precedence(spark, title, fields, labels):
    metadata = records.deduplicate_metadata(
        create_local_df(spark, [("X.1", *fields, *[None] * 9)], METADATA)
    )
    labelled = records.with_labels(parse(spark, f">X.2 {title}\nACGT"), metadata)
    assert collect_sorted_rows(
        labelled, "segment", "segment_source", "subtype", "subtype_source"
    ) == [labels]


def test_reingesting_records_leaves_clean_table_unchanged(lake, awkward_dir):
    landing.import_tables(lake, awkward_dir)
    initial_rows = collect_sorted_rows(silver.build_clean_table(lake))
    initial_read_count = lake.read_report("quality")["records_read"]
    landing.import_tables(lake, awkward_dir)
    landing.import_tables(lake, awkward_dir, delivery="again")
    rebuilt_df = silver.build_clean_table(lake)
    report = lake.read_report("quality")
    assert collect_sorted_rows(rebuilt_df) == initial_rows
    assert (report["records_read"], report["records_kept"]) == (
        2 * initial_read_count,
        len(initial_rows),
    )
    assert all(
        report[section] for section in ("ledger", "label_sources", "completeness")
    )
    assert any("/segment_part=-1/" in path for path in rebuilt_df.inputFiles())


def test_merge_updates_partitions_and_duplicate_flags_idempotently(spark, lake):
    existing_rows = [
        ("B", "AAAA", 1),
        ("C", "AAAA", 1),
        ("D", "CCCC", None),
        ("E", "TTTT", 2),
    ]
    silver.initialize_archive(lake, sequences(spark, *existing_rows))
    incoming = sequences(spark, ("A", "CCCC", 3), ("B", "GGGG", None), ("E", "TTT", 5))
    merged = silver.merge_into_archive(lake, incoming)
    columns = "accession", "action", "segment_part", "copies", "is_representative"
    assert collect_sorted_rows(merged, *columns) == [
        ("A", "inserted", 3, 2, True),
        ("B", "replaced", -1, 1, True),
        ("C", "kept", 1, 1, True),
        ("D", "kept", -1, 2, False),
        ("E", "kept", 2, 1, True),
    ]
    silver.merge_into_archive(lake, incoming)
    assert collect_sorted_rows(
        lake.table(layout.ARCHIVE).read()
    ) == collect_sorted_rows(merged.drop("action"))


def test_length_quantiles(spark, medium_dir):
    seqs = [row["seq"] for row in read_table(medium_dir, "curated_sequences")]
    lengths, count = sorted(map(len, seqs)), len(seqs)
    summary = cleaning.length_quantiles(spark, medium_dir).first()
    assert (summary.sequences, summary.min_length) == (count, lengths[0])
    assert summary.max_length == lengths[-1]
    for name, rank in (
        ("p25", count // 4),
        ("p50", count // 2),
        ("p75", 3 * count // 4),
    ):
        assert summary[name] in lengths[rank - 2 : rank + 1]
    assert summary.mean_length == pytest.approx(sum(lengths) / count, abs=0.05)
    clean_count = sum(not seq.strip("ACGT") for seq in seqs)
    assert summary.clean_pct == pytest.approx(100 * clean_count / count, abs=0.05)
