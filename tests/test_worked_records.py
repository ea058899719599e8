"""Test report queries on synthetic raw records and metadata against hand-computed results."""

from datetime import date

import pytest

from seqlake.queries import cleaning, ingestion
from seqlake.schemas import METADATA_FIELDS
from tests.support import assert_same_rows, rows_to_dicts, write_tables

RECORDS = [
    ("record_id", "raw_text"),
    (1, ">A1.1 virus (H5N1) segment 5\n" + "ACGT" * 125),
    (2, ">A1.2 virus\r\n" + "acgt\r\n" * 125),
    (3, ">B2.1 neuraminidase h03n02\n" + "GGC" * 100),
    (4, ">C3.1 PB1 and PB2\n" + "A" * 450 + "N" * 50),
    (5, ">D4 matrix, segment 8\n" + "AAG" * 1000),
    (6, ">E5.1 tiny\nAC"),
]
LABELS = "accver_s", "serotype_s", "segment_s"
METADATA = rows_to_dicts(
    (*LABELS, "countryfull_s", "collectiondate_s", "createdate_dt", "definition_s"),
    (
        "A1.1",
        "H5",
        "PB2",
        "Peru: Lima",
        "2000-03-01",
        "2001-02-03T00:00:00Z",
        "segment 4",
    ),
    (
        "A1.2",
        "H5N2",
        " ha ",
        " Chile ",
        "Mar-2005",
        "2001-12-01T00:00:00Z",
        "segment 4 of 8",
    ),
    ("D4.1", None, "9", ": nowhere", "1975", "1979-01-01T00:00:00Z", "H1N1"),
    ("Z9.1", "H1N1", "1", None, "2005-03", "soon", None),
)

EXPECTED = {
    cleaning.record_stats: [
        (1, "A1", "A1.1", "A1.1 virus (H5N1) segment 5", 500, 500, 0.0, 50.0),
        (2, "A1", "A1.2", "A1.2 virus", 500, 500, 0.0, 50.0),
        (3, "B2", "B2.1", "B2.1 neuraminidase h03n02", 300, 300, 0.0, 100.0),
        (4, "C3", "C3.1", "C3.1 PB1 and PB2", 500, 450, 10.0, 0.0),
        (5, "D4", "D4", "D4 matrix, segment 8", 3000, 3000, 0.0, 33.33),
    ],
    cleaning.metadata_best_row: [
        (accession, *map(row.get, METADATA_FIELDS))
        for accession, row in zip(["A1", "D4", "Z9"], METADATA[1:])
    ],
    cleaning.segment_resolution: [
        (1, "A1", 4, "metadata"),
        (2, "A1", 4, "metadata"),
        (3, "B2", 6, "header_gene"),
        (4, "C3", None, "unknown"),
        (5, "D4", 8, "header_segment"),
    ],
    cleaning.subtype_resolution: [
        (1, "A1", "H5N2", 5, 2, "metadata"),
        (2, "A1", "H5N2", 5, 2, "metadata"),
        (3, "B2", "H3N2", 3, 2, "header"),
        (4, "C3", None, None, None, "unknown"),
        (5, "D4", None, None, None, "unknown"),
    ],
    cleaning.label_provenance: [
        *[("segment", "metadata", 2, 40.0), ("segment", "header_segment", 1, 20.0)],
        *[("segment", "header_gene", 1, 20.0), ("segment", "unknown", 1, 20.0)],
        *[("subtype", "metadata", 2, 40.0), ("subtype", "header", 1, 20.0)],
        ("subtype", "unknown", 2, 40.0),
    ],
    cleaning.quality_gate_ledger: [
        (1, "min_length", 1, 4, 20.0),
        (2, "max_length", 1, 3, 20.0),
        (3, "ambiguity", 1, 2, 20.0),
        (4, "duplicate_accession", 1, 1, 20.0),
        (5, "duplicate_sequence", 0, 1, 0.0),
    ],
    cleaning.collection_date_place: [
        ("A1.1", 2000, "day", 2001, "Peru"),
        ("A1.2", 2005, "none", 2001, "Chile"),
        ("D4.1", 1975, "year", 1979, None),
        ("Z9.1", 2005, "month", None, None),
    ],
    ingestion.accession_reconcile: [
        *[("A1", 2, 2, "both"), ("D4", 1, 1, "both"), ("Z9", 0, 1, "metadata_only")],
        *[
            ("B2", 1, 0, "fasta_only"),
            ("C3", 1, 0, "fasta_only"),
            ("E5", 1, 0, "fasta_only"),
        ],
    ],
    ingestion.segment_search_overcount: [
        (segment, matches, 4, -1, 0.75)
        for segment, matches in enumerate([0, 0, 0, 2, 0, 0, 0, 1], 1)
    ],
    ingestion.download_plan: [
        (25, "pre1980", date(1900, 1, 1), date(1979, 12, 31), 1, 1),
        (25, "2001", date(2001, 1, 1), date(2001, 12, 31), 2, 1),
        (60_000, "pre1980", date(1900, 1, 1), date(1979, 12, 31), 1, 1),
        (60_000, "2001", date(2001, 1, 1), date(2001, 12, 31), 2, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {"fasta_records": rows_to_dicts(*RECORDS), "metadata_rows": METADATA}
    return write_tables(tmp_path_factory.mktemp("records"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder).drop("reason"), EXPECTED[query])
