"""Schemas for job input and output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The header of the metadata source's CSV files.
METADATA_HEADER = (
    "AccVer_s",
    "Serotype_s",
    "Segment_s",
    "Host_s",
    "CountryFull_s",
    "Region_s",
    "CollectionDate_s",
    "SLen_i",
    "Completeness_s",
    "Isolate_s",
    "CreateDate_dt",
    "Definition_s",
)
METADATA_FIELDS = tuple(name.lower() for name in METADATA_HEADER)
METADATA = ", ".join(f"{name} string" for name in METADATA_FIELDS)

SEQUENCES = """
    accession string, title string, seq string, segment int, isolate string, subtype string,
    host string, country string, region string, collection_year int, release_year int
"""

DEDUP_COLUMNS = "seq_hash string, copies bigint, is_representative boolean"

SILVER = f"""
    {SEQUENCES}, {DEDUP_COLUMNS}, accver string, header string, seq_length int, acgt_count int,
    ambiguous_pct double, gc_pct double, segment_source string, subtype_source string,
    location string, collection_date string, date_precision string, completeness string,
    segment_part int
"""

INPUT_TABLES = {
    "fasta_pages": """
        reply_id bigint, file_name string, page_no int, page_count int, fetched_at timestamp,
        body string
    """,
    "metadata_files": "attempt_id bigint, file_name string, fetched_at timestamp, body string",
    "fasta_records": "record_id bigint, file_name string, landed_at timestamp, raw_text string",
    "metadata_rows": f"{METADATA}, file_name string, landed_at timestamp",
    "curated_sequences": SEQUENCES,
    "similarity_links": "src string, dst string, similarity double, segment int",
    "lineage_members": """
        accession string, lineage_id string, segment int, strain string, subtype string,
        host string, country string, region string, collection_year int, released_at timestamp
    """,
    "model_scores": """
        accession string, task string, algorithm string, actual string,
        scores array<struct<label: string, probability: double>>
    """,
    "events": "event_id bigint, event_type string, props string",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the declared columns in order, raising if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df.select(*expected_types)
