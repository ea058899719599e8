"""Extract segment, subtype, date, country and strain labels from free text."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    try_element_at,
    upper,
    when,
)

from seqlake.functions.text import (
    with_columns_evaluated_once,
    empty_to_null,
    extract_int,
    extract_first_match,
    whole_word_pattern,
    trim,
)
from seqlake.genome import SEGMENTS, UNKNOWN_SEGMENT

UNKNOWN_SOURCE = "unknown"

# Regex patterns for segment numbers, subtypes and strain names in headers and titles.
SEGMENT_PATTERN = whole_word_pattern(r"segment\s+([1-8])")
SUBTYPE_PATTERN = whole_word_pattern(r"H[0-9]{1,2}N[0-9]{1,2}")
STRAIN_NAME_PATTERN = r"(?i)(A/[^()]{3,90}?)\s*(?:\(H[0-9]+N[0-9]+\))?\)?[,\s]"


def segment_from_field(field: Column) -> Column:
    """Map a metadata value such as ``4``, ``RNA 4`` or ``ha`` to its segment number."""
    segment_by_alias = {
        alias: number
        for number, _, _, field_names, _ in SEGMENTS
        for alias in (f"{number}", f"SEGMENT {number}", f"RNA {number}", *field_names)
    }
    return _map_lookup(upper(trim(field)), segment_by_alias)


def segment_from_phrase(header: Column) -> Column:
    """Extract the segment number from the first ``segment n`` in the header."""
    return extract_int(header, SEGMENT_PATTERN)


def segment_from_genes(header: Column) -> Column:
    """Infer the segment from gene names in the header; null if ambiguous, to avoid mislabeling."""
    patterns = {
        segment.number: whole_word_pattern(
            "|".join(segment.header_names).replace(" ", r"\s+")
        )
        for segment in SEGMENTS
    }
    matches = (
        when(header.rlike(pattern), f"{number}") for number, pattern in patterns.items()
    )
    return extract_int(concat_ws(",", *matches), r"\A([0-9]+)\z")


def extract_subtype(text: Column) -> Column:
    """Extract the first subtype, normalized to upper case without leading zeros."""
    return regexp_replace(
        extract_first_match(text, SUBTYPE_PATTERN, 0),
        "(?i)H0?([0-9]+)N0?([0-9]+)",
        "H$1N$2",
    )


def extract_subtype_number(subtype: Column, letter: str) -> Column:
    """Extract the number after ``H`` or ``N`` in a subtype."""
    return extract_int(subtype, f"{letter}([0-9]+)")


def coalesce_with_source(
    df: DataFrame, name: str, data_type: str, **sources: Column
) -> DataFrame:
    """Coalesce ``sources`` into column ``name`` and record the source used in ``<name>_source``.

    Each source is evaluated at most once, and only for rows where all earlier sources are null.
    """
    tagged_values = (
        concat(lit(f"{source}:"), value) for source, value in sources.items()
    )
    parts = split(coalesce(*tagged_values, lit(UNKNOWN_SOURCE)), ":", 2)
    return with_columns_evaluated_once(df, _parts=parts).select(
        *df.columns,
        get("_parts", 1).cast(data_type).alias(name),
        get("_parts", 0).alias(f"{name}_source"),
    )


def extract_year(text: Column) -> Column:
    """Extract the first four consecutive digits as the year, regardless of date format."""
    return extract_int(text, "([0-9]{4})")


def date_precision(text: Column) -> Column:
    """Return the precision of an ISO date string: ``day``, ``month``, ``year`` or ``none``."""
    return (
        when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), "day")
        .when(text.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), "month")
        .when(text.rlike(r"\A[0-9]{4}\z"), "year")
        .otherwise("none")
    )


def extract_country(location: Column) -> Column:
    """Extract the country from a ``Country: town`` location."""
    return empty_to_null(trim(substring_index(location, ":", 1)))


def strain_key(
    isolate: Column | str = "isolate", accession: Column | str = "accession"
) -> Column:
    """Return the key that groups segments by strain: the isolate, falling back to the accession."""
    return coalesce(empty_to_null(trim(isolate)), accession)


def extract_strain_name(title: Column) -> Column:
    """Extract a strain name such as ``A/host/place/7/2001`` from a title."""
    return extract_first_match(title, STRAIN_NAME_PATTERN)


def gene_from_segment(segment: Column) -> Column:
    return _map_lookup(segment, {entry.number: entry.gene for entry in SEGMENTS})


def segment_or_unknown(segment: Column | str = "segment") -> Column:
    """Replace a null segment with `UNKNOWN_SEGMENT` for use as a partition value."""
    return coalesce(segment, lit(UNKNOWN_SEGMENT))


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)
