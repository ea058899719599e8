"""Parse raw FASTA records and compute sequence statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    instr,
    length,
    lit,
    nullifzero,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring_index,
    upper,
)

from seqlake.functions.numbers import percent
from seqlake.functions.text import empty_to_null, trim


def extract_header(raw_text: Column) -> Column:
    """Extract the trimmed header line without its leading ``>``."""
    return trim(substr(substring_index(raw_text, "\n", 1), lit(2)))


def extract_sequence(raw_text: Column) -> Column:
    """Concatenate the lines after the header, removing whitespace and converting to upper case."""
    body = substr(raw_text, nullifzero(instr(raw_text, "\n")))
    return upper(regexp_replace(coalesce(body, lit("")), r"\s", ""))


def extract_versioned_accession(header: Column) -> Column:
    """Extract the versioned accession from the start of a header."""
    return regexp_extract(header, r"\A\S*", 0)


def extract_title(header: Column) -> Column:
    """Extract the header text after the first token."""
    return regexp_replace(header, r"\A\S*\s*", "")


def strip_accession_version(versioned_accession: Column) -> Column:
    """Strip the version suffix from an accession, returning null if the result is empty."""
    return empty_to_null(substring_index(versioned_accession, ".", 1))


def sequence_hash(seq: Column) -> Column:
    """Return the SHA-256 hash used to identify duplicate sequences."""
    return sha2(seq, 256)


def ambiguous_count(seq: Column) -> Column:
    """Count the bases other than A, C, G and T."""
    return length(regexp_replace(seq, "[ACGT]+", ""))


def gc_percent(seq: Column) -> Column:
    """Return GC content as a percentage of all bases, to two decimals; 0 for an empty sequence."""
    non_gc_bases = replace(replace(seq, lit("G")), lit("C"))
    gc_count = octet_length(seq) - octet_length(non_gc_bases)
    return percent(gc_count, greatest(length(seq), lit(1)), 2)
