"""Parse and validate CSV downloads and JSON responses from remote services."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    from_json,
    get,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    transform,
    try_variant_get,
    when,
)

_LINE_END = r"\r\n|\n|\r"
# Quoting begins only at the start of a field. An unterminated quote consumes the remaining input.
_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def csv_records(text: Column, split_on_bare_cr: bool) -> Column:
    """Split CSV text into non-empty records, without line terminators."""
    unquoted = r"[^,\r\n]*+" if split_on_bare_cr else r"(?:[^,\r\n]++|\r(?!\n))*+"
    field = f"(?:{_QUOTED})?+{unquoted}"
    line_end = _LINE_END if split_on_bare_cr else r"\r?\n"
    record_pattern = rf"({field}(?:,{field})*+)(?:{line_end}|\z)"
    return array_remove(regexp_extract_all(text, lit(record_pattern)), "")


def csv_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    return regexp_extract_all(
        concat(lit(","), record), lit(f",((?:{_QUOTED})?+[^,]*+)")
    )


def csv_value(field: Column) -> Column:
    """Unquote a CSV field. Any text after the closing quote is kept verbatim."""
    quoted, suffix = (
        regexp_extract(field, r'(?s)"((?:[^"]++|"")*+)"?(.*)', n) for n in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def csv_field_counts(text: Column) -> Column:
    """Count the fields in each CSV record. A blank line has zero fields."""
    masked_text = regexp_replace(text, rf"(?<![^,\r\n]){_QUOTED}", "q")
    records = split(regexp_replace(masked_text, rf"(?:{_LINE_END})\z", ""), _LINE_END)

    def count_fields(record: Column) -> Column:
        num_commas = octet_length(record) - octet_length(replace(record, lit(",")))
        return when(record == "", 0).otherwise(num_commas + 1)

    return transform(records, count_fields)


def csv_header_has(text: Column, name: str) -> Column:
    """Check whether the CSV header has a field equal to ``name``, quoted or unquoted."""
    quoted_variants = (f'"{name[:end]}"{name[end:]}' for end in range(len(name) + 1))
    name_pattern = (
        rf"(?:{'|'.join(map(re.escape, [name, *quoted_variants]))})(?![^,\r\n])"
    )
    return text.rlike(rf"\A(?:(?!{name_pattern}){_FIELD},)*+{name_pattern}")


def extract_json_int(response: Column, key: str) -> Column:
    """Extract a top-level 32-bit integer from a JSON object; null for other values or invalid JSON.

    Unescaped control characters, which some services emit in strings, are treated as spaces.
    """
    # Spark stops parsing after the first value. To detect trailing content, append a sentinel
    # that the response cannot itself contain: its own hash.
    sentinel = md5(response)
    sanitized = regexp_replace(response, r"[\x00-\x1F]", " ")
    wrapped = concat(lit("["), sanitized, lit(f',{{"{key}":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, f"array<struct<`{key}`: variant>>", _STRICT_JSON)[key]

    def extract_valid_int(values: Column) -> Column:
        value = get(values, 0)
        has_sentinel = try_variant_get(get(values, 1), "$", "string") == sentinel
        is_integer = schema_of_variant(value) == "BIGINT"
        return when(has_sentinel & is_integer, try_variant_get(value, "$", "int"))

    # Bind the result to a lambda argument so the response is parsed once, not once per reference.
    return transform(array(parsed), extract_valid_int)[0]
