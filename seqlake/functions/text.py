"""Text handling shared by all parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    get,
    inline,
    lit,
    nullif,
    regexp_extract_all,
    struct,
)

WHITE_SPACE = " \t\r\n\v\f"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` strips only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def whole_word_pattern(pattern: str) -> str:
    """Build a case-insensitive regex that matches with no adjacent letter, digit or underscore."""
    return rf"(?i)(?<![\p{{L}}\p{{Nd}}_])(?:{pattern})(?![\p{{L}}\p{{Nd}}_])"


def extract_first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null (not ``regexp_extract``'s "") if none."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def extract_int(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match as an integer; null if no match or the cast fails."""
    return extract_first_match(text, pattern).try_cast("int")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    The optimizer inlines a plain projection into every filter that references it, repeating
    expensive regexes over whole sequences. A single-row generator acts as an optimization barrier.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(struct_col)))
