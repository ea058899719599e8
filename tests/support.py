"""Shared test data builders and assertion helpers."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqlake.schemas import INPUT_TABLES


def random_sequence(rng, length):
    return "".join(rng.choices("ACGT", k=length))


def mutate_sequence(rng, seq, n_substitutions):
    bases = list(seq)
    for pos in rng.sample(range(len(seq)), n_substitutions):
        bases[pos] = rng.choice("ACGT".replace(bases[pos], ""))
    return "".join(bases)


def reference_kmer_counts(seq, k=8):
    kmers = (seq[start : start + k] for start in range(len(seq) - k + 1))
    return Counter(kmer for kmer in kmers if not kmer.strip("ACGT"))


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


def write_tables(data_dir, tables):
    """Write lists of dictionaries as Parquet input tables, filling missing columns with null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Query the Parquet tables in a directory with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(df, expected):
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert expected
    assert_same_rows(df, expected)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
