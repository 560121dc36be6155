"""Helpers for comparing job output with expected rows, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np


def _normalise_value(value):
    if isinstance(value, (np.ndarray, np.generic)):
        value = value.tolist()
    if isinstance(value, datetime):
        return value.timestamp()
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def collect_rows(df):
    """Collect the rows of a DataFrame as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _row_sort_key(row):
    exact_values = [value for value in row if not isinstance(value, (float, tuple))]
    return repr(exact_values), repr(
        [round(value, 5) for value in row if isinstance(value, float)]
    )


def _values_match(actual, expected, tolerance):
    if isinstance(expected, tuple) and isinstance(actual, tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return (
            abs(actual - expected) <= tolerance
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the rows match `expected`, which must be non-empty. Floats may differ by up to `tolerance`."""
    actual, expected = (
        sorted(map(_normalise_value, rows), key=_row_sort_key)
        for rows in (collect_rows(df), expected)
    )
    assert expected, "nothing is expected, so the comparison would prove nothing"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{df.columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    """Assert that the columns and rows match the result of a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(query)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
