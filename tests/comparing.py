"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

# Scores are rounded to 9 decimals, and the two engines may round a near-tie differently.
TOLERANCE = 2e-9


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return _sort_nulls_first(map(tuple, selected.collect()))


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    for actual_row, expected_row in zip(
        *(
            _to_sorted_tuples(table, exact_cols + float_cols)
            for table in (actual, expected)
        )
    ):
        assert actual_row[: len(exact_cols)] == expected_row[: len(exact_cols)]
        if actual_row != expected_row:
            assert actual_row[len(exact_cols) :] == pytest.approx(
                expected_row[len(exact_cols) :], 1e-12, TOLERANCE
            )


def _get_column_types(table):
    return [(column.name, str(column.type)) for column in table.schema]


def _to_sorted_tuples(table, columns):
    return _sort_nulls_first(zip(*(table[name].to_pylist() for name in columns)))


def _sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
