"""Helpers to collect, normalize and compare Spark and DuckDB results."""

import datetime as dt
import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    tuples = [
        tuple(record[name] for name in columns or record)
        for record in collect_records(result)
    ]
    return sorted(tuples, key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    def value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (
            1,
            (
                value
                if isinstance(value, (int, float, str, bytes, dt.date))
                else repr(value)
            ),
        )

    # Floats may differ by rounding error, so use them only as tiebreakers.
    exact_keys = [
        (1, 0) if isinstance(value, float) else value_key(value) for value in row
    ]
    return (exact_keys, [value_key(value) for value in row])


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
