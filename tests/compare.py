"""Helpers for comparing Spark results against DuckDB or other Spark results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflake.sources.tables import LANDING_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB, with the landing tables registered as views."""
    with duckdb.connect() as connection:
        for table in LANDING_SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, column types and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_cells_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with floating-point columns last, so rounding error cannot reorder rows that differ elsewhere."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    column_values = [
        [
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in column.to_pylist()
        ]
        for column in columns
    ]

    def sort_key(row: tuple) -> list:
        return [
            (cell is None, round(cell, 7) if isinstance(cell, float) else cell)
            for cell in map(_replace_nan, row)
        ]

    return sorted(zip(*column_values), key=sort_key)


def _replace_nan(cell):
    return math.inf if cell != cell else cell


def _cells_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
