"""Helpers to compare results ignoring row order and run the reference SQL definitions in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellgrid.definitions import build_definition_sql
from dwellgrid.sources.schemas import LAYER_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the layers in ``data_dir``."""
    with duckdb.connect() as connection:
        # Load into tables first: on Parquet, DuckDB relies on min/max statistics that exclude NaN.
        for layer in LAYER_SCHEMAS:
            if layer in statement:
                connection.read_parquet(str(Path(data_dir, f"{layer}.parquet"))).create(
                    layer
                )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition against the layers in ``data_dir`` and return its rows."""
    return collect_dicts(run_sql(build_definition_sql(name), data_dir))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows of a result as dictionaries."""
    return _to_arrow_table(result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as row tuples, in a sort order robust to rounding errors."""
    table = _to_arrow_table(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, counting duplicates but ignoring order and rounding errors."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _fields(actual) == _fields(expected), (_fields(actual), _fields(expected))
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _fields(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is None, value)
        for value in row
        if not isinstance(value, (float, list, dict))
    ]
    rounded = [f"{value + 0.0:+024.4f}" for value in row if isinstance(value, float)]
    return [(is_null, type(value).__name__, value) for is_null, value in exact], rounded


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other
