"""Test helpers for comparing DataFrames with each other and with DuckDB results."""

import contextlib
import csv
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read the rows of a CSV directory in file name order, without Spark."""
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows.extend(csv.DictReader(file))
    return rows


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order, with floats within :data:`TOLERANCE`."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            str(field.type.value_type if pa.types.is_list(field.type) else field.type),
        )
        for field in table.schema
    ]


def _sorted(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return False
