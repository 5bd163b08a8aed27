"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from editpulse import definitions
from editpulse.sources.schemas import TABLES


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the total rows output by scans. ``df`` must have been collected with AQE disabled."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def query(data_dir, statement: str) -> list[dict]:
    """Run DuckDB SQL over the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_sql_definition(data_dir, name: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows."""
    return query(data_dir, definitions.sql(name))


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    values = [
        sorted(value.items()) if isinstance(value, dict) else value for value in values
    ]
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 7) for value in values if isinstance(value, float)
    ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name]) for name in actual_row
        }
        mismatches = {
            name: pair for name, pair in mismatches.items() if not _close(*pair)
        }
        assert not mismatches, f"(found, wanted) {mismatches} in {actual_row}"
