"""Compare a job's result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import importlib
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.cli import discover_jobs

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
    "bigint[]": "array<bigint>",
}
_FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in _FORBIDDEN_PLAN_NODES if node in plan], plan


def get_reference_sql(job: str) -> str | None:
    """Return the job's reference SQL, or None. Only jobs with exact results have one."""
    return getattr(
        importlib.import_module(f"{discover_jobs()[job].__module__}_sql"),
        job.upper(),
        None,
    )


def run_sql(
    data_dir: Path | str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"create view {path.stem} as select * from '{files}'")
        result = conn.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        spark_types = [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert the rows match in any order, comparing floats with a relative tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11)
        return left == right

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected_rows)
