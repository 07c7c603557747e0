"""Helpers for comparing a Spark result with a DuckDB query over the same source directory."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from seqledger.sources.schemas import LANDING_LOGS, REQUIRED_SOURCES

SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def run_sql(source_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query with each source table registered as a view, and return its rows."""
    with duckdb.connect() as connection:
        for name in (*REQUIRED_SOURCES, *LANDING_LOGS.values()):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.execute(query).fetchall()


def assert_matches_sql(
    actual_df: DataFrame, source_dir: str | Path, query: str
) -> None:
    """Assert that the schema and rows match the query's non-empty result, ignoring row order."""
    expected_dtypes = [
        (name, SPARK_TYPES.get(data_type.lower(), data_type.lower()))
        for name, data_type, *_ in run_sql(source_dir, f"DESCRIBE FROM ({query})")
    ]
    assert actual_df.dtypes == expected_dtypes
    expected = run_sql(source_dir, query)
    assert expected, "two empty results prove nothing"
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    extra = Counter(map(tuple, actual)) - Counter(map(tuple, expected))
    missing = Counter(map(tuple, expected)) - Counter(map(tuple, actual))
    extra, missing = (
        sorted(row_counts.elements(), key=_non_float_sort_key)
        for row_counts in (extra, missing)
    )
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
