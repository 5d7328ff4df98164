"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from coursegauge.sources import storage
from coursegauge.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each declared table found in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(connection, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts."""
    relation = connection.sql(sql)
    return [
        dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
    ]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df)), key=_nulls_first_key
    )


def list_staging_dirs(spark: SparkSession) -> set[str]:
    """Return the staging directories under the shared storage root."""
    return set(
        storage.glob(spark, f"{storage.get_shared_root(spark)}/coursegauge-stage-*")
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _nulls_first_key(value):
    if isinstance(value, list | tuple):
        return (1, [_nulls_first_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _mask_floats(row: tuple) -> tuple:
    return tuple(0.0 if isinstance(value, float) else value for value in row)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    if actual and expected:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    left, right = (
        [_normalize_value(list(row.values())) for row in rows]
        for rows in (actual, expected)
    )
    actual_counts = Counter(map(_mask_floats, left))
    expected_counts = Counter(map(_mask_floats, right))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:2]}, missing {list(expected_counts - actual_counts)[:2]}"
    left, right = (
        sorted(
            rows,
            key=lambda row: (
                _nulls_first_key(_mask_floats(row)),
                _nulls_first_key(row),
            ),
        )
        for rows in (left, right)
    )
    for actual_row, expected_row in zip(left, right, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    return [
        _normalize_value(row["result"])
        for row in collect_dicts(df.select(function(df["value"]).alias("result")))
    ]


def assert_column_mapping(
    spark: SparkSession,
    function: Callable[[Column], Column],
    cases: dict,
    data_type: str = "string",
) -> None:
    """Assert that the column function maps each key of ``cases`` to its value."""
    results = dict(
        zip(
            cases, apply_column_function(spark, function, cases, data_type), strict=True
        )
    )
    assert results == {
        input_value: _normalize_value(expected)
        for input_value, expected in cases.items()
    }
