"""Helpers for building small DataFrames and comparing them regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lodgelens import schemas
from lodgelens.session import ROWS_PER_TASK, SMALL_TABLE_ROWS
from lodgelens.sources.tables import literal_table, table_path, replace_nan_with_null

DEFAULT_LISTING = {
    "id": 1,
    "property_type": "Apartment",
    "room_type": "Private room",
    "amenities": "{TV,Wifi}",
    "accommodates": 2.0,
    "bathrooms": 1.0,
    "city": "Boston",
    "host_identity_verified": "True",
    "host_response_rate": "100%",
    "latitude": 42.3,
    "longitude": -71.1,
    "neighbourhood": "Harbour",
    "number_of_reviews": 10.0,
    "review_scores_rating": 4.8,
    "bedrooms": 1.0,
    "beds": 1.0,
    "price": 100.0,
}


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string such as ``"a int, b string"``."""
    return literal_table(
        spark,
        rows,
        dict(field.strip().rsplit(" ", 1) for field in schema_ddl.split(",")),
    )


def records(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from mappings, filling missing columns with null."""
    return literal_table(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def listings(
    spark: SparkSession, *overrides: Mapping[str, Any], **columns: Sequence
) -> DataFrame:
    """Create default listings with per-row or per-column overrides. Row IDs start at 0."""
    overrides = overrides or [
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    ]
    rows = [
        {"row_id": row_id, **DEFAULT_LISTING, **row}
        for row_id, row in enumerate(overrides)
    ]
    return replace_nan_with_null(records(spark, schemas.LISTINGS, rows))


def read_stored_rows(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def values(df: DataFrame, column: str, key: str | None = None) -> list:
    """Collect a column's values ordered by ``key``, which defaults to the first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[key or 0])]


def index_by_key(df: DataFrame, *keys: str) -> dict:
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def assert_same_rows(
    found: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, comparing doubles to nine significant digits."""
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    assert len(found) == len(expected), f"{len(found)} rows in place of {len(expected)}"
    for found_row, expected_row in zip(found, expected, strict=True):
        assert _is_close(
            found_row, expected_row
        ), f"\n   found {found_row}\nexpected {expected_row}"


def override_size_limits(
    spark: SparkSession, small_table_rows: int, rows_per_task: int
) -> AbstractContextManager:
    return session_settings(
        spark, {SMALL_TABLE_ROWS: small_table_rows, ROWS_PER_TASK: rows_per_task}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(found: Any, expected: Any) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected
