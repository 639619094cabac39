"""Helpers for naming, selecting and validating columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.expr(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing:
        name += "_"
    return name


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in names if name in available]


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the table"
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    available = set(df.columns)
    if missing := [name for name in names if name not in available]:
        raise ValueError(f"{table} lacks the column(s) {', '.join(missing)}")


def numeric_columns(df: DataFrame, without: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``without``."""
    excluded = set(without)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]
