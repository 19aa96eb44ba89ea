"""Helpers for quoting and resolving column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def quote(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a top-level column by its literal name."""
    return F.col(quote(name))


def field_of(df: DataFrame, name: str) -> StructField:
    """Look up a schema field by exact name, falling back to Spark's case-insensitive matching."""
    candidates = [field for field in df.schema if field.name.lower() == name.lower()]
    if not candidates:
        raise ValueError(f"no column {name!r} among {df.columns}")
    return min(candidates, key=lambda field: field.name != name)


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def as_names(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)
