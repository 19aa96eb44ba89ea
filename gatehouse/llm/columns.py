"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_count, struct

from gatehouse.functions import as_column, named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so invalid UTF-8 cannot fail a Python task. Null becomes empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def nulls_last_key(value: Column | str, *tie_breakers: Column) -> Column:
    """Build a struct key that sorts by ``value`` with nulls last and has null-safe equality."""
    value = as_column(value)
    return struct(value.isNull().alias("missing"), value.alias("value"), *tie_breakers)


def wrap_rows(rows: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside helper columns to avoid name collisions."""
    row_struct = struct(*map(named, rows.columns)).alias("row")
    return rows.select(
        row_struct, *(column.alias(name) for name, column in helper_columns.items())
    )


def unwrap_rows(rows: DataFrame) -> DataFrame:
    """Restore the rows nested by :func:`wrap_rows`, dropping the helper columns."""
    return rows.select("row.*")
