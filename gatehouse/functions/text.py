"""String manipulation and pattern matching helpers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

from gatehouse.functions.columns import as_column, as_names


def concat_text(*parts: Column | str | int | float) -> Column:
    """Concatenate columns and literals as strings with no separator; null if any part is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null or empty. Never returns null."""
    return as_column(text).isNull() | (as_column(text) == "")


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression.

    Avoids the ``$`` anchor, which would allow a trailing newline.
    """
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def starts_with_any(text: Column | str, prefixes: str | Iterable[str]) -> Column:
    """Check whether a string starts with any of the prefixes (case-sensitive)."""
    return reduce(or_, map(as_column(text).startswith, as_names(prefixes)), lit(False))


def contains_any(text: Column | str, substrings: str | Iterable[str]) -> Column:
    """Check whether a string contains any of the substrings (case-insensitive for ASCII only)."""
    patterns = [re.escape(substring) for substring in as_names(substrings)]
    return (
        as_column(text).rlike("(?i)" + "|".join(patterns)) if patterns else lit(False)
    )


def mask_digits(text: Column | str) -> Column:
    """Replace each run of ASCII digits with a single ``#`` to normalize messages for grouping."""
    return regexp_replace(text, "[0-9]+", "#")
