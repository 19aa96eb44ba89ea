"""Column functions built from native Spark expressions, with no Python UDFs."""

from gatehouse.functions.columns import as_column, as_names, field_of, named, quote
from gatehouse.functions.numbers import bucket, is_finite, length_or_zero, widen
from gatehouse.functions.text import (
    concat_text,
    contains_any,
    is_missing,
    mask_digits,
    matches,
    starts_with_any,
)
from gatehouse.functions.times import (
    exact_seconds_between,
    hour_start,
    iso_date,
    millis_between,
    month_start,
    on_or_after,
    seconds_between,
)

__all__ = [
    "as_column",
    "as_names",
    "bucket",
    "concat_text",
    "contains_any",
    "exact_seconds_between",
    "field_of",
    "hour_start",
    "is_finite",
    "is_missing",
    "iso_date",
    "length_or_zero",
    "mask_digits",
    "matches",
    "millis_between",
    "month_start",
    "named",
    "on_or_after",
    "quote",
    "seconds_between",
    "starts_with_any",
    "widen",
]
