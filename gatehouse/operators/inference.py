"""Full-scan schema inference and type casting for string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from gatehouse.functions import concat_text, is_missing, matches, named, quote
from gatehouse.functions.times import CLOCK_TIME, ISO_DATE

_INTEGER_PATTERN = "[+-]?[0-9]+"

# The accepted string format of each type, narrowest type first.
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "decimal(38,0)": _INTEGER_PATTERN,
    "double": r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN",
    "date": ISO_DATE,
    "timestamp_ntz": rf"{ISO_DATE}[T ]{CLOCK_TIME}(?:\.[0-9]{{1,6}})?",
    "boolean": "true|false|TRUE|FALSE",
}
_TYPES = (*_TYPE_PATTERNS, "string")
_NUMERIC_TYPES = {"bigint", "decimal(38,0)", "double"}
_INITIAL_SAMPLE_ROWS = 1000


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all non-empty values of each string column.

    Values must match a type's format exactly: codes such as ``12d`` or `` 7``, which Spark's own
    inference reads as numbers, remain strings. A sample of the first rows determines which type
    to try first, so the full scan tests most values only once.
    """
    if not df.columns:
        return df.schema
    sampled_types = _infer_column_types(
        df.limit(_INITIAL_SAMPLE_ROWS), dict.fromkeys(df.columns)
    )
    inferred_types = _infer_column_types(df, sampled_types)
    return StructType.fromDDL(
        ", ".join(f"{quote(n)} {t or 'string'}" for n, t in inferred_types.items())
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``. Empty strings cast to null; invalid values fail the job."""

    def cast_field(field: StructField) -> Column:
        text = named(field.name)
        if isinstance(field.dataType, StringType):
            return text
        error_message = concat_text(
            f"{field.name} is not a valid {field.dataType.simpleString()}: ", text
        )
        value = coalesce(text.try_cast(field.dataType), raise_error(error_message))
        return when(~is_missing(text), value).alias(field.name)

    return df.select(*map(cast_field, schema))


def _infer_column_types(
    df: DataFrame, min_types: dict[str, str | None]
) -> dict[str, str | None]:
    """Infer each column's type, starting from ``min_types``. Columns with no values map to None."""
    mask_exprs = (
        bit_or(_type_bit(named(name), min_type)) for name, min_type in min_types.items()
    )
    type_masks = df.select(*mask_exprs).first()
    return {
        name: _common_type(type_mask or 0)
        for name, type_mask in zip(min_types, type_masks)
    }


def _type_bit(text: Column, min_type: str | None) -> Column:
    """Return the bit flag for ``min_type`` if the value fits it, else for its narrowest type."""
    bit = when(is_missing(text), 0)
    for type_name in sorted(_TYPES, key=lambda name: name != min_type):
        matches_type = lit(True)
        if type_name in _TYPE_PATTERNS:
            matches_type = (
                matches(text, _TYPE_PATTERNS[type_name])
                & text.try_cast(type_name).isNotNull()
            )
        bit = bit.when(matches_type, 1 << _TYPES.index(type_name))
    return bit


def _common_type(type_mask: int) -> str | None:
    types = [name for index, name in enumerate(_TYPES) if type_mask >> index & 1]
    if not types:
        return None
    return (
        types[-1] if len(types) == 1 or _NUMERIC_TYPES.issuperset(types) else "string"
    )
