"""Strict JSON decoding that never raises on bad input, and compact JSON encoding."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from gatehouse.functions import as_column, is_missing, matches
from gatehouse.operators.verbs import derive_once

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITE_SPACE = " \t\r\n"
# The field name is random so that a payload cannot forge the end sentinel.
_END_SENTINEL_FIELD = StructField(f"_{uuid4().hex[:16]}", BooleanType())

# In valid JSON, these match the rest of a string after its opening quote, and everything up to
# and including the opening quote of the next string value.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_VALUE_START_PATTERN = rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+")'
_STRING_MARKER = "'"


def is_empty_payload(text: Column | str) -> Column:
    """Return whether a payload is null, empty or only line feeds. The result is never null."""
    return is_missing(text) | (
        as_column(text).startswith("\n") & matches(text, r"\n++")
    )


def encode_json(fields: Mapping[str, Column | str]) -> Column:
    """Serialize ``fields`` as a compact JSON object, preserving order and omitting nulls."""
    return to_json(json_object(fields), {"ignoreNullFields": "true"})


def json_object(fields: Mapping[str, Column | str]) -> Column:
    """Build a nested object for :func:`encode_json`."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def decode_json(
    df: DataFrame,
    text: Column | str,
    schema: str,
    into: str = "record",
    status: str = "decode_status",
) -> DataFrame:
    """Parse JSON text, adding a ``status`` column and a struct ``into`` with the given ``schema``.

    The status is ``ok`` for exactly one valid JSON object, ``empty`` for no content and
    ``malformed`` otherwise. The struct is null unless ``ok``. A field is null if it is missing
    or its JSON type does not match the schema: the number 5 is not coerced to the string "5".

    Plain ``from_json`` would accept malformed text and coerce any value to a string, so the text
    is parsed as a variant, which preserves JSON types. JSON allows duplicate keys (the last value
    is used), but a variant does not. Such payloads use a slower fallback parser, in which a field
    declared ``variant`` is returned empty if it contains duplicate keys itself.

    Spark's parsers reject nesting beyond about 1,000 levels and numbers beyond 1,000 digits, so
    such text is reported as ``malformed``.
    """
    target_schema = StructType.fromDDL(schema)
    # Each failed parse throws a costly exception, so skip text that is clearly not an object.
    trimmed = btrim(text, lit(_JSON_WHITE_SPACE))
    wrapped = when(
        _is_braced(as_column(text)) | _is_braced(trimmed), _wrap_with_sentinel(text)
    )
    wrapped_schema = ArrayType(
        StructType([*_to_variant_schema(target_schema), _END_SENTINEL_FIELD])
    )
    # from_json validates the syntax strictly, as long as it skips all payload fields.
    syntax_check = from_json(
        wrapped, ArrayType(StructType([_END_SENTINEL_FIELD])), _STANDARD_JSON
    )

    parsed = col("_parsed")
    fields = col("_members")
    extracted = when(
        _is_single_object(parsed), get(parsed, 0).dropFields(_END_SENTINEL_FIELD.name)
    ).when(
        parsed.isNull() & _is_single_object(syntax_check),
        _parse_marked_json(_replace_string_prefix(text), target_schema),
    )
    is_valid = fields.isNotNull()
    status_expr = (
        when(is_valid, "ok")
        .when(is_empty_payload(text), "empty")
        .otherwise("malformed")
    )
    df = derive_once(df, _parsed=try_parse_json(wrapped).try_cast(wrapped_schema))
    output_cols = {status: status_expr, into: cast_variant(fields, target_schema)}
    return derive_once(df.withColumn("_members", extracted), **output_cols).drop(
        "_parsed", "_members"
    )


def has_member(text: Column | str, name: str) -> Column:
    """Return whether a valid JSON object has a non-null field ``name`` of any type."""
    return from_json(text, StructType([StructField(name, StringType())]))[
        name
    ].isNotNull()


def may_match(text: Column | str, pattern: str) -> Column:
    """Return whether JSON text could match ``pattern``, as a cheap prefilter before decoding.

    Letters can be encoded as ``\\u`` escapes, so text with such an escape always passes.
    """
    return as_column(text).rlike(pattern) | as_column(text).contains("\\u")


def cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant, or a struct or array of them, to ``target_type``; mismatches become null."""
    if isinstance(target_type, StructType):
        fields = (
            cast_variant(value[field.name], field.dataType).alias(field.name)
            for field in target_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType):
        if isinstance(target_type.elementType, VariantType):
            return value
        return transform(
            value, lambda element: cast_variant(element, target_type.elementType)
        )
    if isinstance(target_type, VariantType):
        return when(~is_variant_null(value), value)

    actual_type = schema_of_variant(value)
    if isinstance(target_type, FractionalType):
        matches_type = actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    elif isinstance(target_type, IntegralType):
        matches_type = actual_type == "BIGINT"
    else:
        matches_type = actual_type == (
            "BOOLEAN" if isinstance(target_type, BooleanType) else "STRING"
        )
    return when(matches_type, value.try_cast(target_type))


def _is_braced(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with a variant, preserving struct and array nesting."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_variant_schema(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType()


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap the text in a two-element JSON array that ends with the sentinel.

    Spark's parsers ignore trailing content after a complete value. Inside an array, the value
    must end exactly where the sentinel begins, so trailing content is detected.
    """
    return concat(lit("["), text, lit(f',{{"{_END_SENTINEL_FIELD.name}":true}}]'))


def _replace_string_prefix(
    text: Column | str, old: str = "", new: str = _STRING_MARKER
) -> Column:
    """Replace the prefix ``old`` with ``new`` in every string value of valid JSON."""
    return regexp_replace(
        text,
        f"{_STRING_VALUE_START_PATTERN}{old}({_STRING_TAIL_PATTERN})",
        f"$1{new}$2",
    )


def _parse_marked_json(marked_json: Column, target_type: DataType) -> Column:
    """Parse JSON recursively as text, using the marker to distinguish strings from other values."""
    if isinstance(target_type, StructType):
        raw_values = from_json(
            marked_json,
            StructType([StructField(f.name, StringType()) for f in target_type]),
        )

        def parse_fields(raw_struct: Column) -> Column:
            fields = (
                _parse_marked_json(raw_struct[f.name], f.dataType).alias(f.name)
                for f in target_type
            )
            return struct(*fields)

        return when(
            marked_json.rlike(r"\A\s*\{"), transform(array(raw_values), parse_fields)[0]
        )
    if isinstance(target_type, ArrayType):
        raw_values = when(
            marked_json.startswith("["), from_json(marked_json, "array<string>")
        )
        return transform(
            raw_values,
            lambda element: _parse_marked_json(element, target_type.elementType),
        )
    non_string_value = try_parse_json(marked_json)
    if isinstance(target_type, VariantType):
        empty_container = when(marked_json.startswith("["), "[]").when(
            marked_json.startswith("{"), "{}"
        )
        unmarked_json = _replace_string_prefix(marked_json, _STRING_MARKER, "")
        non_string_value = coalesce(
            try_parse_json(unmarked_json), try_parse_json(empty_container)
        )
    string_value = substr(marked_json, lit(2)).cast("variant")
    return when(marked_json.startswith(_STRING_MARKER), string_value).otherwise(
        non_string_value
    )


def _is_single_object(parsed: Column) -> Column:
    ends_at_sentinel = (array_size(parsed) == 2) & get(parsed, 1)[
        _END_SENTINEL_FIELD.name
    ]
    return ends_at_sentinel & get(parsed, 0).isNotNull()
