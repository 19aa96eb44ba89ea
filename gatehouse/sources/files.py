"""File I/O for Parquet, CSV and JSON.

Writers fail if the path exists, unless ``mode`` is ``overwrite``, ``append`` or ``ignore``.
Readers accept a file or a directory, and register it as a temporary view when given a ``name``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructField, StructType

from gatehouse.functions import named
from gatehouse.functions.times import PRECISE_TIMESTAMP_OPTIONS
from gatehouse.operators.inference import cast_to_schema, infer_schema
from gatehouse.sources.catalog import register_view

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_parquet(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read Parquet data with the given schema, or infer it from the files if omitted."""
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (spark.read.schema(read_schema) if read_schema else spark.read).parquet(
        str(path)
    )
    if read_schema and df.columns != read_schema.names:
        # Restore the declared column order, since Spark puts partition columns last.
        df = df.select(*map(named, read_schema.names))
    return register_view(df, name) if name else df


def write_parquet(rows: DataFrame, path: str, mode: str | None = None) -> DataFrame:
    """Write to a Parquet directory and return a lazy scan of its full contents."""
    rows.write.parquet(str(path), mode=mode)
    return read_parquet(rows.sparkSession, path, schema=rows.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    schema: StructType | str | None = None,
    multi_line: bool = False,
    delimiter: str = ",",
) -> DataFrame:
    """Read CSV files that have a header row.

    All headers must list the same columns in the same order, and match ``schema`` if given. A
    mismatched header fails the job, because that file's values would load into the wrong columns.

    Empty fields are read as null; in string columns, quoted empty fields are empty strings. With
    a ``schema``, a nonconforming record fails the job. Without one, types are inferred in an extra
    pass over all rows. ``multi_line`` allows line breaks in quoted fields, but makes files
    non-splittable, so each is read by a single task.
    """
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        str(path),
        schema=read_schema
        and StructType([StructField(n, StringType()) for n in read_schema.names]),
        sep=delimiter,
        header=True,
        enforceSchema=False,
        multiLine=multi_line,
        mode="FAILFAST",
        # Spark reads nullValue as null even when quoted. Use a sentinel that appears in no file,
        # so that only unquoted empty fields become null.
        nullValue=uuid4().hex,
    )
    df = cast_to_schema(raw_df, read_schema or infer_schema(raw_df))
    return register_view(df, name) if name else df


def write_csv(
    rows: DataFrame, path: str, mode: str | None = None, delimiter: str = ","
) -> None:
    """Write UTF-8 CSV files, each with a header, that round-trip through :func:`read_csv`.

    The one exception is a null in a single-column table. It would produce a blank line, which
    readers skip, so it is written as an empty string.
    """
    if len(rows.columns) == 1:
        (column,) = rows.columns
        rows = rows.select(
            coalesce(named(column).cast("string"), lit("")).alias(column)
        )
    writer = rows.write.options(**CSV_DIALECT, **PRECISE_TIMESTAMP_OPTIONS)
    writer.csv(str(path), mode=mode, sep=delimiter, header=True, lineSep="\n")


def write_json(rows: DataFrame, path: str, mode: str | None = None) -> None:
    """Write JSON Lines files, including null fields."""
    rows.write.options(**PRECISE_TIMESTAMP_OPTIONS).json(
        str(path), mode=mode, ignoreNullFields=False
    )
