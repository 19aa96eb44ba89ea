"""Ingestion of delivered Parquet and CSV files as named tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    floor,
    from_csv,
    inline,
    lit,
    row_number,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from gatehouse.functions import is_missing, iso_date, matches, named, quote
from gatehouse.operators.verbs import derive_once
from gatehouse.plans.workspace import resolve_output_dir, new_scratch_dir
from gatehouse.registry import job
from gatehouse.sources.catalog import create_unique_database
from gatehouse.sources.dataset import load, load_for_parsing, table_path
from gatehouse.sources.files import CSV_DIALECT, read_csv, read_parquet, write_csv
from gatehouse.sources.quarantine import save_with_quarantine
from gatehouse.sources.statements import query

DELIVERY_SCHEMA = {
    "fact_id": "bigint",
    "fact_date": "date",
    "group_key": "string",
    "measure": "double",
    "extra": "string",
}

HEADER = ",".join(DELIVERY_SCHEMA)
LINES_PER_PART = 1_000_000

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * len(DELIVERY_SCHEMA))
# Validate the ID on the raw line: the parser strips a byte order mark from each task's first line.
_LEADING_ID_PATTERN = r'\A("?)[0-9]{1,18}\1,'

TYPE_FAMILIES = {
    "long": "integer",
    "decimal": "integer",
    "double": "number",
    "date": "date",
}

SESSIONS_BY_STATE_SQL = """
    SELECT state, count(*) AS row_count,
           sum(coalesce(array_size(log_lines), 0)) AS log_line_count,
           sum(coalesce(array_size(array_compact(map_values(app_info))), 0)) AS link_count,
           min(created_at) AS first_created, max(created_at) AS last_created
    FROM IDENTIFIER(:sessions)
    GROUP BY state
"""


@job
def import_parquet(
    spark: SparkSession, data_dir: str, name: str = "imported_sessions"
) -> DataFrame:
    """Register the nested session records under a name and aggregate them by state in SQL."""
    read_parquet(spark, table_path(data_dir, "session_records"), name)
    return query(spark, SESSIONS_BY_STATE_SQL, sessions=quote(name))


def write_delivery_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write stored lines as CSV text, with one ``file_id=<id>`` partition per delivered file.

    Large files are split into parts so that no task has to hold a whole file. Each part starts
    with a header, because a reader would strip a byte order mark from a record on the first line.
    """
    sort_columns = ["file_id", "part", "line_no"]
    is_first = (
        row_number().over(Window.partitionBy("file_id", "part").orderBy("line_no")) == 1
    )
    text = concat(when(is_first, f"{HEADER}\n").otherwise(""), "line_text")
    parts = lines.withColumn("part", floor(col("line_no") / lines_per_part))
    ordered = parts.withColumn("text", text).sortWithinPartitions(*sort_columns)
    ordered.select("file_id", "text").write.partitionBy("file_id").text(
        str(output_dir), lineSep="\n"
    )


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse and validate delivered fact files, assigning each line a ``status``.

    Valid lines get typed values, and rejected lines keep their raw text. Blank lines and headers
    are skipped wherever they appear. Each line is read as text and then parsed with the declared
    schema, because the quarantine needs the raw text of well-formed lines with invalid values.
    """
    # An empty directory has no file_id partition column to discover, so `to` adds it.
    raw_schema = StructType.fromDDL("value string, file_id bigint")
    raw_lines = spark.read.text(str(input_dir), lineSep="\n").to(raw_schema)
    line = col("value")
    records = raw_lines.filter((trim(line) != "") & (line != HEADER))
    # Parse only well-formed lines: the CSV parser tolerates malformed quoting and fails on
    # lines with a very large number of fields.
    string_schema = lit(", ".join(f"{name} string" for name in DELIVERY_SCHEMA))
    fields = when(
        matches(line, _RECORD_PATTERN), from_csv(line, string_schema, CSV_DIALECT)
    )
    parsed = derive_once(records, fields=fields).select("*", "fields.*")

    status = (
        when(col("fields").isNull(), "bad_shape")
        .when(~line.rlike(_LEADING_ID_PATTERN), "bad_id")
        .when(col("fact_date").isNotNull() & iso_date("fact_date").isNull(), "bad_date")
        .when(~matches("measure", r"-?[0-9]+(?:\.[0-9]+)?"), "bad_measure")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return parsed.withColumn("status", status).select(
        "file_id",
        "status",
        *(
            when(is_valid, col(name).cast(dtype)).alias(name)
            for name, dtype in DELIVERY_SCHEMA.items()
        ),
        when(~is_valid, line).alias("rejected_text"),
    )


def import_deliveries(
    spark: SparkSession, input_dir: str, table: str, output_dir: str
) -> DataFrame:
    """Load delivered files into ``table`` and its quarantine, and return the rows of both."""
    validated = read_deliveries(spark, input_dir)
    is_rejected = col("status") != "ok"
    return save_with_quarantine(
        validated, is_rejected, table, output_dir, evidence=["rejected_text"]
    )


@job
def import_csv_validated(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the delivered CSV lines into a typed table, quarantining invalid lines with a reason.

    The status is ``ok`` or the first failed check: ``bad_shape``, ``bad_id``, ``bad_date`` or
    ``bad_measure``. Nothing is trimmed or repaired, so that the sender can fix the original line.
    """
    staging_dir = new_scratch_dir(spark)
    write_delivery_files(load(spark, data_dir, "csv_lines"), staging_dir)
    target = table or f"{create_unique_database(spark, 'deliveries')}.delivered_facts"
    return import_deliveries(
        spark, staging_dir, target, resolve_output_dir(spark, "deliveries", output)
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type family, row count and non-missing value count."""

    def build_column_stats(position: int, field: StructField) -> Column:
        column = named(field.name)
        is_empty = (
            is_missing(column)
            if field.dataType.typeName() == "string"
            else column.isNull()
        )
        return struct(
            lit(position).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(TYPE_FAMILIES.get(field.dataType.typeName(), "text")).alias(
                "type_family"
            ),
            count("*").alias("row_count"),
            count_if(~is_empty).alias("filled_count"),
        )

    stats = (
        build_column_stats(position, field)
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(array(*stats).alias("all")).select(inline("all"))


@job
def import_csv_inferred(
    spark: SparkSession,
    data_dir: str,
    name: str = "inferred_facts",
    output: str | None = None,
) -> DataFrame:
    """Round-trip the facts through CSV with schema inference and report the inferred types."""
    facts = load_for_parsing(spark, data_dir, "daily_facts")
    path = resolve_output_dir(spark, "import_csv_inferred", output)
    write_csv(
        facts.select("fact_id", "fact_date", "group_key", "measure", "units"), path
    )
    return describe_columns(read_csv(spark, path, name, multi_line=True))
