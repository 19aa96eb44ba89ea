"""Execute SQL queries, statements with side effects, and scripts."""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gatehouse.sources.local import create_local_dataframe

SCRIPT_REPORT_SCHEMA = (
    "statement_no int, outcome string, row_count bigint, message string"
)

_CREATE_TABLE_PATTERN = re.compile(
    r"""(?: \s | --[^\n]*\n | /\*.*?\*/ )*
        create \s+ (?: or \s+ replace \s+ | external \s+ )? table \s+
        (?: if \s+ not \s+ exists \s+ )?
        (?P<name> (?: [\w.] | `[^`]*` )+ )""",
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)


def query(spark: SparkSession, text: str, /, **parameters) -> DataFrame:
    """Return a lazy DataFrame for a parameterized SQL query.

    Use ``:name`` for a value and ``IDENTIFIER(:name)`` for a table or column. Both are bound as
    parameters, never interpolated into the SQL text.
    """
    return spark.sql(text, parameters or None)


def execute(spark: SparkSession, text: str, /, **parameters) -> int:
    """Run a statement to completion and return the row count of its result.

    Every column is evaluated, which surfaces errors that ``count()`` would miss. No rows are
    collected to the driver.
    """
    observation = Observation()
    result_df = query(spark, text, **parameters).observe(
        observation, count("*").alias("rows")
    )
    result_df.write.format("noop").mode("append").save()
    return observation.get["rows"]


def run_script(spark: SparkSession, statements: Iterable[str]) -> DataFrame:
    """Run statements in order and report each as ``ok``, ``error`` or ``skipped``.

    Execution stops at the first error, and earlier statements are not rolled back. ``row_count``
    is the row count of the table a statement created, if any, or otherwise of its result.
    """
    report, failed = [], False
    for statement_no, text in enumerate(statements, start=1):
        if failed:
            report.append((statement_no, "skipped", None, None))
            continue
        try:
            row_count = execute(spark, text)
        except (PySparkException, Py4JJavaError) as error:
            report.append((statement_no, "error", None, _format_error(error)))
            failed = True
            continue
        create_match = _CREATE_TABLE_PATTERN.match(text)
        if create_match and spark.catalog.tableExists(create_match["name"]):
            row_count = spark.table(create_match["name"]).count()
        report.append((statement_no, "ok", row_count, None))
    return create_local_dataframe(spark, report, SCRIPT_REPORT_SCHEMA)


def _format_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("JVM stacktrace:")[0].strip() or type(error).__name__
