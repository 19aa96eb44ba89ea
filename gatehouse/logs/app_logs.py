"""Read and parse the cluster's application logs, stored as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    max_by,
    regexp_extract,
    substr,
    when,
)

from gatehouse.gateway.protocol import has_failed
from gatehouse.logs.format import CAUSE_PREFIX, LOG_LEVELS, LOG_TIME, LOG_TIME_LENGTH
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.verbs import derive, summarize
from gatehouse.operators.windows import SplitWindow, row_number, running_max
from gatehouse.plans.workspace import materialize
from gatehouse.registry import job
from gatehouse.sources.catalog import create_unique_database, open_table
from gatehouse.sources.dataset import load

CONTAINER_KEYS = ["app_id", "container_no"]


def order_app_log_lines(sessions: DataFrame, app_logs: DataFrame) -> DataFrame:
    """Return each session's application log lines, numbered by container and then by line.

    Logs are read and numbered only once, even when multiple sessions share an application.
    """
    session_apps = sessions.select("session_id", "app_id").distinct()
    lines = materialize(
        balanced_join(app_logs, session_apps, "app_id", "left_semi").distinct()
    )
    window = SplitWindow.fit(lines, "app_id", ["container_no", "line_no"])
    session_lines = balanced_join(
        window.apply(lines, reading_no=row_number()), session_apps, "app_id"
    )
    return session_lines.select(
        "session_id", "reading_no", *CONTAINER_KEYS, "line_no", "line_text"
    )


@job
def failed_session_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the complete application logs of all failed sessions, in reading order."""
    failed_sessions = load(spark, data_dir, "session_records").filter(has_failed())
    return order_app_log_lines(failed_sessions, load(spark, data_dir, "app_logs"))


def _parse_lines(app_logs: DataFrame) -> DataFrame:
    """Parse entry header lines into fields. From other lines, extract only the exception cause."""
    line, level = col("line_text"), col("level")
    is_header = col("logged_at").isNotNull()
    parsed = derive(
        app_logs,
        level=regexp_extract(line, rf"\A{LOG_TIME} ({'|'.join(LOG_LEVELS)}) ", 1),
        logged_at=when(
            level != "", line.substr(1, LOG_TIME_LENGTH).try_cast("timestamp_ntz")
        ),
    )
    message = substr(line, length(level) + LOG_TIME_LENGTH + 3)
    cause = substr(line, lit(len(CAUSE_PREFIX) + 1))
    return parsed.select(
        *CONTAINER_KEYS,
        "line_no",
        "logged_at",
        when(is_header, level).alias("log_level"),
        when(is_header, message).alias("message"),
        when(line.startswith(CAUSE_PREFIX), cause).alias("cause"),
    )


def parse_log_entries(app_logs: DataFrame) -> DataFrame:
    """Group each header line with its continuation lines and extract the root cause.

    The header's line number is forward-filled and used as the grouping key, so no single task has
    to hold a very large container log or stack trace.
    """
    header_line_no = when(col("logged_at").isNotNull(), col("line_no"))
    window = SplitWindow.fit(app_logs, CONTAINER_KEYS, "line_no")
    lines = window.apply(
        _parse_lines(app_logs).distinct(), head_no=running_max(header_line_no)
    )
    return summarize(
        lines,
        [*CONTAINER_KEYS, "head_no"],
        first_line_no=F.min("line_no"),
        line_count=count("*"),
        **{name: F.max(name) for name in ("logged_at", "log_level", "message")},
        root_cause=max_by("cause", when(col("cause").isNotNull(), col("line_no"))),
    ).drop("head_no")


@job
def app_log_entries(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Store the application logs as a table of entries, each with its stack trace's root cause.

    An entry starts at a line with a valid timestamp and log level. Lines before a container's first
    entry form one headerless entry, so every line belongs to exactly one entry.
    """
    target = table or f"{create_unique_database(spark, 'logs')}.app_log_entries"
    parse_log_entries(load(spark, data_dir, "app_logs")).write.saveAsTable(
        target, format="parquet"
    )
    return open_table(spark, target)
