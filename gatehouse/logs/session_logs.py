"""Read session logs, stored as an array of lines in each session record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lpad,
    posexplode,
)

from gatehouse.functions import concat_text, starts_with_any
from gatehouse.gateway.protocol import has_failed
from gatehouse.logs.format import ERROR_PREFIXES
from gatehouse.registry import job
from gatehouse.sources.dataset import load

# Minimum width of zero-padded line numbers, and the placeholder for null lines.
LINE_NUMBER_WIDTH = 4
MISSING_LINE = "NA"


def explode_log_lines(sessions: DataFrame, *columns: str) -> DataFrame:
    """Return a row per line: ``session_id``, 1-based ``line_no``, ``columns`` and ``line_text``."""
    lines = sessions.select("*", posexplode("log_lines").alias("index", "line_text"))
    return lines.select(
        "session_id", (col("index") + 1).alias("line_no"), *columns, "line_text"
    )


def format_numbered_lines(sessions: DataFrame) -> DataFrame:
    """Format every log line as ``[0007] text``."""
    logs = sessions.select("session_id", "log_lines").distinct()
    digits = col("line_no").cast("string")
    padded_line_no = lpad(digits, greatest(length(digits), lit(LINE_NUMBER_WIDTH)), "0")
    formatted = concat_text(
        "[", padded_line_no, "] ", coalesce("line_text", lit(MISSING_LINE))
    )
    return explode_log_lines(logs).select(
        "session_id", "line_no", formatted.alias("numbered")
    )


@job
def log_failed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all log lines of failed sessions, with line numbers."""
    return format_numbered_lines(
        load(spark, data_dir, "session_records").filter(has_failed())
    )


def filter_lines_by_prefix(
    sessions: DataFrame, prefixes: Sequence[str] = ERROR_PREFIXES
) -> DataFrame:
    """Return log lines that start with any prefix. Only matches are shuffled for deduplication."""
    return (
        explode_log_lines(sessions, "state")
        .filter(starts_with_any("line_text", prefixes))
        .distinct()
    )


@job
def log_error_lines(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ERROR_PREFIXES
) -> DataFrame:
    """Find the session log lines that start with Exception or Error, or with custom prefixes."""
    return filter_lines_by_prefix(load(spark, data_dir, "session_records"), prefixes)


def tail_logs(sessions: DataFrame, lines: int) -> DataFrame:
    """Return each log's last lines with their original numbers, slicing before the shuffle."""
    if lines < 0:
        raise ValueError(f"lines must not be negative, got {lines}")
    skipped = greatest(array_size("log_lines") - lines, lit(0)).cast("int")
    tail_lines = F.slice("log_lines", skipped + 1, array_size("log_lines") - skipped)
    tails = sessions.select(
        "session_id", skipped.alias("skipped"), tail_lines.alias("log_lines")
    )
    return explode_log_lines(tails.distinct(), "skipped").select(
        "session_id", (col("skipped") + col("line_no")).alias("line_no"), "line_text"
    )


@job
def log_tail(spark: SparkSession, data_dir: str, lines: int = 50) -> DataFrame:
    """Show the last lines of every session's log."""
    return tail_logs(load(spark, data_dir, "session_records"), lines)
