"""Cluster resource usage per queue and statement runtimes per session size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from gatehouse.functions import seconds_between, widen
from gatehouse.gateway.protocol import STATEMENT_TIMEOUT_SECONDS
from gatehouse.gateway.settings import setting_or_default
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.verbs import summarize
from gatehouse.operators.windows import SplitWindow, lead, running_sum
from gatehouse.plans.workspace import materialize
from gatehouse.registry import job
from gatehouse.sources.dataset import load

# Recommended session sizes, as (executors, cores per executor).
SIZE_CLASSES = {"small": (1, 2), "standard": (2, 2), "medium": (4, 2), "large": (8, 4)}


def _queue_load_deltas(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute net core and session deltas, and session starts, per queue and timestamp."""
    executors = setting_or_default("num_executors")
    cores = setting_or_default("executor_cores")
    sizes = attempts.filter((executors > 0) & (cores > 0)).select(
        "attempt_id",
        setting_or_default("queue_name").alias("queue_name"),
        (widen(executors) * cores).alias("cores"),
    )
    valid = sessions.filter(
        col("app_id").isNotNull() & (col("seen_at") > col("created_at"))
    )
    intervals = valid.select(
        "session_id", "attempt_id", "created_at", "seen_at"
    ).distinct()
    events = balanced_join(intervals, sizes, "attempt_id").select(
        "queue_name",
        "cores",
        stack(lit(2), "created_at", lit(1), "seen_at", lit(-1)).alias("at", "sign"),
    )
    return summarize(
        events,
        ["queue_name", "at"],
        core_change=F.sum(col("sign") * col("cores")),
        session_change=F.sum("sign"),
        started=count_if(col("sign") > 0),
    )


def daily_queue_load(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute session count, core hours and peak cores per queue and day.

    A running sum over start and end events gives each queue's load between consecutive events.
    These intervals do not overlap, so splitting them at midnight adds one row per queue and day,
    regardless of the number of long-running sessions. No self-join on sessions is needed.
    """
    deltas = materialize(_queue_load_deltas(sessions, attempts))
    intervals = SplitWindow.fit(deltas, "queue_name", "at").apply(
        deltas,
        cores=running_sum("core_change"),
        sessions=running_sum("session_change"),
        until=lead("at"),
    )
    start, end = col("at"), col("until")
    days = sequence(
        start.cast("date"), (end - expr("INTERVAL 1 MICROSECOND")).cast("date")
    )
    midnight = col("load_date").cast("timestamp_ntz")
    next_midnight = date_add("load_date", 1).cast("timestamp_ntz")
    seconds = seconds_between(greatest(start, midnight), least(end, next_midnight))
    # Count all active sessions in the interval covering midnight, and only new ones after that.
    session_increment = when(start <= midnight, col("sessions")).otherwise(
        col("started")
    )
    return summarize(
        intervals.filter(col("sessions") > 0).withColumn("load_date", explode(days)),
        ["queue_name", "load_date"],
        session_count=F.sum(session_increment),
        core_hours=F.sum(col("cores") * seconds) / 3600,
        peak_cores=F.max("cores"),
    )


@job
def queue_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each queue's daily sessions, core hours and peak concurrent cores."""
    sessions = load(spark, data_dir, "session_records")
    return daily_queue_load(sessions, load(spark, data_dir, "connect_attempts"))


def run_seconds() -> Column:
    """Return a statement's runtime in seconds; null if unfinished or the duration is negative."""
    has_valid_duration = col("completed_at") >= col("submitted_at")
    return when(has_valid_duration, seconds_between("submitted_at", "completed_at"))


def size_class() -> Column:
    """Return the recommended size class that matches an attempt's settings, or ``other``."""
    cases = (
        when(
            (setting_or_default("num_executors") == executors)
            & (setting_or_default("executor_cores") == cores),
            name,
        )
        for name, (executors, cores) in SIZE_CLASSES.items()
    )
    return coalesce(*cases, lit("other"))


def with_session_settings(
    df: DataFrame, sessions: DataFrame, settings: DataFrame
) -> DataFrame:
    """Left-join the ``settings`` of each session's connection attempt on ``session_id``."""
    session_attempts = sessions.select("session_id", "attempt_id").distinct()
    per_session = balanced_join(session_attempts, settings, "attempt_id").drop(
        "attempt_id"
    )
    return balanced_join(df, per_session, "session_id", "left")


def runtime_by_size(
    statements: DataFrame, sessions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Aggregate statement runtimes by session size, pre-aggregating per session before the join."""
    deduped = statements.select(
        "record_id", "session_id", "submitted_at", "completed_at"
    ).distinct()
    count_exprs = {
        "statement_count": count("*"),
        "timed_count": count("seconds"),
        "over_timeout_count": count_if(col("seconds") > STATEMENT_TIMEOUT_SECONDS),
    }
    per_session = summarize(
        deduped.withColumn("seconds", run_seconds()),
        "session_id",
        **count_exprs,
        total_seconds=F.sum("seconds"),
        max_seconds=F.max("seconds"),
    )
    sizes = attempts.select("attempt_id", size_class().alias("size_class"))
    return summarize(
        with_session_settings(per_session, sessions, sizes).fillna(
            {"size_class": "unknown"}
        ),
        "size_class",
        **{name: F.sum(name) for name in count_exprs},
        mean_seconds=try_divide(F.sum("total_seconds"), F.sum("timed_count")),
        max_seconds=F.max("max_seconds"),
    )


@job
def statement_runtime_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statement runtimes across the recommended session sizes.

    Use this to assess whether a larger session would improve performance. Statements with no
    matching session or attempt are classified as ``unknown``.
    """
    tables = ("statement_records", "session_records", "connect_attempts")
    return runtime_by_size(*(load(spark, data_dir, table) for table in tables))
