"""Diagnose failed sessions by matching their logs against known causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from gatehouse.functions import contains_any, length_or_zero
from gatehouse.gateway.protocol import has_failed
from gatehouse.operators.joins import balanced_join
from gatehouse.registry import job
from gatehouse.sources.dataset import load

# Known causes in order of precedence, each with the phrases that identify it.
CAUSE_MARKERS = {
    "proxy_user": ("impersonate", "permission denied"),
    "missing_jar": ("failed to download", "classnotfoundexception", "jar not found"),
    "wrong_queue": ("unknown queue",),
    "resources": ("insufficient resources",),
}


def cause_rank(line: Column) -> Column:
    """Return the zero-based rank of the first cause that a line matches, or null if none does."""
    causes = enumerate(CAUSE_MARKERS.values())
    return coalesce(
        *(when(contains_any(line, markers), rank) for rank, markers in causes)
    )


def cause_name(rank: Column) -> Column:
    """Return the cause name for a rank from :func:`cause_rank`."""
    return get(lit(list(CAUSE_MARKERS)), rank)


def diagnose_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's cause and the first line that matches it, without shuffling logs."""
    ranks = col("ranks")
    evidence_no = array_position(ranks, array_min(ranks)).cast("int")
    fallback_cause = when(length_or_zero(ranks) == 0, "no_log").otherwise("unknown")
    return (
        sessions.withColumn("ranks", transform("log_lines", cause_rank))
        .select(
            "session_id",
            "attempt_id",
            coalesce(cause_name(array_min(ranks)), fallback_cause).alias("cause"),
            evidence_no.alias("evidence_no"),
            get("log_lines", evidence_no - 1).alias("evidence"),
        )
        .distinct()
    )


@job
def failure_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failed session's known cause, along with the JAR and queue it requested.

    The cause is one of ``CAUSE_MARKERS``, ``no_log`` or ``unknown``. The
    ``cluster_failure_logs`` job categorizes the unknown failures further.
    """
    causes = diagnose_sessions(
        load(spark, data_dir, "session_records").filter(has_failed())
    )
    attempts = load(spark, data_dir, "connect_attempts").select(
        "attempt_id", "jar_path", "queue_name"
    )
    return balanced_join(causes, attempts, "attempt_id", "left").drop("attempt_id")
