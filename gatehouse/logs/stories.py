"""Cluster failed sessions by log message template, without a predefined list of causes.

1. The message is extracted from every problem line in a session's log and its application's logs,
   and the messages are generalized into templates.
2. A template's confidence is how often it is the last problem in a failed session's log, relative
   to how often failed and healthy sessions log it at all. These are per-class rates, so the overall
   failure rate has no effect. Routine warnings score low because healthy sessions log them just as
   often, and wrapper errors such as "giving up" because an underlying cause follows them.
3. Each failed session is assigned to the cluster (``story``) of its highest-confidence template.

The number of clusters is inferred from the data, with no pairwise comparison of sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    lower,
    max_by,
    mode,
    regexp_replace,
    when,
    xxhash64,
)

from gatehouse.gateway.protocol import has_failed
from gatehouse.logs.app_logs import CONTAINER_KEYS
from gatehouse.logs.diagnosis import cause_name, cause_rank
from gatehouse.logs.format import PROBLEM_PREFIX_PATTERN
from gatehouse.logs.session_logs import explode_log_lines
from gatehouse.logs.templates import learn_templates, mask_parameters
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.verbs import last_per_key, summarize
from gatehouse.plans.workspace import materialize
from gatehouse.registry import job
from gatehouse.sources.dataset import load


def _problems_per_log(lines: DataFrame, log_keys: list[str]) -> DataFrame:
    """Return the last line number and a sample line for each masked problem message per log."""
    message = lower(regexp_replace("line_text", PROBLEM_PREFIX_PATTERN, ""))
    problems = lines.filter(col("line_text").rlike(PROBLEM_PREFIX_PATTERN + r"\s*\S"))
    return summarize(
        problems.withColumn("shape", mask_parameters(message)),
        [*log_keys, "shape"],
        last_line_no=F.max("line_no"),
        evidence=max_by("line_text", "line_no"),
    )


def _templates_per_source(sessions: DataFrame, app_logs: DataFrame) -> DataFrame:
    """Return the templates per session or application, flagging the last problem in each log."""
    session_problems = _problems_per_log(explode_log_lines(sessions), ["session_id"])
    app_problems = _problems_per_log(app_logs, CONTAINER_KEYS)
    problems = materialize(
        session_problems.unionByName(app_problems, allowMissingColumns=True)
    )
    last_problems = last_per_key(
        problems, ["session_id", *CONTAINER_KEYS], "last_line_no"
    )
    flagged = problems.withColumn("is_last", lit(False)).union(
        last_problems.withColumn("is_last", lit(True))
    )
    templates = learn_templates(problems.select("shape").distinct(), min_variants=3)
    return _aggregate_by_template(
        balanced_join(flagged, templates, "shape"), "session_id", "app_id"
    )


def _aggregate_by_template(df: DataFrame, *keys: str) -> DataFrame:
    return summarize(
        df, [*keys, "template"], is_last=bool_or("is_last"), evidence=F.min("evidence")
    )


def _is_failed() -> Column:
    return has_failed().eqNullSafe(True)


def _templates_per_session(sessions: DataFrame, app_logs: DataFrame) -> DataFrame:
    """Return one row per session and template found in its session or application logs."""
    labeled_sessions = sessions.withColumns(
        {"owner": col("session_id"), "failed": _is_failed()}
    )
    # A log source has either a session_id or an app_id; the other is null.
    session_sources = labeled_sessions.select("owner", "failed", "session_id")
    app_sources = labeled_sessions.select("owner", "failed", "app_id").filter(
        col("app_id").isNotNull()
    )
    sources = session_sources.unionByName(
        app_sources, allowMissingColumns=True
    ).distinct()
    source_templates = _templates_per_source(sessions, app_logs)
    joined = balanced_join(
        source_templates, sources, ["session_id", "app_id"], match_nulls=True
    )
    return _aggregate_by_template(joined, "owner", "failed").withColumnRenamed(
        "owner", "session_id"
    )


def summarize_failures(sessions: DataFrame, app_logs: DataFrame) -> DataFrame:
    """Return one row per failed session with its cluster, the cluster size and an evidence line.

    ``story`` is the cluster's template, null only for sessions whose logs have no problem lines.
    ``confidence`` scores it from 0 to 1. ``known_cause`` is the documented cause most often matched
    by the cluster's evidence lines, and ``is_new`` flags clusters that match none.
    """
    session_templates = materialize(_templates_per_session(sessions, app_logs))
    outcomes = sessions.select("session_id", _is_failed().alias("failed")).distinct()
    failed_count = count_if("failed")
    healthy_count = count_if(~col("failed"))
    total_failed, total_healthy = outcomes.agg(failed_count, healthy_count).first()
    # Add one to the denominator so that a message seen only once cannot outweigh all others.
    smoothed_count = (
        failed_count + healthy_count * (total_failed / max(total_healthy, 1)) + 1
    )
    confidence = count_if(col("failed") & col("is_last")) / smoothed_count
    template_scores = summarize(session_templates, "template", confidence=confidence)
    candidates = balanced_join(
        session_templates.filter("failed"), template_scores, "template"
    )
    best_templates = last_per_key(
        candidates, "session_id", "confidence", "template"
    ).select("session_id", col("template").alias("story"), "confidence", "evidence")
    failed_sessions = outcomes.filter("failed").select("session_id")
    assignments = materialize(
        failed_sessions.join(best_templates, "session_id", "left")
    )

    clusters = summarize(
        assignments,
        "story",
        story_size=count("*"),
        known_cause=cause_name(mode(cause_rank(col("evidence")), deterministic=True)),
    )
    has_cluster = col("story").isNotNull()
    return balanced_join(assignments, clusters, "story", match_nulls=True).select(
        "session_id",
        when(has_cluster, xxhash64("story")).alias("story_id"),
        "story",
        "story_size",
        "confidence",
        "known_cause",
        (has_cluster & col("known_cause").isNull()).alias("is_new"),
        "evidence",
    )


@job
def cluster_failure_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed sessions by log template, and flag clusters with no documented cause."""
    sessions = load(spark, data_dir, "session_records")
    return summarize_failures(sessions, load(spark, data_dir, "app_logs"))
