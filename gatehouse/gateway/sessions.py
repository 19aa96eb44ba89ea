"""Report on session failures, impersonation, state history and abandoned sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    exists,
    floor,
    greatest,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from gatehouse.functions import (
    concat_text,
    contains_any,
    exact_seconds_between,
    is_missing,
    length_or_zero,
)
from gatehouse.gateway.protocol import (
    ARRIVAL_ORDER,
    READY_STATE,
    has_failed,
    is_disconnect,
    session_id_from_path,
    session_polls,
)
from gatehouse.logs.diagnosis import CAUSE_MARKERS
from gatehouse.operators.verbs import summarize
from gatehouse.operators.windows import (
    SplitWindow,
    lead,
    lag,
    row_number,
    running_count,
)
from gatehouse.plans.workspace import materialize, resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.dataset import load, load_for_parsing
from gatehouse.sources.files import write_json

# Shell command prefix for printing an application's full logs; append the application id.
LOGS_COMMAND = "yarn logs -applicationId "


def describe_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's identity, log line count, application links and log command."""
    links = F.filter(map_entries("app_info"), lambda link: link["value"].isNotNull())
    details = transform(
        sort_array(links), lambda link: concat_text(link["key"], "=", link["value"])
    )
    line_count = length_or_zero("log_lines")
    return sessions.select(
        "session_id",
        "state",
        "kind",
        "proxy_user",
        "owner_name",
        "app_id",
        line_count.alias("line_count"),
        (line_count > 0).alias("has_log"),
        nullif(array_join(details, ";"), lit("")).alias("app_details"),
        concat_text(LOGS_COMMAND, col("app_id")).alias("logs_command"),
    ).distinct()


@job
def failed_session_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report failed sessions and write their full records, including logs, as JSON."""
    failed_sessions = load(spark, data_dir, "session_records").filter(has_failed())
    write_json(
        failed_sessions.dropDuplicates(["session_id"]),
        resolve_output_dir(spark, "failed_sessions", output),
    )
    return describe_sessions(failed_sessions)


def audit_impersonation(sessions: DataFrame) -> DataFrame:
    """Count sessions, failures and access denials by owner and impersonation type."""
    ran_as = (
        when(is_missing("proxy_user"), "service")
        .when(col("proxy_user") == col("owner_name"), "self")
        .otherwise("other")
    )
    is_denied = exists(
        "log_lines", lambda line: contains_any(line, CAUSE_MARKERS["proxy_user"])
    )
    deduplicated = sessions.select(
        "session_id",
        "owner_name",
        "created_at",
        ran_as.alias("ran_as"),
        has_failed().alias("failed"),
        is_denied.alias("denied"),
    ).distinct()
    return summarize(
        deduplicated,
        ["owner_name", "ran_as"],
        session_count=count("*"),
        failed_count=count_if("failed"),
        denied_count=count_if("denied"),
        last_created_at=F.max("created_at"),
    )


@job
def impersonation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether sessions run as the requesting user, with failure and denial counts.

    ``ran_as`` is ``self``, ``other``, or ``service`` for the gateway's own account, which usually
    lacks access to the user's files and tables.
    """
    return audit_impersonation(load(spark, data_dir, "session_records"))


def state_periods(responses: DataFrame) -> DataFrame:
    """Group each session's consecutive same-state polls into numbered, timestamped periods.

    Bodies are parsed once into a narrow table. The split window spreads skewed sessions, such as
    one a dashboard polls for months, across tasks. Only boundary polls (first in a period or last
    in a session) are kept, and each period's length is derived from the next boundary.
    """
    polls = materialize(
        session_polls(responses)
        .select("session_id", *ARRIVAL_ORDER, "state")
        .distinct()
    )
    numbered_polls = SplitWindow.fit(polls, "session_id", ARRIVAL_ORDER).apply(
        polls, poll_no=row_number(), prior_state=lag("state"), next_state=lead("state")
    )
    flagged_polls = numbered_polls.withColumn(
        "begins", ~col("state").eqNullSafe(col("prior_state"))
    )
    boundaries = materialize(
        flagged_polls.filter(col("begins") | col("next_state").isNull())
    )
    periods = SplitWindow.fit(boundaries, "session_id", "poll_no").apply(
        boundaries,
        period_no=running_count(col("begins")),
        next=lead(struct("poll_no", "received_at", "begins")),
    )
    last_poll_no = coalesce(
        col("next.poll_no") - col("next.begins").cast("int"), "poll_no"
    )
    return periods.filter("begins").select(
        "session_id",
        "period_no",
        "state",
        (last_poll_no - col("poll_no") + 1).alias("poll_count"),
        col("received_at").alias("began_at"),
        when(col("next.begins"), col("next.received_at")).alias("ended_at"),
    )


@job
def session_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each session's state history from its status polls."""
    return state_periods(load_for_parsing(spark, data_dir, "gateway_responses"))


def find_abandoned_sessions(
    sessions: DataFrame, statements: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return idle, unclosed sessions with the time from their last activity to ``seen_at``."""
    idle_sessions = sessions.filter(col("state") == READY_STATE)
    closed_ids = (
        responses.filter(is_disconnect())
        .select(session_id_from_path().alias("session_id"))
        .distinct()
    )
    usage_events = statements.select(
        "record_id",
        "session_id",
        greatest("submitted_at", "completed_at").alias("used_at"),
    ).distinct()
    activity = summarize(
        usage_events, "session_id", statements=count("*"), used_at=F.max("used_at")
    )

    last_active = greatest("created_at", "used_at")
    idle_seconds = floor(exact_seconds_between(last_active, "seen_at")).cast("bigint")
    return (
        idle_sessions.select("session_id", "owner_name", "created_at", "seen_at")
        .dropDuplicates(["session_id"])
        .join(closed_ids, "session_id", "left_anti")
        .join(activity, "session_id", "left")
        .select(
            "session_id",
            "owner_name",
            coalesce("statements", lit(0)).alias("statement_count"),
            last_active.alias("last_active_at"),
            when(idle_seconds < 0, 0).otherwise(idle_seconds).alias("idle_seconds"),
        )
    )


@job
def abandoned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List idle sessions that were never disconnected, with their idle time.

    They still hold executors, so they should be closed first when a queue is full.
    """
    tables = ("session_records", "statement_records", "gateway_responses")
    return find_abandoned_sessions(*(load(spark, data_dir, table) for table in tables))
