"""Outcomes, lifecycles and failure rates of connection attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
    try_divide,
    when,
)

from gatehouse.functions import millis_between
from gatehouse.gateway.protocol import (
    ARRIVAL_ORDER,
    HEALTHY_STATES,
    READY_STATE,
    is_session_request,
    has_failed,
    is_disconnect,
    is_request,
    session_id_from_path,
    session_polls,
)
from gatehouse.gateway.responses import creation_verdict
from gatehouse.gateway.settings import (
    has_required_settings,
    jar_source,
    setting_or_default,
    with_queue_limits,
)
from gatehouse.operators.payloads import decode_json
from gatehouse.operators.verbs import derive, summarize
from gatehouse.operators.windows import SplitWindow, running_count
from gatehouse.plans.workspace import materialize
from gatehouse.registry import job
from gatehouse.sources.dataset import load, load_for_parsing


def attempt_outcomes(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each attempt by its first poll that reports a ready or failed session.

    If that poll missed the deadline, so did all later ones. Polls can therefore be aggregated
    to one row per attempt before joining to get the deadlines.
    """
    is_ready_or_failed = (col("state") == READY_STATE) | has_failed()
    poll_summary = summarize(
        session_polls(responses),
        "attempt_id",
        first_decisive=F.min(
            when(is_ready_or_failed, struct(*ARRIVAL_ORDER, "session_id", "state"))
        ),
        last_poll_at=F.max("received_at"),
    )
    deadline = col("started_at") + make_dt_interval(
        secs=setting_or_default("connect_timeout")
    )
    within_deadline = col("first_decisive.received_at") <= deadline
    joined = attempts.join(poll_summary, "attempt_id", "left").withColumn(
        "poll", when(within_deadline, col("first_decisive"))
    )
    outcome = (
        when(col("poll.state") == READY_STATE, "connected")
        .when(col("poll").isNotNull(), "failed")
        .when(col("last_poll_at").isNull(), "no_session")
        .when(col("last_poll_at") > deadline, "timed_out")
        .otherwise("undecided")
    )
    return joined.select(
        "attempt_id",
        outcome.alias("outcome"),
        "poll.session_id",
        "poll.state",
        millis_between("started_at", "poll.received_at").alias("wait_ms"),
    )


@job
def connect_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the outcome of each connection attempt from its status polls.

    The outcome is ``connected`` or ``failed`` if a poll reported a ready or failed session by the
    deadline, and ``wait_ms`` is the time until that poll. Otherwise it is ``no_session`` if there
    were no polls, ``timed_out`` if polling continued past the deadline, or ``undecided`` if
    polling stopped early.
    """
    attempts = load(spark, data_dir, "connect_attempts")
    return attempt_outcomes(attempts, load(spark, data_dir, "gateway_responses"))


def _summarize_session_responses(responses: DataFrame) -> DataFrame:
    """Aggregate responses by attempt and by the session id in the path (null if absent)."""
    is_create = is_request("create_session")
    is_poll = is_session_request("GET")
    is_submit = is_session_request("POST", "/statements")
    # Statement polls are most of the traffic and are only counted, so their bodies are not parsed.
    pruned = responses.withColumn(
        "body", when(is_create | is_poll | is_submit, col("body"))
    )
    record = col("record")
    create_succeeded = is_create & (creation_verdict(record) == "created")
    is_ready = (record["id"] == session_id_from_path()) & (
        record["state"] == READY_STATE
    )
    events = decode_json(pruned, "body", "id bigint, state string, kind string").select(
        *ARRIVAL_ORDER,
        "attempt_id",
        session_id_from_path().alias("session_id"),
        when(create_succeeded, record["id"]).alias("created_id"),
        (is_ready & is_poll).alias("is_ready"),
        (record["id"].isNotNull() & is_submit).alias("is_statement"),
        is_disconnect().alias("is_disconnect"),
    )
    return summarize(
        events.filter(col("attempt_id").isNotNull()).distinct(),
        ["attempt_id", "session_id"],
        responses=count("*"),
        creation=F.min(
            when(col("created_id").isNotNull(), struct(*ARRIVAL_ORDER, "created_id"))
        ),
        became_idle=bool_or("is_ready"),
        statement_count=count_if("is_statement"),
        is_disconnected=bool_or("is_disconnect"),
    )


def trace_connections(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per attempt with its settings check, created session and session activity."""
    response_summary = materialize(_summarize_session_responses(responses))
    per_attempt = summarize(
        response_summary,
        "attempt_id",
        response_count=F.sum("responses"),
        session_id=F.min("creation")["created_id"],
    )
    session_defaults = {
        "became_idle": False,
        "statement_count": 0,
        "is_disconnected": False,
    }
    return (
        attempts.select("attempt_id", has_required_settings().alias("settings_ok"))
        .join(per_attempt, "attempt_id", "left")
        .join(response_summary, ["attempt_id", "session_id"], "left")
        .select(
            "attempt_id",
            "response_count",
            "settings_ok",
            "session_id",
            *session_defaults,
        )
        .fillna({"response_count": 0, **session_defaults})
    )


@job
def connection_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each connection: settings, session creation, readiness, statements and disconnect.

    Shows the step at which users drop off. An attempt's session is the first one it created
    successfully; traffic to any other session counts only towards ``response_count``.
    """
    attempts = load(spark, data_dir, "connect_attempts")
    return trace_connections(
        attempts, load_for_parsing(spark, data_dir, "gateway_responses")
    )


def failure_streaks(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find each account's streaks of consecutive attempts with no healthy session.

    This is a gaps-and-islands grouping: the failures in a streak and the success that ends it all
    have the same number of prior successes, so that count serves as the group key.
    """
    account_attempts = attempts.filter(col("account_id").isNotNull()).select(
        "account_id", "started_at", "attempt_id"
    )
    healthy = (
        sessions.filter(col("state").isin(*HEALTHY_STATES))
        .select("attempt_id")
        .distinct()
    )
    flagged = account_attempts.join(
        healthy.withColumn("good", lit(True)), "attempt_id", "left"
    )
    is_success = col("good").isNotNull()

    window = SplitWindow.fit(
        account_attempts, "account_id", ["started_at", "attempt_id"]
    )
    with_counts = window.apply(flagged, good_so_far=running_count(is_success))
    streaks = summarize(
        with_counts.withColumn(
            "good_before", col("good_so_far") - is_success.cast("int")
        ),
        ["account_id", "good_before"],
        first=F.min(when(~is_success, struct("started_at", "attempt_id"))),
        attempt_count=count_if(~is_success),
        last_tried_at=F.max(when(~is_success, col("started_at"))),
        recovered_at=F.max(when(is_success, col("started_at"))),
    )
    return streaks.filter(col("attempt_count") > 0).select(
        col("first.attempt_id").alias("first_attempt_id"),
        "account_id",
        "attempt_count",
        col("first.started_at").alias("began_at"),
        "last_tried_at",
        "recovered_at",
    )


@job
def reconnect_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of failed connection attempts and when they recovered.

    A long streak with a null ``recovered_at`` indicates a user who still cannot connect.
    """
    attempts = load(spark, data_dir, "connect_attempts")
    return failure_streaks(attempts, load(spark, data_dir, "session_records"))


def sessions_per_attempt(sessions: DataFrame) -> DataFrame:
    """Count total and failed sessions per attempt."""
    deduped = sessions.select(
        "session_id", "attempt_id", has_failed().alias("failed")
    ).distinct()
    return summarize(
        deduped, "attempt_id", session_count=count("*"), failed_count=count_if("failed")
    )


def failure_rates(
    attempts: DataFrame, sessions: DataFrame, queues: DataFrame
) -> DataFrame:
    """Compute the session failure rate by JAR source and by whether the queue exists."""
    settings = attempts.select(
        "attempt_id",
        jar_source().alias("jar_source"),
        setting_or_default("queue_name").alias("queue_name"),
    )
    outcomes = settings.join(
        sessions_per_attempt(sessions), "attempt_id", "left"
    ).fillna(0)
    sums = {
        name: F.sum(name) for name in ("attempt_count", "session_count", "failed_count")
    }
    per_queue = summarize(
        derive(outcomes, attempt_count=lit(1)), ["jar_source", "queue_name"], **sums
    )
    totals = summarize(
        with_queue_limits(per_queue, queues), ["jar_source", "queue_known"], **sums
    )
    return totals.withColumn(
        "failed_share", try_divide("failed_count", "session_count")
    )


@job
def failure_rates_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session failure rates by JAR source and by whether the queue exists."""
    tables = ("connect_attempts", "session_records", "cluster_queues")
    return failure_rates(*(load(spark, data_dir, table) for table in tables))
