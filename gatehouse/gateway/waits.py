"""Reconstruct client-side statement outcomes and wait times from raw poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    make_dt_interval,
    struct,
    when,
)

from gatehouse.functions import millis_between
from gatehouse.gateway.protocol import (
    ARRIVAL_ORDER,
    INITIAL_BACKOFF_MS,
    MAX_BACKOFF_MS,
    STATEMENT_KEYS,
    STATEMENT_TIMEOUT_SECONDS,
    is_request,
    session_id_from_path,
    statement_no_from_path,
    terminal_outcome,
    parse_statement_responses,
)
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.verbs import derive, last_per_key, summarize
from gatehouse.operators.windows import SplitWindow, lag, row_number
from gatehouse.plans.workspace import materialize
from gatehouse.registry import job
from gatehouse.sources.dataset import load, load_for_parsing


def _responses_since_submission(responses: DataFrame) -> DataFrame:
    """Return each statement's first submission and subsequent polls, with ``started_at``.

    ``settled`` is the response's terminal outcome, or null while the statement is pending.
    """
    outcome = when(
        ~col("is_pending"), terminal_outcome(col("state"), col("output_status"))
    )
    parsed = materialize(
        parse_statement_responses(responses)
        .select(
            *STATEMENT_KEYS, *ARRIVAL_ORDER, "is_submission", outcome.alias("settled")
        )
        .distinct()
    )
    sort_key = struct(*ARRIVAL_ORDER)
    start = col("start")
    first_submissions = summarize(
        parsed.filter("is_submission"), STATEMENT_KEYS, start=F.min(sort_key)
    )
    is_in_scope = when(col("is_submission"), sort_key == start).otherwise(
        sort_key > start
    )
    filtered = balanced_join(parsed, first_submissions, STATEMENT_KEYS).filter(
        is_in_scope
    )
    return filtered.select(
        *STATEMENT_KEYS,
        *ARRIVAL_ORDER,
        "settled",
        start["received_at"].alias("started_at"),
    )


def wait_results(
    responses: DataFrame, timeout_seconds: int = STATEMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Summarize each wait up to the first response that is terminal or reaches the timeout.

    The start and end use min aggregates to avoid sorting a statement's responses in one task.
    """
    events = materialize(_responses_since_submission(responses))
    deadline = col("started_at") + make_dt_interval(secs=lit(timeout_seconds))
    end_outcome = coalesce("settled", when(col("received_at") >= deadline, "timed_out"))
    sort_key = struct(*ARRIVAL_ORDER)
    end_candidate = struct(sort_key.alias("place"), end_outcome.alias("outcome"))
    end_events = summarize(
        events.filter(end_outcome.isNotNull()), STATEMENT_KEYS, end=F.min(end_candidate)
    )
    events_during_wait = balanced_join(
        events, end_events, STATEMENT_KEYS, "left"
    ).filter(col("end").isNull() | (sort_key <= col("end.place")))
    waits = derive(
        events_during_wait,
        outcome=coalesce("end.outcome", lit("pending")),
        wait_ms=millis_between("started_at", "end.place.received_at"),
    )
    return summarize(
        waits,
        [*STATEMENT_KEYS, "outcome"],
        answer_count=count("*"),
        wait_ms=F.max("wait_ms"),
    )


@job
def statement_wait_result(
    spark: SparkSession, data_dir: str, timeout_seconds: int = STATEMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Track each submitted statement's polls until it succeeds, fails or times out.

    The outcome is ``ok``, ``error`` or ``bad_state`` based on the response that ended the wait,
    ``timed_out`` if that response was still pending, and ``pending`` if polling stopped before the
    wait ended. An unparseable response ends the wait as ``bad_state``, as it does for a client.
    """
    return wait_results(
        load_for_parsing(spark, data_dir, "gateway_responses"), timeout_seconds
    )


def reconcile_statements(statements: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare each statement's latest archived record with the latest response to a client."""
    server_records = statements.filter(col("statement_no").isNotNull()).select(
        *STATEMENT_KEYS,
        "record_id",
        col("state").alias("server_state"),
        col("stmt_output.status").alias("server_status"),
    )
    client_responses = (
        parse_statement_responses(responses)
        .filter((col("body_id") == col("statement_no")) & col("state").isNotNull())
        .selectExpr(
            *STATEMENT_KEYS,
            *ARRIVAL_ORDER,
            "state AS client_state",
            "output_status AS client_status",
        )
    )
    joined = last_per_key(server_records, STATEMENT_KEYS, "record_id").join(
        last_per_key(client_responses, STATEMENT_KEYS, *ARRIVAL_ORDER),
        list(STATEMENT_KEYS),
        "full",
    )
    server_status = col("server_status")
    client_status = col("client_status")
    states_match = col("server_state") == col("client_state")
    verdict = (
        when(col("record_id").isNull(), "not_archived")
        .when(col("client_state").isNull(), "never_answered")
        .when(states_match & server_status.eqNullSafe(client_status), "agreed")
        .when(server_status.isNotNull() & client_status.isNull(), "result_lost")
        .otherwise("differs")
    )
    return joined.withColumn("verdict", verdict).drop("record_id", *ARRIVAL_ORDER)


@job
def statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the statement archive with the latest responses to clients to find lost results.

    The verdict is ``not_archived`` or ``never_answered`` if one side lacks the statement,
    ``agreed``, ``result_lost`` if only the server has an output, or else ``differs``.
    """
    responses = load_for_parsing(spark, data_dir, "gateway_responses")
    return reconcile_statements(load(spark, data_dir, "statement_records"), responses)


def backoff_profile(responses: DataFrame) -> DataFrame:
    """Aggregate observed poll intervals by expected backoff delay.

    Time beyond the expected delay is client, network and gateway overhead. An interval shorter
    than the delay counts as ``early`` and indicates a client that does not back off.
    """
    key_cols = (
        session_id_from_path().alias("session_id"),
        statement_no_from_path().alias("statement_no"),
    )
    polls = materialize(
        responses.filter(is_request("get_statement"))
        .select(*key_cols, *ARRIVAL_ORDER)
        .distinct()
    )
    numbered_polls = SplitWindow.fit(polls, STATEMENT_KEYS, ARRIVAL_ORDER).apply(
        polls, poll_no=row_number(), prior_at=lag("received_at")
    )
    uncapped_backoff_ms = INITIAL_BACKOFF_MS * F.pow(lit(2), col("poll_no") - 2)
    intervals = derive(
        numbered_polls.filter(col("poll_no") > 1),
        pause_ms=least(uncapped_backoff_ms, lit(MAX_BACKOFF_MS)).cast("int"),
        gap_ms=millis_between("prior_at", "received_at"),
    )
    return summarize(
        intervals,
        "pause_ms",
        poll_count=count("*"),
        early_count=count_if(col("gap_ms") < col("pause_ms")),
        mean_overhead_ms=avg(col("gap_ms") - col("pause_ms")),
        max_gap_ms=F.max("gap_ms"),
    )


@job
def poll_backoff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statement poll intervals with the expected exponential backoff schedule."""
    return backoff_profile(load(spark, data_dir, "gateway_responses"))
