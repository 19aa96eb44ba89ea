"""Parse and validate gateway responses, and compute empty-response and latency metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    posexplode_outer,
    try_divide,
    when,
)

from gatehouse.gateway.protocol import (
    SESSION_KIND,
    has_failed,
    is_empty_success,
    is_request,
    session_id_from_path,
)
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.payloads import decode_json
from gatehouse.operators.verbs import summarize
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.catalog import create_unique_database
from gatehouse.sources.dataset import load, load_for_parsing
from gatehouse.sources.quarantine import save_with_quarantine

RESPONSE_MEMBERS = """
    id bigint, state string, kind string, appId string, msg string, output struct<status string>,
    log array<variant>"""
LIST_MEMBERS = (
    "sessions array<struct<id bigint, state string, owner string, proxyUser string>>"
)

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Parse each response into a typed record. ``raw_body`` is set only for malformed bodies."""
    return (
        decode_json(responses, "body", RESPONSE_MEMBERS)
        .select(
            "response_id",
            "decode_status",
            col("record.id").alias("body_id"),
            "record.state",
            "record.kind",
            col("record.appId").alias("app_id"),
            col("record.msg").alias("message"),
            col("record.output.status").alias("output_status"),
            array_size("record.log").alias("log_count"),
            when(col("decode_status") == "malformed", col("body")).alias("raw_body"),
        )
        .distinct()
    )


@job
def decode_responses(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store the raw responses as typed records, with malformed ones in a quarantine table.

    Gateways can return login pages, truncated text or empty bodies. These do not fail the job:
    each response gets a ``decode_status`` of ``ok``, ``empty`` or ``malformed``.
    """
    return save_with_quarantine(
        decode_bodies(load_for_parsing(spark, data_dir, "gateway_responses")),
        rejected=col("decode_status") == "malformed",
        table=table or f"{create_unique_database(spark, 'gateway')}.decoded_responses",
        folder=resolve_output_dir(spark, "decoded_responses", output),
        evidence=["raw_body"],
    ).drop("raw_body")


def explode_session_lists(responses: DataFrame) -> DataFrame:
    """Return one row per listed session, or one row with ``item_no`` 0 if a response has none."""
    list_responses = (
        responses.filter(is_request("list_sessions"))
        .select("response_id", "body")
        .distinct()
    )
    items = decode_json(list_responses, "body", LIST_MEMBERS).select(
        "response_id",
        col("record.sessions").isNotNull().alias("has_list"),
        posexplode_outer("record.sessions").alias("index", "item"),
    )
    return items.select(
        "response_id",
        coalesce(col("index") + 1, lit(0)).alias("item_no"),
        "has_list",
        col("item.id").alias("session_id"),
        "item.state",
        col("item.owner").alias("owner_name"),
        col("item.proxyUser").alias("proxy_user"),
    )


@job
def session_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the gateway's session lists and flag responses that contain no list."""
    return explode_session_lists(load(spark, data_dir, "gateway_responses"))


def creation_verdict(record: Column) -> Column:
    """Return the first validation error in a parsed creation response, or ``created``."""
    return (
        when(record["id"].isNull(), "no_id")
        .when(record["state"].isNull(), "no_state")
        .when(record["kind"] == SESSION_KIND, "created")
        .otherwise("wrong_kind")
    )


def classify_creation_responses(responses: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each session creation response."""
    creation_responses = responses.filter(is_request("create_session"))
    return (
        decode_json(creation_responses, "body", "id bigint, state string, kind string")
        .select(
            "response_id",
            "attempt_id",
            col("record.id").alias("session_id"),
            "record.state",
            "record.kind",
            creation_verdict(col("record")).alias("verdict"),
        )
        .distinct()
    )


@job
def session_creation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each session creation response has an id, a state and the expected kind."""
    return classify_creation_responses(load(spark, data_dir, "gateway_responses"))


def classify_poll_responses(responses: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each session status response."""
    poll_responses = responses.filter(is_request("get_session"))
    polls = decode_json(poll_responses, "body", "id bigint, state string").select(
        "response_id",
        session_id_from_path().alias("session_id"),
        col("record.id").alias("body_id"),
        "record.state",
    )
    verdict = (
        when(col("state").isNull(), "no_state")
        .when(~col("body_id").eqNullSafe(col("session_id")), "wrong_id")
        .when(has_failed(), "failed")
        .otherwise("accepted")
    )
    return polls.distinct().withColumn("verdict", verdict)


@job
def session_poll_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each status response has a state and the requested id, and flag failures.

    The verdict is ``no_state``, ``wrong_id`` for a session id mismatch, ``failed`` or
    ``accepted``. The HTTP status is ignored, since a gateway may send 200 with any of them.
    """
    return classify_poll_responses(load(spark, data_dir, "gateway_responses"))


def classify_submission_responses(responses: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each statement submission response."""
    submission_responses = responses.filter(is_request("post_statement"))
    submissions = decode_json(
        submission_responses, "body", "id bigint, state string, msg string"
    ).select(
        "response_id",
        session_id_from_path().alias("session_id"),
        "attempt_id",
        "http_status",
        col("record.id").alias("statement_no"),
        "record.state",
        col("record.msg").alias("message"),
    )
    verdict = when(col("statement_no").isNull(), "refused").otherwise("accepted")
    return submissions.distinct().withColumn("verdict", verdict)


@job
def statement_submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each statement submission response has an id, and mark it ``refused`` if not.

    A client cannot poll for a statement that has no id, regardless of the HTTP status.
    """
    return classify_submission_responses(load(spark, data_dir, "gateway_responses"))


def _with_client(df: DataFrame, attempts: DataFrame) -> DataFrame:
    return balanced_join(
        df, attempts.select("attempt_id", "http_client"), "attempt_id", "left"
    )


def empty_rates(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the fraction of HTTP 200 responses with an empty body, per day and HTTP client.

    Responses are pre-aggregated by connection and day before the client lookup, so a connection
    that polls continuously does not skew the join.
    """
    flags = responses.select(
        "response_id",
        "attempt_id",
        col("received_at").cast("date").alias("received_on"),
        (col("http_status") == 200).alias("is_200"),
        is_empty_success().alias("is_empty"),
    ).distinct()
    count_exprs = {
        "response_count": count("*"),
        "status_200_count": count_if("is_200"),
        "empty_count": count_if("is_empty"),
    }
    connection_counts = summarize(flags, ["attempt_id", "received_on"], **count_exprs)
    return summarize(
        _with_client(connection_counts, attempts),
        ["received_on", "http_client"],
        **{name: F.sum(name) for name in count_exprs},
    ).withColumn("empty_share", try_divide("empty_count", "status_200_count"))


@job
def empty_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily rate of empty HTTP 200 responses for each HTTP client.

    These responses look successful, so error counts do not reveal a client that is incompatible
    with the gateway.
    """
    responses = load(spark, data_dir, "gateway_responses")
    return empty_rates(responses, load(spark, data_dir, "connect_attempts"))


def latency_quantiles(
    responses: DataFrame, attempts: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate median and tail latency per HTTP client and method.

    Tasks build mergeable quantile sketches to avoid sorting each group. The relative rank error
    is at most ``1 / accuracy``.
    """
    timed_responses = responses.filter(col("elapsed_ms").isNotNull())
    deduplicated = timed_responses.select(
        "response_id", "attempt_id", "http_method", "elapsed_ms"
    ).distinct()
    quantiles = percentile_approx(
        "elapsed_ms", list(LATENCY_QUANTILES.values()), accuracy
    )
    return summarize(
        _with_client(deduplicated, attempts),
        ["http_client", "http_method"],
        response_count=count("*"),
        **{name: quantiles[index] for index, name in enumerate(LATENCY_QUANTILES)},
        max_ms=F.max("elapsed_ms"),
    )


@job
def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gateway's median and tail latency between HTTP clients and methods."""
    responses = load(spark, data_dir, "gateway_responses")
    return latency_quantiles(responses, load(spark, data_dir, "connect_attempts"))
