"""Constants and column expressions for the gateway's request types, states and timeouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    when,
)

from gatehouse.functions import as_column, matches
from gatehouse.operators.payloads import decode_json, has_member, is_empty_payload

# Session states, and the session kind that clients request.
FAILED_STATES = ("dead", "error", "killed", "shutting_down")
HEALTHY_STATES = ("idle", "busy", "success")
READY_STATE = "idle"
SESSION_KIND = "spark"

# Statement states.
PENDING_STATES = ("running", "waiting")
FINISHED_STATE = "available"

# The client's default connection timeout and its statement timeout.
CONNECT_TIMEOUT_SECONDS = 300
STATEMENT_TIMEOUT_SECONDS = 1800

# Clients poll a statement with exponential backoff, doubling the delay up to the maximum.
INITIAL_BACKOFF_MS = 1
MAX_BACKOFF_MS = 5000

MAX_ID = 10**18 - 1
_ID_PATTERN = "[0-9]{1,18}"

# HTTP method and path pattern for each request kind.
REQUESTS = {
    "list_sessions": ("GET", "/sessions"),
    "create_session": ("POST", "/sessions"),
    "get_session": ("GET", f"/sessions/{_ID_PATTERN}"),
    "delete_session": ("DELETE", f"/sessions/{_ID_PATTERN}"),
    "post_statement": ("POST", f"/sessions/{_ID_PATTERN}/statements"),
    "get_statement": ("GET", f"/sessions/{_ID_PATTERN}/statements/{_ID_PATTERN}"),
}

# Sort keys that order responses as the client received them.
ARRIVAL_ORDER = ("received_at", "response_id")

# Composite key that identifies a statement in the gateway.
STATEMENT_KEYS = ("session_id", "statement_no")


def is_request(kind: str) -> Column:
    """Check whether a response's method and path match the given request kind."""
    method, path = REQUESTS[kind]
    path_matches = (
        matches("url_path", path) if _ID_PATTERN in path else col("url_path") == path
    )
    return (col("http_method") == method) & path_matches


def request_kind() -> Column:
    """Return the request kind for a response, or ``other`` if none matches."""
    return coalesce(*(when(is_request(kind), kind) for kind in REQUESTS), lit("other"))


def _extract_path_id(prefix_pattern: str) -> Column:
    digits = regexp_extract("url_path", rf"\A{prefix_pattern}(-?[0-9]+)", 1)
    return nullif(digits, lit("")).try_cast("bigint")


def session_id_from_path() -> Column:
    """Extract the session id from the request path; null if absent."""
    return _extract_path_id("/sessions/")


def statement_no_from_path() -> Column:
    """Extract the statement number from the request path; null if absent."""
    return _extract_path_id("/sessions/[0-9]+/statements/")


def session_path(session_id: Column | str, suffix: str = "") -> Column:
    """Build the URL path for a session, with an optional suffix."""
    return concat(lit("/sessions/"), as_column(session_id).cast("string"), lit(suffix))


def is_session_request(method: str, suffix: str = "") -> Column:
    """Check whether a request uses ``method`` and exactly matches a session path plus ``suffix``.

    The expected path is built from the id returned by :func:`session_id_from_path`.
    """
    path_matches = col("url_path") == session_path(session_id_from_path(), suffix)
    return (col("http_method") == method) & path_matches


def is_disconnect() -> Column:
    """Check whether a response confirms that the session in its path was closed."""
    return is_session_request("DELETE") & (col("http_status") == 200)


def is_empty_success() -> Column:
    """Check whether a response has status 200 and an empty body."""
    return (col("http_status") == 200) & is_empty_payload("body")


def has_failed(state: Column | str = "state") -> Column:
    """Check whether a session is in a failed state. Returns null if the state is null."""
    return as_column(state).isin(*FAILED_STATES)


def is_pending(state: Column, has_output: Column) -> Column:
    """Check whether a statement is running, waiting or has no output yet. Never returns null."""
    waiting = state.isin(*PENDING_STATES) | ((state == FINISHED_STATE) & ~has_output)
    return coalesce(waiting, lit(False))


def terminal_outcome(state: Column, output_status: Column) -> Column:
    """Classify a statement that is no longer pending as ``bad_state``, ``error`` or ``ok``."""
    return (
        when(~state.eqNullSafe(FINISHED_STATE), "bad_state")
        .when(output_status == "error", "error")
        .otherwise("ok")
    )


def session_polls(responses: DataFrame, *extra_fields: str) -> DataFrame:
    """Return session status responses that contain the requested session id and a non-null state.

    Adds ``session_id``, ``state`` and ``record``, which includes any ``extra_fields`` parsed from
    the body. Specify each field as a DDL string of the form ``name type``.
    """
    schema = ", ".join(["id bigint", "state string", *extra_fields])
    decoded = decode_json(responses.filter(is_request("get_session")), "body", schema)
    polls = decoded.withColumns(
        {"session_id": session_id_from_path(), "state": col("record.state")}
    )
    return polls.filter(
        (col("record.id") == col("session_id")) & col("state").isNotNull()
    )


def parse_statement_responses(responses: DataFrame) -> DataFrame:
    """Parse statement submission and poll responses, keeping rows with a valid statement number."""
    is_submission = col("http_method") == "POST"
    decoded = decode_json(
        responses.filter(is_request("post_statement") | is_request("get_statement")),
        "body",
        "id bigint, state string, output struct<status string>",
    )
    has_output = col("record.output").isNotNull() | has_member("body", "output")
    return decoded.select(
        session_id_from_path().alias("session_id"),
        when(is_submission, col("record.id"))
        .otherwise(statement_no_from_path())
        .alias("statement_no"),
        *ARRIVAL_ORDER,
        is_submission.alias("is_submission"),
        col("record.id").alias("body_id"),
        "record.state",
        is_pending(col("record.state"), has_output).alias("is_pending"),
        col("record.output.status").alias("output_status"),
    ).filter(col("statement_no").between(0, MAX_ID))
