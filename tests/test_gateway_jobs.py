"""Test the gateway jobs on scenarios small enough to verify by hand. All records are synthetic."""

import json
from datetime import date

import pytest

from gatehouse.gateway import (
    capacity,
    connections,
    responses,
    sessions,
    settings,
    statements,
    waits,
)
from gatehouse.sources.catalog import create_unique_database
from gatehouse.sources.dataset import load
from tests.support import assert_rows_equal, at, table


def make_responses(spark, *exchanges):
    """Build a responses DataFrame from (attempt_id, seconds, request, body), duplicating each row."""
    records = [
        {
            "response_id": response_id,
            "attempt_id": attempt_id,
            "received_at": at(seconds),
            "http_method": request.split()[0],
            "url_path": request.split()[1],
            "http_status": 200,
            "body": json.dumps(body),
        }
        for response_id, (attempt_id, seconds, request, body) in enumerate(exchanges)
    ]
    return table(spark, "gateway_responses", records * 2)


def poll(session_id, seconds, state):
    return (
        session_id,
        seconds,
        f"GET /sessions/{session_id}",
        {"id": session_id, "state": state},
    )


def make_attempts(spark, count, **overrides):
    records = [
        {"attempt_id": n, "started_at": at(), **overrides} for n in range(1, count + 1)
    ]
    return table(spark, "connect_attempts", records)


def read_json_lines(directory):
    return [
        line
        for part in directory.glob("part*")
        for line in part.read_text().split("\n")
        if line
    ]


def test_connect_deadline_is_inclusive(spark):
    polls_df = make_responses(
        spark,
        poll(1, 300, "idle"),
        poll(2, 300.001, "idle"),
        poll(3, 1.0009, "dead"),
        poll(3, 1.0009, "idle"),
        poll(4, 10, "starting"),
    )
    assert_rows_equal(
        connections.attempt_outcomes(make_attempts(spark, 5), polls_df),
        [
            (1, "connected", 1, "idle", 300_000),
            (2, "timed_out", None, None, None),
            (3, "failed", 3, "dead", 1000),
            (4, "undecided", None, None, None),
            (5, "no_session", None, None, None),
        ],
    )


def test_connection_trace_tracks_only_first_session(spark):
    creation_fields = {"state": "starting", "kind": "spark"}
    responses_df = make_responses(
        spark,
        (1, 0, "POST /sessions", {"id": 6, "state": "starting", "kind": "sql"}),
        (1, 1, "POST /sessions", {"id": 1, **creation_fields}),
        (1, 2, "POST /sessions", {"id": 8, **creation_fields}),
        poll(1, 3, "idle"),
        (1, 4, "POST /sessions/1/statements", {"id": 0}),
        (1, 5, "POST /sessions/8/statements", {"id": 0}),
        (1, 6, "DELETE /sessions/01", {}),
    )
    assert_rows_equal(
        connections.trace_connections(make_attempts(spark, 2), responses_df),
        [(1, 7, False, 1, True, 1, False), (2, 0, False, None, False, 0, False)],
    )


def test_reentering_state_starts_new_period(spark):
    states = ["idle", "idle", "busy", "idle"]
    polls_df = make_responses(
        spark, *(poll(1, second, state) for second, state in enumerate(states))
    )
    assert_rows_equal(
        sessions.state_periods(polls_df).drop("session_id"),
        [
            (1, "idle", 2, at(0), at(2)),
            (2, "busy", 1, at(2), at(3)),
            (3, "idle", 1, at(3), None),
        ],
    )


@pytest.mark.parametrize(
    ("seconds", "answer", "expected"),
    [
        (1799.9, {"state": "available"}, ("pending", 2, None)),
        (1800, {"state": "running"}, ("timed_out", 2, 1_800_000)),
        (1900, {"state": "available", "output": {}}, ("ok", 2, 1_900_000)),
        (2, {"state": "available", "output": {"status": "error"}}, ("error", 2, 2000)),
        (2, "not an object", ("bad_state", 2, 2000)),
        (-1, {"state": "cancelled"}, ("pending", 1, None)),
    ],
)
def test_statement_wait_outcomes(spark, seconds, answer, expected):
    submission = "POST /sessions/1/statements", {"id": 0, "state": "waiting"}
    responses_df = make_responses(
        spark,
        (1, 0, *submission),
        (1, 1, *submission),
        (1, seconds, "GET /sessions/1/statements/0", answer),
    )
    assert_rows_equal(waits.wait_results(responses_df), [(1, 0, *expected)])


def test_exponential_backoff_is_capped_at_five_seconds(spark):
    polls = [(1, second, "GET /sessions/1/statements/0", {}) for second in range(20)]
    profile_df = waits.backoff_profile(make_responses(spark, *polls))
    expected = [(2**n, 1, int(2**n > 1000)) for n in range(13)] + [(5000, 6, 6)]
    assert_rows_equal(
        profile_df.select("pause_ms", "poll_count", "early_count"), expected
    )


def test_healthy_session_ends_failure_streak(spark):
    session_records = [{"session_id": 1, "attempt_id": 3, "state": "busy"}] * 2
    streaks_df = connections.failure_streaks(
        make_attempts(spark, 4, account_id=9),
        table(spark, "session_records", session_records),
    )
    assert_rows_equal(
        streaks_df, [(1, 9, 2, at(), at(), at()), (4, 9, 1, at(), at(), None)]
    )


def test_queue_load_handles_multi_day_and_adjacent_sessions(spark):
    hour_ranges = [(12, 72), (24, 30), (30, 36), (96, 97)]
    records = [
        {
            "session_id": n,
            "attempt_id": 1,
            "app_id": "app",
            "created_at": at(3600 * start),
            "seen_at": at(3600 * end),
        }
        for n, (start, end) in enumerate(hour_ranges)
    ]
    daily_df = capacity.daily_queue_load(
        table(spark, "session_records", records), make_attempts(spark, 1)
    )
    assert_rows_equal(
        daily_df.drop("queue_name"),
        [
            (date(2024, 1, 1), 1, 48.0, 4),
            (date(2024, 1, 2), 3, 144.0, 8),
            (date(2024, 1, 3), 1, 96.0, 4),
            (date(2024, 1, 5), 1, 4.0, 4),
        ],
    )


def test_creation_request_body_matches_expected_json(spark):
    attempts_df = make_attempts(
        spark,
        1,
        user_name="zoë",
        master_url="u",
        jar_path="hdfs:///a.jar",
        num_executors=3,
    )
    assert settings.build_creation_requests(attempts_df).first().request_body == (
        '{"kind":"spark","proxyUser":"zoë","jars":["hdfs:///a.jar"],'
        '"conf":{"spark.executor.instances":"3"},"numExecutors":3}'
    )


def test_creation_requests_are_saved_as_json_lines(spark, awkward_dir, tmp_path):
    requests_df = settings.session_request_bodies(spark, awkward_dir, tmp_path / "out")
    assert_rows_equal(
        zip(read_json_lines(tmp_path / "out")), requests_df.select("request_body")
    )


def test_statement_requests_round_trip_code_text(spark, awkward_dir):
    source_df = load(spark, awkward_dir, "statement_records")
    for row in (
        statements.build_submission_requests(source_df)
        .join(source_df, "record_id")
        .collect()
    ):
        assert json.loads(row.request_body) == {"code": row.code_text}


def test_invalid_settings_are_quarantined(spark, awkward_dir, tmp_path):
    validated_df = settings.validate_connection_settings(
        spark, awkward_dir, tmp_path / "out"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out"))
    assert "master_url" in quarantine_df.columns
    assert_rows_equal(
        quarantine_df.select(validated_df.columns), validated_df.filter("NOT is_valid")
    )


def test_malformed_responses_are_quarantined_with_raw_body(spark, awkward_dir):
    table_name = f"{create_unique_database(spark, 'trial')}.decoded"
    decoded_df = responses.decode_responses(spark, awkward_dir, table_name)
    malformed_df = decoded_df.filter("decode_status = 'malformed'")
    raw_df = load(spark, awkward_dir, "gateway_responses").join(
        malformed_df, "response_id", "left_semi"
    )
    assert_rows_equal(
        spark.table(f"{table_name}_quarantine").select("response_id", "raw_body"),
        raw_df.select("response_id", "body").distinct(),
    )
    assert_rows_equal(spark.table(table_name), decoded_df.exceptAll(malformed_df))


def test_failed_sessions_are_saved_as_full_records(spark, awkward_dir, tmp_path):
    report_df = sessions.failed_session_report(spark, awkward_dir, tmp_path / "out")
    source_df = load(spark, awkward_dir, "session_records")
    logs = dict(source_df.select("session_id", "log_lines").collect())
    saved_records = list(map(json.loads, read_json_lines(tmp_path / "out")))
    assert_rows_equal(
        [(record["session_id"],) for record in saved_records],
        report_df.select("session_id"),
    )
    for record in saved_records:
        assert (
            list(record) == source_df.columns
            and record["log_lines"] == logs[record["session_id"]]
        )


def test_transcripts_are_saved(spark, awkward_dir, tmp_path):
    transcript_df = statements.session_transcript(spark, awkward_dir, tmp_path / "out")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), transcript_df)
