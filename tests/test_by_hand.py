"""End-to-end job tests with hand-computed expected rows, independent of the SQL specifications.

All records are synthetic, and some are intentionally malformed.
"""

import json
from datetime import date

import pytest
from pyspark.sql.types import StructType

from gatehouse.registry import get_jobs
from gatehouse.sources.dataset import SCHEMAS
from tests.awkward_data import write_tables
from tests.support import assert_rows_equal, at

# Jobs must deduplicate tables with these suffixes, so every row is written twice.
DUPLICATED_TABLE_SUFFIXES = ("_records", "_responses", "_logs", "_requests")


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as lists of dicts. The first column defaults to the row index."""

    def build_rows(name, records):
        columns = StructType.fromDDL(SCHEMAS[name]).names
        assert all(set(record) <= set(columns) for record in records)
        indexed_records = ({columns[0]: n} | record for n, record in enumerate(records))
        return [list(map(row.get, columns)) for row in indexed_records] * (
            1 + name.endswith(DUPLICATED_TABLE_SUFFIXES)
        )

    def run_job(job_name, **tables):
        data_dir = write_tables(
            tmp_path,
            {name: build_rows(name, records) for name, records in tables.items()},
        )
        return get_jobs()[job_name](spark, data_dir)

    return run_job


def statement(state, output=None, **overrides):
    defaults = {"session_id": 1, "statement_no": 0, "submitted_at": at()}
    return defaults | {"state": state, "stmt_output": output} | overrides


def response(request, body, seconds=0, **fields):
    method, path = request.split()
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return dict(
        http_method=method, url_path=path, body=text, received_at=at(seconds), **fields
    )


def make_log_line(app_id, container_no, line_no, text):
    return {
        "app_id": app_id,
        "container_no": container_no,
        "line_no": line_no,
        "line_text": text,
    }


def test_statement_outcome_covers_all_five_rules(run):
    failure = {"status": "error", "evalue": "boom", "traceback": ["a\n", None, "b"]}
    cases = [
        (statement("available", failure, statement_no=None), "rejected", None, None),
        (statement("running", failure), "pending", None, None),
        (statement("waiting"), "pending", None, None),
        (statement("available"), "pending", None, None),
        (statement("Available", {}), "bad_state", "Available", None),
        (statement(None, {}), "bad_state", None, None),
        (statement("available", failure), "error", "boom", "a\nb"),
        (statement("available", {"status": "ERROR"}), "ok", None, None),
        (statement("available", {"mime_data": {"text/plain": "42"}}), "ok", "42", None),
        (statement("available", {"status": "error"}), "error", None, ""),
    ]
    rows = sorted(
        run("statement_outcome", statement_records=[c[0] for c in cases]).collect()
    )
    assert [row[2:5] for row in rows] == [case[1:] for case in cases]
    assert [row.record_json for row in rows[:-1]] == [None] * 9
    assert json.loads(rows[-1].record_json)["stmt_output"]["status"] == "error"


def test_statement_error_report(run):
    records = [
        statement("error"),
        statement("error", {"evalue": "e", "traceback": [" a", None, "b\n"]}),
        statement("error", {"traceback": [None]}, statement_no=None),
        statement("available", {"status": "error"}),
        statement("ERROR"),
    ]
    assert_rows_equal(
        run("statement_error_report", statement_records=records),
        [
            (0, 1, 0, False, None, None),
            (1, 1, 0, True, "e", " a\nb\n"),
            (2, 1, None, True, None, ""),
        ],
    )


def test_statement_result_data(run):
    data = {"mime_data": {"text/plain": "é\U0001f600", "image/png": None}}
    records = [
        statement("available", data),
        statement("available", data | {"status": "error"}),
        statement("available", data, statement_no=None),
        statement("running", data),
        statement("available", {"mime_data": {}}),
    ]
    assert_rows_equal(
        run("statement_result_data", statement_records=records),
        [(0, "text/plain", 1, "é\U0001f600", 2), (0, "image/png", 1, None, None)],
    )


def test_session_transcript(run):
    output = {"mime_data": {"text/plain": ""}}
    records = [
        statement("available", output, code_text="late", submitted_at=at(5)),
        statement("available", output | {"status": "error"}, code_text="failed"),
        statement("available", output),
        statement(None, code_text="", session_id=2),
    ]
    assert_rows_equal(
        run("session_transcript", statement_records=records),
        [
            (1, 1, 1, "code", "failed"),
            (1, 2, 2, "output", ""),
            (1, 3, 0, "code", "late"),
            (1, 4, 0, "output", ""),
            (2, 1, 3, "code", ""),
        ],
    )


def test_session_listing(run):
    items = [{"id": 7, "state": "idle", "owner": "kim", "proxyUser": 5}, "junk"]
    bodies = [{"sessions": items}, {"sessions": []}, {"sessions": {}}, "<html>"]
    responses = [
        *(response("GET /sessions", b) for b in bodies),
        response("GET /sessions/", ""),
    ]
    null_fields = (None,) * 4
    assert_rows_equal(
        run("session_listing", gateway_responses=responses),
        [
            (0, 1, True, 7, "idle", "kim", None),
            (0, 2, True, *null_fields),
            (1, 0, True, *null_fields),
            (2, 0, False, *null_fields),
            (3, 0, False, *null_fields),
        ],
    )


def test_session_creation_check(run):
    bodies = [
        {"id": "1", "state": "starting", "kind": "spark"},
        {"id": 0, "kind": "spark"},
        {"id": 2, "state": "dead", "kind": "Spark"},
        {"id": 3, "state": "", "kind": "spark"},
    ]
    responses = [
        response("POST /sessions", b, attempt_id=9, http_status=500) for b in bodies
    ]
    assert_rows_equal(
        run("session_creation_check", gateway_responses=responses),
        [
            (0, 9, None, "starting", "spark", "no_id"),
            (1, 9, 0, None, "spark", "no_state"),
            (2, 9, 2, "dead", "Spark", "wrong_kind"),
            (3, 9, 3, "", "spark", "created"),
        ],
    )


def test_session_poll_check(run):
    bodies = [
        {"id": 8},
        {"state": "dead"},
        *({"id": 7, "state": s} for s in ("killed", "DEAD")),
    ]
    responses = [response("GET /sessions/007", body) for body in bodies]
    assert_rows_equal(
        run("session_poll_check", gateway_responses=responses),
        [
            (0, 7, 8, None, "no_state"),
            (1, 7, None, "dead", "wrong_id"),
            (2, 7, 7, "killed", "failed"),
            (3, 7, 7, "DEAD", "accepted"),
        ],
    )


def test_statement_submission_check(run):
    post = "POST /sessions/4/statements"
    responses = [
        response(post, {"id": 0, "state": "error"}, http_status=500, attempt_id=2),
        response(post, {"id": 0}),
        response(post, {"id": "1", "msg": 'too "busy"'}, http_status=201),
        response(post, '{"id": 1'),
        response(post, None),
        response(f"{post}/1", {"id": 1}),
    ]
    assert_rows_equal(
        run("statement_submission_check", gateway_responses=responses),
        [
            (0, 4, 2, 500, 0, "error", None, "accepted"),
            (1, 4, None, None, 0, None, None, "accepted"),
            (2, 4, None, 201, None, None, 'too "busy"', "refused"),
            (3, 4, None, None, None, None, None, "refused"),
            (4, 4, None, None, None, None, None, "refused"),
        ],
    )


def test_statement_reconciliation(run):
    def make_poll_response(statement_no, state, seconds=0, **overrides):
        body = {"id": statement_no, "state": state} | overrides
        return response(f"GET /sessions/1/statements/{statement_no}", body, seconds)

    ok_output = {"status": "ok"}
    records = [
        statement("waiting", statement_no=2),
        *(
            statement("available", ok_output, statement_no=number)
            for number in (1, 2, 3, None)
        ),
        statement(None, statement_no=4),
    ]
    responses = [
        response("POST /sessions/1/statements", {"id": 0, "state": "waiting"}),
        make_poll_response(1, "available", id=2),
        make_poll_response(2, "available", 9, output=ok_output),
        make_poll_response(2, "running", 1),
        make_poll_response(3, "running"),
        make_poll_response(4, "cancelled"),
    ]
    assert_rows_equal(
        run(
            "statement_reconciliation",
            statement_records=records,
            gateway_responses=responses,
        ),
        [
            (1, 0, None, None, "waiting", None, "not_archived"),
            (1, 1, "available", "ok", None, None, "never_answered"),
            (1, 2, "available", "ok", "available", "ok", "agreed"),
            (1, 3, "available", "ok", "running", None, "result_lost"),
            (1, 4, None, None, "cancelled", None, "differs"),
        ],
    )


def test_json_parsing_accepts_duplicate_keys_and_rejects_forged_end_marker(run):
    submission_body = (
        '{"id":0,"state":"available","output":{"status":"ok","data":{"a":"1","a":"2"}}}'
    )
    responses = [
        response("POST /sessions/1/statements", submission_body),
        response("GET /sessions/1", '{"id":1,"log":[{"a":1,"a":2}]}'),
        response(
            "GET /sessions/1",
            '{"id":1,"state":"idle"},{"_end_of_payload":true}] junk }',
        ),
    ]
    assert_rows_equal(
        run("statement_wait_result", gateway_responses=responses), [(1, 0, "ok", 1, 0)]
    )
    assert_rows_equal(
        run("stream_statement_completion", gateway_responses=responses),
        [(1, 0, at(), at(), "available", "ok")],
    )
    assert_rows_equal(
        run("decode_responses", gateway_responses=responses).drop(
            "kind", "app_id", "message"
        ),
        [
            (0, "ok", 0, "available", "ok", None),
            (1, "ok", 1, None, None, 1),
            (2, "malformed", None, None, None, None),
        ],
    )


def test_app_log_entries(run):
    texts = [
        "Caused by: early",
        "2024-01-01 00:00:05 ERROR Task:  failed ",
        "Caused by: outer",
        None,
        "2024-02-30 00:00:00 INFO no such day",
        "Caused by: inner",
        "2024-01-01 00:00:06 INFO ",
    ]
    lines = [make_log_line("a", 1, 10 * n, text) for n, text in enumerate(texts)]
    assert_rows_equal(
        run(
            "app_log_entries",
            app_logs=[*lines, make_log_line("a", 2, 70, " Caused by: x")],
        ),
        [
            ("a", 1, 0, 1, None, None, None, "early"),
            ("a", 1, 10, 5, at(5), "ERROR", "Task:  failed ", "inner"),
            ("a", 1, 60, 1, at(6), "INFO", "", None),
            ("a", 2, 70, 1, None, None, None, None),
        ],
    )


def test_failed_session_app_logs(run):
    state_app_pairs = [
        ("dead", "a"),
        ("error", "a"),
        ("idle", "b"),
        ("killed", None),
        ("dead", "c"),
    ]
    sessions = [{"state": state, "app_id": app_id} for state, app_id in state_app_pairs]
    lines = [
        make_log_line("a", 2, 1, None),
        make_log_line("a", 1, 9, "x"),
        make_log_line("b", 1, 1, "y"),
    ]
    assert_rows_equal(
        run("failed_session_app_logs", session_records=sessions, app_logs=lines),
        [
            (n, *line)
            for n in (0, 1)
            for line in [(1, "a", 1, 9, "x"), (2, "a", 2, 1, None)]
        ],
    )


def test_failed_session_report(run):
    app_info = {"b": "1", "a": None, "B": ""}
    sessions = [
        {
            "state": "dead",
            "kind": "spark",
            "app_id": "x",
            "app_info": app_info,
            "log_lines": [None],
        },
        {
            "state": "shutting_down",
            "proxy_user": "p",
            "owner_name": "o",
            "app_info": {"a": None},
        },
        {"state": "DEAD"},
        {},
    ]
    assert_rows_equal(
        run("failed_session_report", session_records=sessions),
        [
            (
                0,
                "dead",
                "spark",
                None,
                None,
                "x",
                1,
                True,
                "B=;b=1",
                "yarn logs -applicationId x",
            ),
            (1, "shutting_down", None, "p", "o", None, 0, False, None, None),
        ],
    )


def test_abandoned_sessions(run):
    idle = {"state": "idle", "owner_name": "kim", "created_at": at()}
    seen_timestamps = [at(100.9), at(-5), None, at(100)]
    result = run(
        "abandoned_sessions",
        session_records=[
            *(idle | {"seen_at": ts} for ts in seen_timestamps),
            {"state": "busy"},
        ],
        statement_records=[
            statement(
                "available", session_id=0, submitted_at=at(10), completed_at=at(40)
            ),
            statement("running", session_id=0, submitted_at=at(30)),
        ],
        gateway_responses=[
            response("DELETE /sessions/3", None, http_status=200),
            response("DELETE /sessions/0", None, http_status=500),
            response("DELETE /sessions/01", None, http_status=200),
        ],
    )
    expected = [
        (0, "kim", 2, at(40), 60),
        (1, "kim", 0, at(), 0),
        (2, "kim", 0, at(), None),
    ]
    assert_rows_equal(result, expected)


def test_impersonation_audit(run):
    columns = ("owner_name", "proxy_user", "state", "log_lines", "created_at")
    sessions = [
        ("kim", "kim", "idle", ["PERMISSION DENIED"], at(1)),
        ("kim", "Kim", "dead", None, at(2)),
        ("kim", "", "error", ["cannot impersonate", "impersonate"], at(3)),
        ("kim", None, "DEAD", [None], at(4)),
        (None, "kim", None, [], at(5)),
    ]
    assert_rows_equal(
        run(
            "impersonation_audit",
            session_records=[dict(zip(columns, s)) for s in sessions],
        ),
        [
            ("kim", "self", 1, 0, 1, at(1)),
            ("kim", "other", 1, 1, 0, at(2)),
            ("kim", "service", 2, 1, 1, at(4)),
            (None, "other", 1, 0, 0, at(5)),
        ],
    )


def test_empty_response_rates(run):
    response_fields = [
        (0, 200, None),
        (0, 200, "\n\n"),
        (0, 200, " "),
        (0, 503, ""),
        (9, None, None),
    ]
    responses = [
        response("GET /", b, attempt_id=a, http_status=s) for a, s, b in response_fields
    ]
    attempts = [{"http_client": "shell"}]
    day = date(2024, 1, 1)
    assert_rows_equal(
        run(
            "empty_response_rates",
            gateway_responses=responses,
            connect_attempts=attempts,
        ),
        [(day, "shell", 4, 3, 2, 2 / 3), (day, None, 1, 0, 0, None)],
    )


def test_failure_rates_by_setting(run):
    settings = [
        ("HDFS://a", None),
        ("hdfs://b", "default"),
        ("https://c", "Default"),
        ("", ""),
    ]
    attempt_states = [(0, "dead"), (0, "idle"), (1, None), (3, "killed"), (99, "dead")]
    result = run(
        "failure_rates_by_setting",
        connect_attempts=[
            {"jar_path": path, "queue_name": queue} for path, queue in settings
        ],
        session_records=[
            {"attempt_id": attempt, "state": state} for attempt, state in attempt_states
        ],
        cluster_queues=[{"queue_name": "default"}],
    )
    assert_rows_equal(
        result,
        [
            ("hdfs", True, 2, 3, 1, 1 / 3),
            ("web", False, 1, 0, 0, None),
            ("none", False, 1, 1, 1, 1.0),
        ],
    )


def test_queue_limit_check(run):
    cases = [
        ({}, "default", 4, 12288, "fits"),
        ({"driver_memory": "4097m"}, "default", 4, 12289, "too_much_memory"),
        ({"num_executors": 3}, "default", 6, 16384, "too_many_cores"),
        ({"num_executors": 100, "queue_name": "open"}, "open", 200, 413696, "fits"),
        ({"queue_name": ""}, "", 4, 12288, "unknown_queue"),
        ({"executor_memory": "4 G", "queue_name": ""}, "", None, None, "bad_size"),
        ({"executor_cores": 0}, "default", None, None, "bad_size"),
    ]
    limited_queue = {"queue_name": "default", "max_cores": 4, "max_memory_gb": 12}
    result = run(
        "queue_limit_check",
        connect_attempts=[case[0] for case in cases],
        cluster_queues=[limited_queue, {"queue_name": "open"}],
    )
    assert_rows_equal(result, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_statement_runtime_by_size(run):
    completions = [
        (0, at(1800)),
        (0, at(1800.5)),
        (0, at(-1)),
        (1, None),
        (2, at()),
        (3, at(2)),
    ]
    result = run(
        "statement_runtime_by_size",
        statement_records=[
            statement(None, session_id=s, completed_at=ts) for s, ts in completions
        ],
        session_records=[{"attempt_id": attempt} for attempt in (0, 1, 2, 99)],
        connect_attempts=[
            {},
            {"num_executors": 8, "executor_cores": 4},
            {"num_executors": 8},
        ],
    )
    assert_rows_equal(
        result,
        [
            ("standard", 3, 2, 1, 1800.25, 1800.5),
            ("large", 1, 0, 0, None, None),
            ("other", 1, 1, 0, 0.0, 0.0),
            ("unknown", 1, 1, 0, 2.0, 2.0),
        ],
    )


def test_account_rollup(run):
    result = run(
        "account_rollup",
        accounts=[{"user_name": "kim"}, {"user_name": "lee"}],
        daily_facts=[
            {"account_id": 0, "units": units} for units in (32767, 32767, None)
        ]
        + [{}],
        scores=[{"user_id": 0, "score": score} for score in (1, 2, None)]
        + [{"user_id": 9}],
        connect_attempts=[
            {"account_id": 0, "started_at": at(seconds)} for seconds in (7, 3)
        ],
    )
    assert_rows_equal(
        result,
        [
            (0, "kim", 3, 65534, 3, 1.5, 2, 2, at(7)),
            (1, "lee", 0, None, 0, None, None, 0, None),
        ],
    )


def test_team_month_report(run):
    columns = ("fact_id", "revision", "fact_date", "account_id", "measure")
    facts = [
        (1, 1, date(2024, 1, 9), 0, 100.0),
        (1, 2, date(2023, 12, 31), 0, 100.0),
        (2, 1, date(2024, 1, 1), 0, 1.0),
        (2, 1, date(2024, 1, 1), 0, 1.0),
        (3, 1, date(2024, 1, 31), 0, 4.0),
        (4, 1, date(2024, 2, 2), 9, None),
        (5, 1, date(2024, 2, 3), None, None),
    ]
    result = run(
        "team_month_report",
        daily_facts=[dict(zip(columns, fact)) for fact in facts],
        accounts=[{"team": "red"}],
    )
    assert_rows_equal(
        result,
        [
            ("red", date(2024, 1, 1), 2, 1, 5.0, 2.5, 1.0, 4.0),
            (None, date(2024, 2, 1), 2, 1, None, None, None, None),
        ],
    )


def test_helper_archive_check_covers_all_verdicts(run):
    cases = [
        ("", None, "missing"),
        ("https://example.org/h-3.0-2.12.jar", None, "needs_internet"),
        ("ftp://example.org/h-3.0-2.12.jar", None, "unknown_location"),
        ("hdsf:/x/h-3.0-2.12.jar", None, "unknown_location"),
        ("hdfs:///x/h.jar", None, "unversioned"),
        ("hdfs:///x/h-3.0-2.12.jar", "https://g/Spark2", "wrong_version"),
        ("hdfs:///x/h-3.0-2.11.jar", None, "wrong_scala"),
        ("hdfs:///x/h-3.0-2.12.jar", None, "usable"),
        ("FILE:///x/h-2.4-2.12.jar", "https://g/spark2", "usable"),
    ]
    attempts = [{"jar_path": path, "master_url": url} for path, url, _ in cases]
    rows = sorted(run("helper_archive_check", connect_attempts=attempts).collect())
    assert [row.verdict for row in rows] == [case[2] for case in cases]


def test_archive_install_trace_covers_all_outcomes(run):
    mkdirs = {"operation": "MKDIRS", "body": '{"boolean": true}'}
    create = {"operation": "CREATE", "redirect_url": "https://node/"}
    upload = {
        "operation": "UPLOAD",
        "archive_bytes": 5,
        "exit_code": 0,
        "http_status": 403,
    }
    status_check = {
        "operation": "GETFILESTATUS",
        "body": '{"FileStatus": {"length": 5}}',
    }
    failed_upload = upload | {"exit_code": 7, "http_status": None}
    installs = [
        ([mkdirs, create, failed_upload, upload, status_check], True, "verified", None),
        ([mkdirs, mkdirs | {"body": '{"boolean": "true"}'}], False, "unfinished", None),
        ([upload, create], False, "unfinished", None),
        (
            [create | {"redirect_url": "", "http_status": 404}],
            False,
            "no_redirect",
            "address",
        ),
        ([create, failed_upload, status_check], False, "upload_failed", "unreachable"),
        ([create, upload | {"exit_code": 22}], False, "upload_failed", "credentials"),
        ([status_check, create, upload], False, "unchecked", None),
        (
            [create, upload | {"archive_bytes": 6}, status_check],
            False,
            "unconfirmed",
            None,
        ),
    ]
    requests = [
        step | {"install_id": install_id, "account_id": step_index, "received_at": at()}
        for install_id, (steps, *_) in enumerate(installs)
        for step_index, step in enumerate(steps)
    ]
    assert_rows_equal(
        run(
            "archive_install_trace",
            file_requests=[*requests, status_check | {"received_at": at()}],
        ),
        [
            (n, 0, at(), len(steps), *expected)
            for n, (steps, *expected) in enumerate(installs)
        ],
    )
