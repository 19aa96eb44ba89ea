"""Test log reading, template mining and failure clustering. All log lines are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest

from gatehouse.logs import session_logs
from gatehouse.logs.diagnosis import failure_diagnosis
from gatehouse.logs.stories import cluster_failure_logs, summarize_failures
from gatehouse.logs.templates import count_templates, mine_log_templates
from tests.support import assert_rows_equal, connect_duckdb, table

NAMES = ("ada", "bo", "cy", "di", "ed")


def make_sessions_with_logs(spark, *logs):
    records = [{"session_id": n, "log_lines": lines} for n, lines in enumerate(logs)]
    return table(spark, "session_records", records * 2)


def test_line_numbers_are_padded_without_truncation(spark):
    numbered_df = session_logs.format_numbered_lines(
        make_sessions_with_logs(spark, [None, *["x"] * 12_344], [], None)
    )
    lines = dict(numbered_df.select("line_no", "numbered").collect())
    assert (len(lines), lines[1], lines[12_345]) == (12_345, "[0001] NA", "[12345] x")


@pytest.mark.parametrize(
    ("lines", "expected"),
    [(0, []), (2, [(2, None), (3, "c")]), (2**40, [(1, "a"), (2, None), (3, "c")])],
)
def test_tail_logs_returns_last_n_lines(spark, lines, expected):
    tail_df = session_logs.tail_logs(
        make_sessions_with_logs(spark, ["a", None, "c"], [], None), lines
    )
    assert_rows_equal(tail_df.drop("session_id"), expected)


def test_filters_lines_by_custom_prefixes(spark):
    sessions_df = make_sessions_with_logs(
        spark, ["Error a", "ClassNotFoundException", "a.b", "axb"]
    )
    matched_df = session_logs.filter_lines_by_prefix(sessions_df, ["Class", "a."])
    assert_rows_equal(matched_df.select("line_no"), [(2,), (3,)])


def test_template_mining_recovers_known_templates(spark):
    pairs = enumerate(product(NAMES, NAMES))
    lines = [
        f"user {user} joined  team {team} after {n} ms" for n, (user, team) in pairs
    ]
    lines += [f"opened /data/{name} as 'my {name}'" for name in NAMES] * 2
    lines += [
        "the cache is warm",
        "the cache is cold",
        "Error: disk 3 melted",
        *NAMES,
        None,
        " ",
    ]
    app_lines = [
        {"app_id": "a", "container_no": 1, "line_no": 1, "line_text": lines[0]}
    ] * 2
    templates_df = count_templates(
        make_sessions_with_logs(spark, lines),
        table(spark, "app_logs", app_lines),
        rare_share=0.05,
    )
    assert_rows_equal(
        templates_df.drop("template_id", "line_count", "example", "line_share"),
        [
            ("user <*> joined team <*> after <*> ms", 25, 1, False, False),
            ("opened <*> as <*>", 10, 0, False, False),
            ("the cache is warm", 1, 0, True, False),
            ("the cache is cold", 1, 0, True, False),
            ("Error: disk <*> melted", 1, 0, True, True),
            *((name, 1, 0, True, False) for name in NAMES),
        ],
    )


def test_few_templates_cover_all_sample_lines(spark, data_dir):
    line_count_sql = r"""
        SELECT count(*)
        FROM (SELECT unnest(log_lines) AS line
              FROM (SELECT DISTINCT session_id, log_lines FROM session_records)
              UNION ALL SELECT line_text FROM (SELECT DISTINCT * FROM app_logs))
        WHERE regexp_matches(line, '\S')"""
    (total_lines,) = connect_duckdb(data_dir).execute(line_count_sql).fetchone()
    templates = mine_log_templates(spark, data_dir).collect()
    assert sum(row.line_count for row in templates) == total_lines
    assert sum(row.line_share for row in templates) == pytest.approx(1)
    assert len(templates) < total_lines / 100


def test_clustering_recovers_injected_failure_causes(spark):
    rng = random.Random(8)
    cause_templates = {
        "disk": "volume of {name} filled up at {n} GiB",
        "licence": "licence server {n} refused",
        "queue": "Unknown queue '{name}'",
        None: None,
    }
    noise_template = "2024-01-01 10:00:00 WARN Pulse: slow beat {n}"
    sessions, app_lines, true_causes = [], [], {}
    for n in range(400):
        is_failed = n < 120
        log = [noise_template.format(n=n)]
        if is_failed and (
            cause := true_causes.setdefault(n, rng.choice(list(cause_templates)))
        ):
            message = cause_templates[cause].format(name=rng.choice(NAMES), n=n)
            outer_trace = [
                "Exception in main: a.StopException: giving up",
                "\tat a.B(B.scala:1)",
            ]
            chained_trace = [*outer_trace, f"Caused by: a.BError: {message}"]
            trace = rng.choice([[f"Error: {message}"], chained_trace])
            if rng.random() < 0.3:
                log += outer_trace
                app_lines += [
                    {
                        "app_id": f"app{n}",
                        "container_no": 1,
                        "line_no": line_no,
                        "line_text": line,
                    }
                    for line_no, line in enumerate(trace)
                ]
            else:
                log += trace + log[: rng.random() < 0.2]
        state = "dead" if is_failed else "idle"
        sessions.append(
            {"session_id": n, "state": state, "app_id": f"app{n}", "log_lines": log}
        )

    summaries = summarize_failures(
        table(spark, "session_records", sessions * 2),
        table(spark, "app_logs", app_lines),
    ).collect()
    cause_counts = Counter(true_causes.values())
    assert len(summaries) == 120
    clusters = {
        (true_causes[r.session_id], r.story, r.story_size, r.known_cause, r.is_new)
        for r in summaries
    }
    assert clusters == {
        (
            "disk",
            "volume of <*> filled up at <*> gib",
            cause_counts["disk"],
            None,
            True,
        ),
        ("licence", "licence server <*> refused", cause_counts["licence"], None, True),
        ("queue", "unknown queue <*>", cause_counts["queue"], "wrong_queue", False),
        (None, "slow beat <*>", cause_counts[None], None, True),
    }
    assert all(
        (row.confidence > 0.5) == bool(true_causes[row.session_id]) for row in summaries
    )


def test_clusters_are_independent_of_healthy_session_count(spark):
    def collect_summaries(scale):
        failed = (
            [["Error: licence refused"]] * 10
            + [["Error: disk full"]] * 6
            + [["all quiet"]]
        )
        healthy = [
            ["Error: licence refused"],
            ["Error: disk full"],
            *[["all quiet"]] * 8,
        ] * scale
        outcomes = [
            *(("dead", log) for log in failed),
            *(("idle", log) for log in healthy),
        ]
        sessions = [
            dict(session_id=n, state=s, log_lines=log)
            for n, (s, log) in enumerate(outcomes)
        ]
        input_dfs = table(spark, "session_records", sessions), table(
            spark, "app_logs", []
        )
        return summarize_failures(*input_dfs).collect()

    baseline = collect_summaries(2)
    assert Counter(row.story for row in baseline) == {
        "licence refused": 10,
        "disk full": 6,
        None: 1,
    }
    assert_rows_equal(collect_summaries(40), baseline)


def test_sample_clusters_match_known_causes_and_detect_new_ones(spark, data_dir):
    causes = dict(
        failure_diagnosis(spark, data_dir).select("session_id", "cause").collect()
    )
    summaries = cluster_failure_logs(spark, data_dir).collect()
    assert sorted(row.session_id for row in summaries) == sorted(causes)
    known = [
        row for row in summaries if causes[row.session_id] not in ("unknown", "no_log")
    ]
    unknown = [row for row in summaries if causes[row.session_id] == "unknown"]
    assert sum(row.known_cause == causes[row.session_id] for row in known) >= 0.9 * len(
        known
    )
    assert sum(row.story is not None for row in unknown) >= 0.8 * len(unknown)
    assert len({row.story for row in summaries}) <= 20 and any(
        row.is_new for row in unknown
    )
