import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from gatehouse.gateway.responses import approx_latency_quantiles
from gatehouse.logs.templates import approx_frequent_log_messages
from gatehouse.operators.statistics import (
    find_group_outliers,
    find_frequent_values,
    profile,
)
from gatehouse.sources.local import create_local_dataframe
from gatehouse.warehouse.exploration import random_sample
from gatehouse.warehouse.reports import approx_distinct_accounts
from tests.support import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["sf0.1", "awkward"])
def any_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_profile_handles_signed_zeros_nulls_and_maps(spark):
    df = create_local_dataframe(
        spark,
        [
            (0.0, None, {"a": 1, "b": 2}),
            (-0.0, None, {"b": 2, "a": 1}),
            (3.0, None, None),
        ],
        "`x.y` double, blank int, links map<string, int>",
    )
    assert_rows_equal(
        profile(df),
        [
            ("x.y", 3, 0, 2, 0.0, 3.0, 1.0),
            ("blank", 3, 3, 0, None, None, None),
            ("links", 3, 1, 1, None, None, None),
        ],
    )


def test_group_outliers_ignore_non_finite_values(spark):
    measures = [0.0, 0.0, 9.0, math.nan, math.inf, None]
    df = create_local_dataframe(
        spark, [(None, value) for value in measures], "g string, v double"
    )
    assert_rows_equal(find_group_outliers(df, "g", "v", 3), [(None, 9.0, 3, 3.0, 6.0)])


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    df = spark.range(0, 200_000, numPartitions=10).selectExpr(
        "CASE WHEN id % 100 < 33 THEN 'hot' WHEN id % 100 = 50 THEN 'edge' "
        "WHEN id % 200 = 60 THEN 'rare' ELSE string(id) END AS v"
    )
    estimates = dict(find_frequent_values(df, "v", share=0.01, error=0.002).collect())
    assert estimates.keys() == {"hot", "edge"}
    assert 66_000 <= estimates["hot"] <= 66_400 and 2000 <= estimates["edge"] <= 2400


def test_frequent_log_messages(spark, any_dir):
    exact_sql = """
        SELECT regexp_replace(line_text, '[0-9]+', '#', 'g'), count(*)
        FROM app_logs WHERE line_text IS NOT NULL GROUP BY 1"""
    exact_counts = Counter(dict(connect_duckdb(any_dir).execute(exact_sql).fetchall()))
    total = exact_counts.total()
    estimates = dict(approx_frequent_log_messages(spark, any_dir).collect())
    assert {
        template for template, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for template, estimate in estimates.items():
        assert (
            exact_counts[template] >= 0.005 * total
            and abs(estimate - exact_counts[template]) <= 0.005 * total
        )


def test_distinct_account_estimates(spark, any_dir):
    exact_sql = "SELECT group_key, count(*), count(DISTINCT account_id) FROM daily_facts GROUP BY 1"
    exact_counts = connect_duckdb(any_dir).execute(exact_sql).fetchall()
    results_by_key = {
        key: counts
        for key, *counts in approx_distinct_accounts(spark, any_dir).collect()
    }
    assert len(results_by_key) == len(exact_counts)
    for key, expected_row_count, account_count in exact_counts:
        row_count, estimate = results_by_key[key]
        assert row_count == expected_row_count and (estimate == 0) == (
            account_count == 0
        )
        assert abs(estimate - account_count) <= max(2, 0.05 * account_count)


def test_latency_quantiles_are_within_rank_tolerance(spark, any_dir):
    exact_sql = """
        SELECT http_client, http_method, list(elapsed_ms ORDER BY elapsed_ms)
        FROM (SELECT DISTINCT * FROM gateway_responses WHERE elapsed_ms IS NOT NULL)
        LEFT JOIN connect_attempts USING (attempt_id)
        GROUP BY ALL"""
    latencies_by_group = {
        row[:2]: row[2] for row in connect_duckdb(any_dir).execute(exact_sql).fetchall()
    }
    results = approx_latency_quantiles(spark, any_dir).collect()
    assert len(results) == len(latencies_by_group)
    for row in results:
        latencies = latencies_by_group[row[:2]]
        assert (row.response_count, row.max_ms) == (len(latencies), latencies[-1])
        tolerance = 0.001 * len(latencies) + 1
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(latencies)
                <= max_rank + tolerance
            )


def test_random_sample_selects_about_ten_percent_of_each_large_group(spark, data_root):
    input_dir = data_root / "sf0.1"
    rows = connect_duckdb(input_dir).execute("FROM daily_facts").fetchall()
    sampled_rows = list(map(tuple, random_sample(spark, input_dir, seed=1).collect()))
    assert not Counter(sampled_rows) - Counter(rows)
    for key_func in (lambda row: 0, lambda row: row[2], lambda row: row[3]):
        sample_counts = Counter(map(key_func, sampled_rows))
        for group, size in Counter(map(key_func, rows)).items():
            assert size < 1000 or abs(
                sample_counts[group] - size / 10
            ) <= 3 + 1.5 * math.sqrt(size)
