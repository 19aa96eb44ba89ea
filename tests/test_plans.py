"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

import gatehouse as gh
from gatehouse.plans.inspection import PlanReport
from gatehouse.registry import get_jobs
from gatehouse.sources.dataset import load, load_for_parsing
from gatehouse.warehouse.reports import summarize_since

SHUFFLE_BUDGETS = {
    "daily_extract": 0,
    "table_preview": 0,
    "derive_powers": 0,
    "random_sample": 0,
    "view_then_sql": 0,
    "limit_rows": 0,
    "json_decode": 0,
    "helper_archive_check": 0,
    "sort_whole_table": 0,
    "log_error_lines": 1,
    "log_failed_lines": 1,
    "log_tail": 1,
    "session_poll_check": 1,
    "statement_outcome": 1,
    "approx_distinct_accounts": 1,
    "dated_group_summary": 2,
    "connect_outcome": 2,
    "account_rollup": 4,
    "statement_submission_check": 1,
    "archive_install_trace": 2,
}


@pytest.fixture
def plan_of(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda name: PlanReport.of(get_jobs()[name](spark, data_dir))


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_shuffle_budget(plan_of, name, budget):
    assert plan_of(name).shuffles == budget


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("dated_group_summary", "GreaterThanOrEqual(fact_date,2024-01-01)", "extra"),
        ("derive_powers", "LessThanOrEqual(units,20)", "measure"),
        (
            "sql_join_report",
            "GreaterThanOrEqual(o_orderdate,1998-01-01T00:00)",
            "o_orderkey",
        ),
        ("session_creation_check", "EqualTo(url_path,/sessions)", "elapsed_ms"),
        ("abandoned_sessions", "EqualTo(http_method,DELETE)", "body"),
        (
            "log_failed_lines",
            "In(state, [dead,error,killed,shutting_down])",
            "app_info",
        ),
        ("statement_error_ranking", "EqualTo(stmt_output.status,error)", "traceback"),
        ("approx_latency_quantiles", "IsNotNull(elapsed_ms)", "body"),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert any(pushed in filters for filters in plan.pushed_filters)
    assert not any(unread in schema for schema in plan.read_schemas)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("accounts_left_join_scores", 2, 2),
        ("join_name_clash", 2, 2),
        ("statement_wait_result", 2, 4),
        ("facts_upsert", 1, 0),
        ("daily_summary_refresh", 1, 0),
    ],
)
def test_scan_and_shuffle_budget_without_broadcasts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (len(plan.read_schemas), plan.shuffles) == (scans, shuffles)


def test_filter_after_sort_is_pushed_down(spark, data_dir):
    sorted_df = gh.arrange(load(spark, data_dir, "daily_facts"), "units")
    assert (
        "EqualTo(fact_id,5)"
        in PlanReport.of(sorted_df.filter("fact_id = 5")).pushed_filters[0]
    )


def test_date_cutoff_on_string_column_is_pushed_down(plan_of):
    assert (
        "GreaterThanOrEqual(scored_on,2024-01-01)"
        in plan_of("filter_date").pushed_filters[0]
    )


@pytest.mark.parametrize(
    "name", ["accounts_left_join_scores", "far_from_group_mean", "queue_limit_check"]
)
def test_job_does_not_force_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name).tree


def test_dataframe_helpers_produce_same_plan_as_sql(spark, data_dir):
    facts_df = gh.register_view(load(spark, data_dir, "daily_facts"), "planned_facts")
    sql = """
        SELECT group_key, count(*) AS total, avg(measure) AS mean_value FROM planned_facts
        WHERE fact_date >= '2024-01-01' GROUP BY group_key ORDER BY total DESC, group_key"""
    summary_df = summarize_since(
        facts_df, "fact_date", "2024-01-01", "group_key", "measure"
    )
    dataframe_plan, sql_plan = (
        re.sub(r"#\d+|plan_id=\d+", "", PlanReport.of(df).text)
        for df in (summary_df, gh.query(spark, sql))
    )
    assert dataframe_plan == sql_plan


def test_load_for_parsing_repartitions_only_tables_with_few_splits(
    spark, data_dir, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    scores_df = load(spark, data_dir, "scores")
    gh.write_parquet(scores_df.repartition(cores), tmp_path / "scores.parquet")
    assert PlanReport.of(load_for_parsing(spark, tmp_path, "scores")).shuffles == 0
    assert PlanReport.of(load_for_parsing(spark, data_dir, "scores")).shuffles == int(
        cores > 2
    )
