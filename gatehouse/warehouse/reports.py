"""Aggregate reports over the fact table and related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    max_by,
    try_divide,
)

from gatehouse.functions import bucket, month_start, named, widen
from gatehouse.operators.joins import left_join
from gatehouse.operators.verbs import derive, since, summarize
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.catalog import open_table
from gatehouse.sources.dataset import register_dataset_table, load, table_path
from gatehouse.sources.files import read_parquet, write_csv, write_parquet
from gatehouse.sources.local import DEFAULT_MAX_ROWS, collect
from gatehouse.sources.statements import query
from gatehouse.warehouse.defaults import REPORTING_START

# Pre-aggregate orders per customer to avoid join skew: a customer with a large share of the orders
# joins as a single row. Customers are pre-aggregated before the nation join for the same reason.
CUSTOMER_ACTIVITY_SQL = """
    WITH per_customer AS (
        SELECT o_custkey, count(*) AS orders, count(o_totalprice) AS priced,
               sum(o_totalprice) AS price
        FROM orders
        WHERE o_orderdate >= :cutoff
        GROUP BY o_custkey
    ), per_segment AS (
        SELECT c_nationkey, c_mktsegment, count(*) AS customers,
               count_if(orders IS NULL) AS inactive, sum(orders) AS orders,
               sum(priced) AS priced, sum(price) AS price
        FROM customer LEFT JOIN per_customer ON o_custkey = c_custkey
        GROUP BY c_nationkey, c_mktsegment
    )
    SELECT n_name, c_mktsegment, sum(customers) AS customer_count,
           sum(inactive) AS inactive_count, coalesce(sum(orders), 0) AS order_count,
           sum(price) AS total_price, try_divide(sum(price), sum(priced)) AS mean_price
    FROM per_segment LEFT JOIN nation ON n_nationkey = c_nationkey
    GROUP BY n_name, c_mktsegment
"""


def summarize_since(
    df: DataFrame, date_column: str, cutoff: str, group_column: str, measure_column: str
) -> DataFrame:
    """Compute the row count and mean per group since an ISO date, largest groups first."""
    recent = since(df, date_column, cutoff)
    summary = summarize(
        recent, group_column, total=count("*"), mean_value=avg(named(measure_column))
    )
    return summary.orderBy(desc("total"), named(group_column))


@job
def dated_group_summary(
    spark: SparkSession, data_dir: str, cutoff: str = REPORTING_START
) -> DataFrame:
    """Compute the fact count and mean measure per group since the cutoff, largest groups first."""
    facts = open_table(spark, register_dataset_table(spark, data_dir, "daily_facts"))
    return summarize_since(facts, "fact_date", cutoff, "group_key", "measure")


def fetch_group_summary(
    spark: SparkSession, table: str, cutoff: str, max_rows: int = DEFAULT_MAX_ROWS
) -> list[Row]:
    """Collect the group summary of a catalog fact table to the driver, largest groups first."""
    facts = open_table(spark, table)
    return collect(
        summarize_since(facts, "fact_date", cutoff, "group_key", "measure"), max_rows
    )


@job
def bucket_statistics(
    spark: SparkSession, data_dir: str, buckets: int = 5
) -> DataFrame:
    """Bucket the facts by units and compute the count, sum, mean, min and max of doubled units."""
    facts = load(spark, data_dir, "daily_facts")
    return summarize(
        derive(facts, category=bucket("units", buckets), value=widen("units") * 2),
        "category",
        row_count=count("*"),
        sum_value=F.sum("value"),
        avg_value=avg("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
    ).orderBy("category")


@job
def sql_join_report(
    spark: SparkSession, data_dir: str, cutoff: str = "1998-01-01"
) -> DataFrame:
    """Report customers and their orders since a date by nation and segment, in one SQL query."""
    for table in ("customer", "orders", "nation"):
        read_parquet(spark, table_path(data_dir, table), name=table)
    return query(spark, CUSTOMER_ACTIVITY_SQL, cutoff=cutoff)


def summarize_by_team_month(
    facts: DataFrame, accounts: DataFrame, cutoff: str
) -> DataFrame:
    """Aggregate the latest revision of each fact by team and month.

    The cutoff is applied after deduplication because a correction may change a fact's date.
    Facts are then pre-aggregated per account and month, which keeps the accounts join small,
    avoids skew and turns the distinct count of accounts into a plain count.
    """
    latest_aggs = {
        name: max_by(name, "revision")
        for name in ("fact_date", "account_id", "measure")
    }
    latest_facts = since(
        summarize(facts, "fact_id", **latest_aggs), "fact_date", cutoff
    )
    per_account = summarize(
        derive(latest_facts, fact_month=month_start("fact_date")),
        ["account_id", "fact_month"],
        facts=count("*"),
        measured=count("measure"),
        total=F.sum("measure"),
        least=F.min("measure"),
        greatest=F.max("measure"),
    )
    teams = accounts.select("account_id", "team")
    return summarize(
        left_join(per_account, teams, "account_id", many_matches=False),
        ["team", "fact_month"],
        fact_count=F.sum("facts"),
        account_count=count("account_id"),
        measure_sum=F.sum("total"),
        measure_mean=try_divide(F.sum("total"), F.sum("measured")),
        measure_min=F.min("least"),
        measure_max=F.max("greatest"),
    )


@job
def team_month_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = REPORTING_START,
    output: str | None = None,
) -> DataFrame:
    """Aggregate current facts by team and month, and write the report as Parquet and CSV."""
    facts = open_table(spark, register_dataset_table(spark, data_dir, "daily_facts"))
    accounts = open_table(spark, register_dataset_table(spark, data_dir, "accounts"))
    output_dir = resolve_output_dir(spark, "team_month_report", output)
    report = write_parquet(
        summarize_by_team_month(facts, accounts, cutoff), f"{output_dir}/parquet"
    )
    write_csv(
        report.orderBy(desc("fact_count"), "team", "fact_month"), f"{output_dir}/csv"
    )
    return report


def roll_up_accounts(
    accounts: DataFrame, facts: DataFrame, scores: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return one row per account with its fact, score and connection attempt metrics.

    Each detail table is pre-aggregated to one row per account. This prevents join fan-out and
    lets the joins reuse the partitioning from the aggregations.
    """
    fact_totals = summarize(
        facts, "account_id", fact_rows=count("*"), units_sum=F.sum("units")
    )
    score_totals = summarize(
        scores.withColumnRenamed("user_id", "account_id"),
        "account_id",
        score_rows=count("*"),
        mean_score=avg("score"),
        best_score=F.max("score"),
    )
    attempt_totals = summarize(
        attempts,
        "account_id",
        attempt_count=count("*"),
        last_attempt_at=F.max("started_at"),
    )
    joined = accounts.select("account_id", "user_name")
    for totals in (fact_totals, score_totals, attempt_totals):
        joined = joined.join(totals, "account_id", "left")
    return joined.fillna(0, ["fact_rows", "score_rows", "attempt_count"])


@job
def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts, scores and connection attempts into one row per account."""
    tables = ("accounts", "daily_facts", "scores", "connect_attempts")
    return roll_up_accounts(*(load(spark, data_dir, table) for table in tables))


@job
def approx_distinct_accounts(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct accounts in each group of facts.

    Each group uses one HyperLogLog sketch with ``2 ** precision`` registers, giving a standard
    error of 0.8% by default. Sketches remain short exact lists at low cardinality, so the long
    tail of small groups adds little overhead.
    """
    return summarize(
        load(spark, data_dir, "daily_facts"),
        "group_key",
        row_count=count("*"),
        account_estimate=hll_sketch_estimate(hll_sketch_agg("account_id", precision)),
    )
