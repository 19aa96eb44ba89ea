"""Left joins between the warehouse tables, and a join key audit to run beforehand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatehouse.operators.joins import audit_join, left_join
from gatehouse.registry import job
from gatehouse.sources.dataset import load

# name: (left table, left key, right table, right key)
AUDITED_JOINS = {
    "facts_accounts": ("daily_facts", "account_id", "accounts", "account_id"),
    "facts_scores": ("daily_facts", "account_id", "scores", "user_id"),
    "statements_sessions": (
        "statement_records",
        "session_id",
        "session_records",
        "session_id",
    ),
}


@job
def accounts_left_join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accounts to scores, keeping one row for each account without a score."""
    accounts = load(spark, data_dir, "accounts").select("account_id", "user_name")
    scores = load(spark, data_dir, "scores").select("user_id", "score")
    return left_join(accounts, scores, {"account_id": "user_id"})


@job
def join_name_clash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the facts to pair each original (``_x``) with its corrections (``_y``)."""
    facts = load(spark, data_dir, "daily_facts")
    projected = facts.select("fact_id", "revision", "group_key", "measure")
    revision = col("revision")
    return left_join(
        projected.filter(revision == 1), projected.filter(revision > 1), "fact_id"
    )


@job
def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched and expected output row counts for the common left joins."""
    audits = (
        audit_join(
            load(spark, data_dir, left),
            load(spark, data_dir, right),
            left_key,
            right_key,
        ).select(lit(name).alias("join_name"), "*")
        for name, (left, left_key, right, right_key) in AUDITED_JOINS.items()
    )
    return reduce(DataFrame.union, audits)
