"""Data exploration jobs: previews, extracts, sampling, profiling and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from gatehouse.operators.statistics import (
    profile_date_cutoff,
    find_group_outliers,
    profile,
)
from gatehouse.operators.verbs import sample, since, top_distinct
from gatehouse.registry import job
from gatehouse.sources.catalog import open_table
from gatehouse.sources.dataset import SCHEMAS, register_dataset_table, load
from gatehouse.warehouse.defaults import REPORTING_START


def extract_since(
    spark: SparkSession, table: str, date_column: str, cutoff: str
) -> DataFrame:
    """Return the rows of a catalog table dated on or after ``cutoff`` (an ISO date)."""
    return since(open_table(spark, table), date_column, cutoff)


@job
def daily_extract(
    spark: SparkSession, data_dir: str, cutoff: str = REPORTING_START
) -> DataFrame:
    """Extract all fact rows dated on or after the cutoff."""
    facts = extract_since(
        spark,
        register_dataset_table(spark, data_dir, "daily_facts"),
        "fact_date",
        cutoff,
    )
    return facts.select(StructType.fromDDL(SCHEMAS["daily_facts"]).names)


@job
def table_preview(
    spark: SparkSession, data_dir: str, table: str = "daily_facts", rows: int = 10
) -> DataFrame:
    """Preview a few rows of a catalog table, scanning only as many files as needed."""
    return open_table(spark, register_dataset_table(spark, data_dir, table)).limit(rows)


@job
def random_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Return a random sample of the fact rows."""
    return sample(load(spark, data_dir, "daily_facts"), fraction, seed)


@job
def top_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the top N fact revisions, ranked by measure in descending order."""
    facts = load(spark, data_dir, "daily_facts").filter(col("measure").isNotNull())
    projected = facts.select("fact_id", "revision", "fact_date", "group_key", "measure")
    return top_distinct(
        projected, rows, desc("measure"), "fact_id", "revision", rank="rank_no"
    )


@job
def table_profile(
    spark: SparkSession, data_dir: str, table: str = "daily_facts"
) -> DataFrame:
    """Profile each column of a table: null count, distinct count, range and mean."""
    return profile(load(spark, data_dir, table))


@job
def far_from_group_mean(
    spark: SparkSession, data_dir: str, distance: float = 500.0
) -> DataFrame:
    """Find outlier fact rows by the distance of their measure from the group mean."""
    facts = load(spark, data_dir, "daily_facts")
    projected = facts.select("fact_id", "revision", "group_key", "measure")
    return find_group_outliers(projected, "group_key", "measure", distance)


@job
def filter_date_types(
    spark: SparkSession, data_dir: str, cutoff: str = REPORTING_START
) -> DataFrame:
    """Report how the same cutoff filters a date, a timestamp and a string column."""
    fact_stats = profile_date_cutoff(
        load(spark, data_dir, "daily_facts"), ["fact_date", "loaded_at"], cutoff
    )
    return fact_stats.union(
        profile_date_cutoff(load(spark, data_dir, "scores"), ["scored_on"], cutoff)
    )
