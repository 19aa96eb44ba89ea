"""Row-level transformations that select, derive and compare columns without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, rand
from pyspark.sql.types import DateType

from gatehouse.functions import bucket, on_or_after, widen
from gatehouse.operators.verbs import derive
from gatehouse.registry import job
from gatehouse.sources.dataset import load
from gatehouse.warehouse.defaults import REPORTING_START


@job
def derive_powers(spark: SparkSession, data_dir: str, max_units: int = 20) -> DataFrame:
    """Compute the square, cube and parity of units for fact rows with at most ``max_units``."""
    return (
        load(spark, data_dir, "daily_facts")
        .transform(
            derive,
            squared=widen("units") * col("units"),
            cubed=col("squared") * col("units"),
            is_even=bucket("units", 2) == 0,
        )
        .filter(col("units") <= max_units)
        .select("fact_id", "revision", "units", "squared", "cubed", "is_even")
    )


@job
def derive_in_order(spark: SparkSession, data_dir: str, centre: int = 50) -> DataFrame:
    """Centre each score, then derive further columns from the centred value."""
    return derive(
        load(spark, data_dir, "scores"),
        score=widen("score") - centre,
        doubled=col("score") * 2,
        distance=F.abs("doubled"),
        account_id=col("user_id"),
    ).select("account_id", "score", "doubled", "distance")


@job
def scalar_function_columns(
    spark: SparkSession, data_dir: str, centre: int = 50, seed: int | None = None
) -> DataFrame:
    """Derive a string ID, absolute difference, random value and query timestamp per fact row."""
    return derive(
        load(spark, data_dir, "daily_facts"),
        id_str=col("fact_id").cast("string"),
        abs_diff=F.abs(widen("units") - centre),
        random_val=rand(seed),
        queried_at=current_timestamp(),
    ).select("fact_id", "revision", "id_str", "abs_diff", "random_val", "queried_at")


@job
def compare_values(
    spark: SparkSession, data_dir: str, cutoff: str = REPORTING_START
) -> DataFrame:
    """Flag fact rows using numeric, date and string comparisons. Null inputs produce null flags."""
    units, measure = col("units"), col("measure")
    return load(spark, data_dir, "daily_facts").select(
        "fact_id",
        "revision",
        (units == 20).alias("is_twenty"),
        (units <= 20).alias("at_most_twenty"),
        (measure > 500).alias("is_large"),
        (measure > units).alias("exceeds_units"),
        on_or_after("fact_date", DateType(), cutoff).alias("is_recent"),
        (col("group_key") == "general").alias("is_general"),
    )
