"""Descriptive statistics: column profiling, outlier detection and frequent values."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    map_entries,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, NumericType, StructField

from gatehouse.functions import field_of, is_finite, named, on_or_after
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.verbs import summarize

# The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 512
_DUPLICATE_SAMPLE_RATE = 0.01


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with null and exact distinct counts, and numeric min, max and mean.

    Each column is scanned and aggregated separately. On a columnar table this reads the same bytes
    as a single scan and is several times faster than one aggregation with many distinct counts,
    which expands every value into a full row. Materialize any other input first.
    """
    return reduce(DataFrame.union, (_profile_column(df, field) for field in df.schema))


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    column = named(field.name)
    if isinstance(field.dataType, MapType):
        column = sort_array(map_entries(column))
    value_counts_df = summarize(
        df.select(column.alias("value")), "value", times=count("*")
    )

    value, frequency = col("value"), col("times")
    number = (value if isinstance(field.dataType, NumericType) else lit(None)).cast(
        "double"
    )
    non_null_count = F.sum(when(value.isNotNull(), frequency))
    return value_counts_df.select(
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum(frequency)).alias("row_count"),
        zeroifnull(F.sum(when(value.isNull(), frequency))).alias("null_count"),
        count(value).alias("distinct_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        (F.sum(number * frequency) / non_null_count).alias("mean_value"),
    )


def profile_date_cutoff(df: DataFrame, columns: list[str], cutoff: str) -> DataFrame:
    """For each date-like column, count rows on or after the cutoff, before it, or with no date."""

    def count_by_cutoff(name: str) -> Column:
        is_recent = on_or_after(named(name), field_of(df, name).dataType, cutoff)
        return struct(
            lit(name).alias("column_name"),
            count_if(is_recent).alias("kept"),
            count_if(~is_recent).alias("earlier"),
            count_if(is_recent.isNull()).alias("undated"),
        )

    return df.agg(array(*map(count_by_cutoff, columns)).alias("all")).select(
        inline("all")
    )


def find_group_outliers(
    df: DataFrame, by: str, measure: str, threshold: float
) -> DataFrame:
    """Return rows whose finite measure deviates from the group mean by more than ``threshold``.

    Adds ``group_rows``, ``group_mean`` and ``abs_diff``. The means are aggregated and joined
    back, because a window would process an entire group in one task. Only groups whose minimum
    or maximum deviates by more than the threshold are joined.
    """
    value = named(measure)
    finite_df = df.filter(is_finite(value))
    max_diff = greatest(F.max(value) - avg(value), avg(value) - F.min(value))
    stats_df = summarize(
        finite_df, by, group_rows=count("*"), group_mean=avg(value), _reach=max_diff
    )
    outlier_groups_df = stats_df.filter(col("_reach") > threshold).drop("_reach")
    return (
        balanced_join(finite_df, outlier_groups_df, by, match_nulls=True)
        .withColumn("abs_diff", F.abs(value - col("group_mean")))
        .filter(col("abs_diff") > threshold)
    )


def has_few_duplicates(df: DataFrame, by: str | Iterable[str]) -> bool:
    """Return whether a row shares its key with fewer than two other rows on average.

    If so, no key has more than about ``sqrt(2 * n)`` of the ``n`` rows. This is estimated from a
    sample, so use it only to choose a plan; results must not depend on it. Null counts as a key.
    """
    key_count = col("_seen").cast("double")
    counts_df = summarize(
        df.sample(_DUPLICATE_SAMPLE_RATE, seed=0), by, _seen=count("*")
    )
    (avg_duplicates,) = counts_df.agg(
        F.sum(key_count * (key_count - 1)) / F.sum(key_count)
    ).first()
    return (avg_duplicates or 0) / _DUPLICATE_SAMPLE_RATE < 2


def find_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return non-null values that make up at least ``share`` of a column, with ``count_estimate``.

    Counts are never underestimated, and are overestimated by at most ``error`` of the non-null
    rows. No frequent value is missed, and none below ``share - 2 * error`` is reported. Each task
    builds one fixed-size sketch and the sketches are merged in two stages, so the long tail of
    rare values is never shuffled.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError(
            f"need 0 < 2 * error < share <= 1, got share={share}, error={error}"
        )
    values_df = df.select(named(column).alias("item")).filter(col("item").isNotNull())
    if values_df.isEmpty():
        return values_df.toDF(column).withColumn(
            "count_estimate", lit(0).cast("bigint")
        )
    counters = math.ceil(_SKETCH_ERROR_FACTOR / error)
    sketches_df = summarize(
        values_df.withColumn(
            "merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS
        ),
        "merge_group",
        sketch=f"approx_top_k_accumulate(item, {counters})",
        total="count(*)",
    )
    merged_df = summarize(
        sketches_df,
        items=f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {counters})",
        total="sum(total)",
    )
    return (
        merged_df.select("total", inline("items"))
        .filter(col("count") >= col("total") * (share - error))
        .select(col("item").alias(column), col("count").alias("count_estimate"))
    )
