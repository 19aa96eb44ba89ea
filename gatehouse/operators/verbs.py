"""Common transformations. Each takes and returns a DataFrame, so they chain with ``transform``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    expr,
    inline,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StringType

from gatehouse.functions import as_names, field_of, named, on_or_after
from gatehouse.plans.workspace import materialize

# Candidate rows that top_distinct fetches per result row before falling back to the full table.
_TOP_N_SLACK = 8


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def derive(rows: DataFrame, /, **assignments: Column | str) -> DataFrame:
    """Add or replace columns from left to right; each assignment can reference earlier ones.

    Each value is a Column or a SQL expression string, so any Spark function can be used by name.
    """
    for name, value in assignments.items():
        rows = rows.withColumn(name, _to_column(value))
    return rows


def derive_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. Generator
    output is not inlined, and filters on the other columns are still pushed down to the scan.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def rename(rows: DataFrame, /, **new_names: str) -> DataFrame:
    """Rename columns simultaneously, given as ``new="old"``. An unknown column raises an error."""
    old_to_new = {field_of(rows, old).name: new for new, old in new_names.items()}
    return rows.toDF(*(old_to_new.get(name, name) for name in rows.columns))


def since(rows: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Filter to rows on or after an ISO date. The column can be a date, timestamp or string."""
    data_type = field_of(rows, column).dataType
    recent_df = rows.filter(on_or_after(named(column), data_type, cutoff))
    # ISO dates sort lexicographically, and only this direct comparison enables file skipping.
    return (
        recent_df.filter(named(column) >= cutoff)
        if isinstance(data_type, StringType)
        else recent_df
    )


def before(rows: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Filter to rows before an ISO date. As with :func:`since`, rows with no date are dropped."""
    return rows.filter(
        ~on_or_after(named(column), field_of(rows, column).dataType, cutoff)
    )


def summarize(
    rows: DataFrame, by: str | Iterable[str] = (), /, **aggregates: Column | str
) -> DataFrame:
    """Return one row per group with the named aggregates. Null keys form their own group."""
    agg_exprs = [_to_column(value).alias(name) for name, value in aggregates.items()]
    return rows.groupBy(*map(named, as_names(by))).agg(*agg_exprs)


def arrange(
    rows: DataFrame,
    *order: Column | str,
    partitions: int | None = None,
    split_ties: bool = False,
) -> DataFrame:
    """Sort globally, with nulls first when ascending and last when descending.

    Range partitioning sends equal keys to one task. ``split_ties`` breaks ties by input partition
    ID, which splits even a heavily skewed key and is deterministic across task retries. Spark
    cannot push later filters below that step, so filter first when using it.
    """
    if split_ties:
        tagged_df = rows.withColumn("_origin", spark_partition_id())
        return arrange(tagged_df, *order, "_origin", partitions=partitions).drop(
            "_origin"
        )
    if partitions is None:
        return rows.orderBy(*order)
    return rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def top(
    rows: DataFrame, n: int, *order: Column | str, rank: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with row numbers in column ``rank`` if given.

    Each task keeps only its local top ``n`` rows, which avoids a full sort and shuffle.
    """
    top_df = rows.orderBy(*order).limit(n)
    if rank is None:
        return top_df
    return top_df.select(row_number().over(Window.orderBy(*order)).alias(rank), "*")


def top_distinct(
    rows: DataFrame, n: int, *order: Column | str, rank: str | None = None
) -> DataFrame:
    """Like :func:`top`, but return the first ``n`` distinct rows.

    The first few multiples of ``n`` rows almost always contain the result. The full table is
    deduplicated only if those candidates include fewer than ``n`` distinct rows.
    """
    candidates_df = materialize(top(rows, n * _TOP_N_SLACK, *order).distinct())
    return top(
        candidates_df if candidates_df.count() >= n else rows.distinct(),
        n,
        *order,
        rank=rank,
    )


def sample(rows: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Sample each row independently with probability ``fraction``, without a shuffle."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, got {fraction}")
    return rows.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def first_per_key(
    rows: DataFrame, by: str | Iterable[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key by ``order``, with partial aggregation before the shuffle."""
    return _one_per_key(rows, as_names(by), order, min_by)


def last_per_key(
    rows: DataFrame, by: str | Iterable[str], *order: Column | str
) -> DataFrame:
    """Return the last row per key by ``order``, with partial aggregation before the shuffle."""
    return _one_per_key(rows, as_names(by), order, max_by)


def _one_per_key(
    rows: DataFrame, keys: list[str], order: tuple[Column | str, ...], agg_fn: Callable
) -> DataFrame:
    non_key_struct = struct(*(named(name) for name in rows.columns if name not in keys))
    deduplicated_df = summarize(rows, keys, _row=agg_fn(non_key_struct, struct(*order)))
    return deduplicated_df.select(*map(named, keys), "_row.*").select(
        *map(named, rows.columns)
    )
