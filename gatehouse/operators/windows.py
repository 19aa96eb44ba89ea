"""Exact window functions over groups that are too large for one task.

A standard window sorts each group in a single task. :class:`SplitWindow` splits large groups into
blocks of consecutive rows and evaluates the window within each block. A second, small window over
the per-block summaries then computes the values carried over from other blocks::

    window = SplitWindow.fit(lines_df, by="app_id", order=["container_no", "line_no"])
    numbered_df = window.apply(lines_df, reading_no=row_number())

Block boundaries are sampled, but they only affect load balancing, never the result. They are
embedded in the plan as literals, so block assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from gatehouse.functions import as_column, as_names
from gatehouse.functions.times import PRECISE_TIMESTAMP_OPTIONS

MIN_BLOCK_ROWS_SETTING = "spark.gatehouse.window.minBlockRows"
MIN_BLOCK_ROWS = 50_000
MAX_BLOCKS = 32_768

_BLOCKS_PER_PARTITION = 8
_SAMPLES_PER_BLOCK = 24
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so that it can span block boundaries."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_aggregate(
    value: Column, agg_fn: Callable, combine: Callable
) -> WindowFunction:
    def aggregate_up_to(offset: int, column: Column, window: WindowSpec) -> Column:
        return agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, offset)
        )

    return WindowFunction(
        within_block=lambda window: aggregate_up_to(0, value, window),
        block_summary=lambda sort_key: agg_fn(value),
        across_blocks=lambda summary, window: aggregate_up_to(-1, summary, window),
        combine=combine,
    )


def _offset_function(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
    wrapped_value = struct(value.alias("value"))
    return WindowFunction(
        within_block=lambda window: offset_fn(wrapped_value).over(window),
        block_summary=lambda sort_key: boundary_agg(wrapped_value, sort_key),
        across_blocks=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carryover: coalesce(local, carryover)["value"],
    )


def running_sum(value: Column | str) -> WindowFunction:
    """Return the cumulative sum up to and including the current row, treating nulls as zero."""
    zero = lit(0)
    return _running_aggregate(
        coalesce(value, zero),
        F.sum,
        lambda local, carryover: local + coalesce(carryover, zero),
    )


def running_count(condition: Column) -> WindowFunction:
    """Count the rows that meet the condition, up to and including the current row."""
    return running_sum(condition.cast("int"))


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(lit(1))


def running_min(value: Column | str) -> WindowFunction:
    """Return the minimum non-null value up to and including the current row."""
    return _running_aggregate(as_column(value), F.min, least)


def running_max(value: Column | str) -> WindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return _running_aggregate(as_column(value), F.max, greatest)


def lag(value: Column | str) -> WindowFunction:
    """Return the previous row's value, or null for the first row in a group."""
    return _offset_function(as_column(value), F.lag, max_by)


def lead(value: Column | str) -> WindowFunction:
    """Return the next row's value, or null for the last row in a group."""
    return _offset_function(as_column(value), F.lead, min_by)


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned on ``by``, in ascending ``order``, with large groups split into blocks.

    ``order`` must be unique within a group. ``is_cut`` flags rows in large groups and ``block``
    gives their block index; both are None when no group needs splitting.
    """

    by: list[str]
    order: list[str]
    is_cut: Column | None = None
    block: Column | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, by: str | Iterable[str], order: str | Iterable[str]
    ) -> SplitWindow:
        """Compute block boundaries with one count and one sampling pass over the key columns.

        ``df`` only needs to approximate the data that the window is applied to. Pass the cheapest
        DataFrame that has the columns, such as the scan before deduplication.
        """
        by, order = as_names(by), as_names(order)
        conf = df.sparkSession.conf
        row_count = df.count()
        num_blocks = min(
            row_count // int(conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))),
            int(conf.get("spark.sql.shuffle.partitions")) * _BLOCKS_PER_PARTITION,
            MAX_BLOCKS,
        )
        if num_blocks < 2:
            return cls(by, order)

        group_hash = xxhash64(struct(*by))
        sort_key = struct(group_hash.alias("_group"), *order)
        samples_per_block = min(_SAMPLES_PER_BLOCK, row_count // num_blocks)
        bounds_df = (
            df.select(sort_key.alias("place"))
            .sample(fraction=num_blocks * samples_per_block / row_count, seed=0)
            .withColumn(
                "draw",
                F.row_number().over(
                    Window.partitionBy("place._group").orderBy("place")
                ),
            )
            .filter(col("draw") % samples_per_block == 0)
        )
        bounds_json, split_groups, num_bounds = bounds_df.select(
            to_json(sort_array(collect_list("place")), PRECISE_TIMESTAMP_OPTIONS),
            collect_set("place._group"),
            count("*"),
        ).first()
        if num_bounds == 0:
            return cls(by, order)
        bounds = from_json(
            lit(bounds_json),
            ArrayType(bounds_df.schema["place"].dataType),
            PRECISE_TIMESTAMP_OPTIONS,
        )
        return cls(
            by,
            order,
            group_hash.isin(split_groups),
            bisect(bounds, num_bounds, sort_key),
        )

    def apply(self, df: DataFrame, /, **functions: WindowFunction) -> DataFrame:
        """Add one column per window function. Rows in split groups are read twice."""
        if self.block is None:
            window = Window.partitionBy(*self.by).orderBy(*self.order)
            return df.withColumns(
                {
                    n: f.combine(f.within_block(window), lit(None))
                    for n, f in functions.items()
                }
            )

        keys = [*self.by, _BLOCK_COLUMN]
        split_df = df.withColumn(_BLOCK_COLUMN, when(self.is_cut, self.block))
        block_window = Window.partitionBy(*keys).orderBy(*self.order)
        local_values = struct(
            *(f.within_block(block_window).alias(n) for n, f in functions.items())
        )
        carryover_df = self._inherited(split_df.filter(self.is_cut), keys, functions)
        join_condition = [col(key).eqNullSafe(col("_of_block")[key]) for key in keys]
        # Each boundary adds at most two blocks, capping the broadcast at about 2 * MAX_BLOCKS rows.
        joined_df = split_df.withColumn("_own", local_values).join(
            broadcast(carryover_df), join_condition, "left"
        )
        return joined_df.withColumns(
            {
                n: f.combine(col("_own")[n], col("_inherited")[n])
                for n, f in functions.items()
            }
        ).drop(_BLOCK_COLUMN, "_own", "_of_block", "_inherited")

    def _inherited(
        self, split_df: DataFrame, keys: list[str], functions: dict[str, WindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries_df = split_df.groupBy(*keys).agg(
            *(f.block_summary(sort_key).alias(n) for n, f in functions.items())
        )
        window = Window.partitionBy(*self.by).orderBy(_BLOCK_COLUMN)
        carryover_cols = (
            f.across_blocks(col(n), window).alias(n) for n, f in functions.items()
        )
        return summaries_df.select(
            struct(*keys).alias("_of_block"),
            struct(*carryover_cols).alias("_inherited"),
        )


def bisect(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    strides = array(*(lit(1 << bit) for bit in reversed(range(length.bit_length()))))

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(sorted_array, index + stride - 1) <= target
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides, lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once instead of at every stride.
    return transform(array(value), binary_search)[0]
