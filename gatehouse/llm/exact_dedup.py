"""Exact deduplication that avoids shuffling large duplicate groups.

Two texts are duplicates if they match after each run of ASCII whitespace is collapsed to one space.
A Misra-Gries summary finds the frequent digests. These are recounted exactly and their canonical
ids are broadcast, so their duplicates are resolved map-side. Only the remaining digests are
shuffled, and none of them occurs more than ``rows / (counters + 1)`` times.

Null text is treated as empty, and texts are hashed without truncation. Exactly one row per group is
retained: the one with the smallest id, nulls last, with ties broken arbitrarily. Empty input
produces an empty result, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    unhex,
)

from gatehouse.llm.columns import wrap_rows, nulls_last_key, null_to_empty, unwrap_rows
from gatehouse.plans.workspace import materialize

DEFAULT_NUM_COUNTERS = 4096

# Matches every whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BLOCK_ROWS_PER_COUNTER = 16


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized text."""
    return unhex(
        sha2(
            regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row. No text is shuffled."""
    digests = _compute_digests(docs, id_column, text_column)
    frequent_groups = broadcast(_aggregate_frequent_digests(digests, counters))
    digest_window = Window.partitionBy("digest")
    frequent_rows = digests.join(frequent_groups, "digest")
    infrequent_rows = digests.join(frequent_groups, "digest", "left_anti").withColumns(
        {
            "winner": F.min("place").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return frequent_rows.unionByName(infrequent_rows).select(
        col("place.value").alias("doc_id"),
        col("winner.value").alias("keep_id"),
        "group_size",
        (col("place") == col("winner")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged."""
    frequent_groups = _aggregate_frequent_digests(
        _compute_digests(docs, id_column, text_column), counters
    )
    wrapped = wrap_rows(
        docs, digest=text_digest(text_column), place=nulls_last_key(id_column)
    )
    candidates = wrapped.join(broadcast(frequent_groups), "digest", "left").filter(
        col("winner").isNull() | col("winner.value").eqNullSafe(col("place.value"))
    )
    rank = row_number().over(Window.partitionBy("digest").orderBy("place"))
    return unwrap_rows(candidates.withColumn("rank", rank).filter("rank = 1"))


def misra_gries(
    df: DataFrame, key: str, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return up to ``counters`` keys, including all with a frequency above ``1 / (counters + 1)``.

    Uses the mergeable form of the summary (Agarwal et al., "Mergeable Summaries", 2012). Within
    each block of consecutive rows, all counts are decremented by the ``(counters + 1)``-th largest.
    The remaining positive counts are summed across blocks, and the top keys are returned.
    ``at_least`` is a lower bound on a key's true count.
    """
    if counters < 1:
        raise ValueError(f"counters must be positive, got {counters}")
    block_bits = (counters * _BLOCK_ROWS_PER_COUNTER - 1).bit_length()
    block = shiftright(monotonically_increasing_id(), block_bits).alias("block")
    counts = df.select(block, key).repartition("block").groupBy("block", key).count()
    block_window = (
        Window.partitionBy("block")
        .orderBy(desc("count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(nth_value("count", counters + 1).over(block_window), lit(0))
    summaries = counts.select(key, (col("count") - decrement).alias("left")).filter(
        "left > 0"
    )
    merged = summaries.groupBy(key).agg(F.sum("left").alias("at_least"))
    return merged.orderBy(desc("at_least"), key).limit(counters)


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Compute each row's ``digest`` and ``place``, an id sort key unique even for duplicate ids."""
    sort_key = nulls_last_key(id_column, monotonically_increasing_id().alias("row_no"))
    return materialize(
        docs.select(text_digest(text_column).alias("digest"), sort_key.alias("place"))
    )


def _aggregate_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Compute the exact ``winner`` and ``group_size`` for up to ``counters`` frequent digests."""
    candidates = broadcast(misra_gries(digests, "digest", counters))
    group_stats = (
        digests.join(candidates, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("place").alias("winner"), count("*").alias("group_size"))
    )
    return materialize(group_stats.filter("group_size > 1"))
