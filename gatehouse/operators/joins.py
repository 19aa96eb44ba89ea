"""Equi-joins that stay balanced when join keys are skewed.

No broadcast hints are used. Spark broadcasts a side that it measures to be small, and otherwise
shuffles both and splits the skewed partitions (``spark.sql.adaptive.skewJoin``, on by default).
:func:`balanced_join` produces a plan that allows this splitting.

Spark cannot split the right side of a left join, and it detects skew by input size, so a key
with 30,000 rows on each side would produce all 900 million pairs in one task. :func:`grid_join`
salts such keys explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from operator import eq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gatehouse.functions import as_names, field_of, named
from gatehouse.plans.inspection import is_broadcastable
from gatehouse.plans.workspace import materialize

JoinKeys = str | Iterable[str] | Mapping[str, str]

PAIRS_PER_TASK_SETTING = "spark.gatehouse.join.pairsPerTask"
PAIRS_PER_TASK = 1_000_000

# A hot key has at least sqrt(pairs per task) rows on one side. Aim to sample this many of them.
_HOT_KEY_SAMPLE_HITS = 10
_GRID_CELL_COLUMNS = ("_key", "_line", "_column")


def get_max_pairs_per_task(spark: SparkSession) -> int:
    """Return the number of joined rows one key may produce before it is split across tasks."""
    return int(spark.conf.get(PAIRS_PER_TASK_SETTING, str(PAIRS_PER_TASK)))


def _resolve_join_keys(
    left: DataFrame, right: DataFrame, by: JoinKeys
) -> dict[str, str]:
    """Map each left join key to its right join key, using the exact names from their schemas."""
    key_map = (
        dict(by) if isinstance(by, Mapping) else {name: name for name in as_names(by)}
    )
    if not key_map:
        raise ValueError("a join needs at least one key")
    return {field_of(left, a).name: field_of(right, b).name for a, b in key_map.items()}


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Count the left rows (``rows``) and matching right rows (``matches``) for each ``key``."""
    tagged_keys = left.select(
        named(left_key).alias("key"), lit(True).alias("is_left")
    ).union(
        right.filter(named(right_key).isNotNull()).select(named(right_key), lit(False))
    )
    return tagged_keys.groupBy("key").agg(
        count_if("is_left").alias("rows"), count_if(~col("is_left")).alias("matches")
    )


def _drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows in which any join key is null."""
    for key in keys:
        df = df.filter(named(key).isNotNull())
    return df


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    by: JoinKeys,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join so that a hot key on the left, or on either side of an inner join, is split over tasks.

    ``by`` names the join keys, or maps left names to right names. The right keys are not returned.

    Spark skips skew join optimisation when the join shares its shuffle with an adjacent
    aggregation, as happens when rows are joined to their own group's totals. A null-safe
    comparison is partitioned by derived keys, so the join always has its own shuffle.
    """
    key_map = _resolve_join_keys(left, right, by)
    if not match_nulls:
        right = _drop_null_keys(right, key_map.values())
        if how in ("inner", "left_semi"):
            left = _drop_null_keys(left, key_map)
    return _join_on(
        left,
        right,
        key_map,
        how,
        lambda left_col, right_col: left_col.eqNullSafe(right_col),
    )


def _join_on(
    left: DataFrame,
    right: DataFrame,
    key_map: Mapping[str, str],
    how: str,
    equals: Callable,
) -> DataFrame:
    aliases = {
        name: f"_right_key_{index}" for index, name in enumerate(key_map.values())
    }
    conditions = [
        equals(named(left_key), col(aliases[right_key]))
        for left_key, right_key in key_map.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def pack_join_keys(keys: Iterable[str]) -> Column:
    """Pack join keys into the ``_key`` struct that :func:`grid_join` expects in ``sizes``."""
    return struct(*(named(key).alias(f"_{n}") for n, key in enumerate(keys))).alias(
        "_key"
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    by: JoinKeys,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a single inner or left join that handles skewed keys on either or both sides.

    Every key with too many pairs is salted into a grid. Each left row is assigned one ``_line``
    and replicated to every ``_column``, and vice versa for right rows, so each pair is joined in
    exactly one cell.

    ``sizes`` holds ``(_key, left_rows, right_rows)``. If omitted, it is estimated from a sample
    of the key columns. The sizes affect only load balancing, not the result, provided that every
    key reported to have right rows has at least one.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, got {how!r}")
    key_map = _resolve_join_keys(left, right, by)
    if _has_string_type_mismatch(left, right, key_map):
        return balanced_join(left, right, key_map, how)
    right = _drop_null_keys(right, key_map.values())
    if sizes is None:
        sizes = _estimate_key_counts(left, right, key_map)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid_dims = _compute_grid_dimensions(sizes, num_partitions)
    if grid_dims.isEmpty():
        return _join_on(left, right, key_map, how, eq)
    grid_dims = materialize(grid_dims)

    def add_salt(
        df: DataFrame, keys: Iterable[str], salt_col: str, replica_col: str
    ) -> DataFrame:
        keyed = df.withColumn(
            "_key", pack_join_keys(keys).cast(grid_dims.schema["_key"].dataType)
        )
        num_buckets = {
            name: coalesce(f"{name}s", lit(1)) for name in (salt_col, replica_col)
        }
        return (
            balanced_join(keyed, grid_dims, "_key", "left")
            # Salting by row position spreads duplicates too. Sorting makes it deterministic on retry.
            .sortWithinPartitions(when(num_buckets[salt_col] > 1, _row_hash(df)))
            .withColumn(
                salt_col,
                pmod(F.hash(monotonically_increasing_id()), num_buckets[salt_col]),
            )
            .withColumn(
                replica_col, explode(sequence(lit(0), num_buckets[replica_col] - 1))
            )
            # An explicit partition count stops AQE from coalescing cells because their input is small.
            .repartition(num_partitions, *_GRID_CELL_COLUMNS)
        )

    salted_left = add_salt(left, key_map, "_line", "_column")
    salted_right = add_salt(right, key_map.values(), "_column", "_line")
    flagged_right = salted_right.drop(
        *key_map.values(), "_lines", "_columns"
    ).withColumn("_found", lit(True))
    # A left row is replicated only if its key has matches, so unmatched replicas are safe to drop.
    joined = salted_left.join(flagged_right, list(_GRID_CELL_COLUMNS), how).filter(
        "_found OR coalesce(_columns, 1) = 1"
    )
    return joined.drop(*_GRID_CELL_COLUMNS, "_lines", "_columns", "_found")


def _estimate_key_counts(
    left: DataFrame, right: DataFrame, key_map: Mapping[str, str]
) -> DataFrame:
    fraction = min(
        1.0, _HOT_KEY_SAMPLE_HITS / get_max_pairs_per_task(left.sparkSession) ** 0.5
    )
    left_sample = left.sample(fraction, seed=0).select(
        pack_join_keys(key_map), lit(True).alias("is_left")
    )
    right_sample = right.sample(fraction, seed=1).select(
        pack_join_keys(key_map.values()), lit(False)
    )
    sampled_keys = left_sample.union(right_sample)
    return sampled_keys.groupBy("_key").agg(
        (count_if("is_left") / fraction).alias("left_rows"),
        (count_if(~col("is_left")) / fraction).alias("right_rows"),
    )


def _compute_grid_dimensions(sizes: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each hot key's salt grid (``_lines`` by ``_columns``), keeping replication low."""
    left_rows, right_rows = (
        greatest(side, lit(1.0)) for side in ("left_rows", "right_rows")
    )
    num_cells = least(
        left_rows * right_rows / get_max_pairs_per_task(sizes.sparkSession),
        lit(num_partitions),
    )
    width = ceil(
        least(sqrt(num_cells * right_rows / left_rows), num_cells, right_rows)
    ).cast("int")
    height = ceil(num_cells / width).cast("int")
    return sizes.filter(num_cells > 1).select(
        "_key", height.alias("_lines"), width.alias("_columns")
    )


def _has_string_type_mismatch(
    left: DataFrame, right: DataFrame, key_map: Mapping[str, str]
) -> bool:
    """Return whether a join key is a string on only one side.

    Keys such as "1" and "01" could then match the same value without sharing a salt grid.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    return any(
        [left_types[a], right_types[b]].count("string") == 1 for a, b in key_map.items()
    )


def _row_hash(df: DataFrame) -> Column:
    # Spark cannot hash maps, but it can cast a value of any type to a string.
    return xxhash64(*(array(named(name)).cast("string") for name in df.columns))


def left_join(
    left: DataFrame,
    right: DataFrame,
    by: JoinKeys,
    suffixes: tuple[str, str] = ("_x", "_y"),
    many_matches: bool = True,
) -> DataFrame:
    """Left join two DataFrames with skew handling. Null keys never match.

    The result has the left columns followed by the non-key right columns. Column names present
    on both sides are disambiguated with ``suffixes``.

    This is a single join at any size. Unless Spark finds the right side small enough to
    broadcast, the keys are first scanned for hot keys to salt (see :func:`grid_join`).
    Pass ``many_matches=False`` to skip that scan when no key is frequent on the right.
    """
    key_map = _resolve_join_keys(left, right, by)
    right_cols = [name for name in right.columns if name not in key_map.values()]
    common_cols = {name.lower() for name in left.columns} & {
        name.lower() for name in right_cols
    }
    left = left.withColumnsRenamed(
        {
            n: n + suffixes[0]
            for n in left.columns
            if n.lower() in common_cols and n not in key_map
        }
    )
    right = right.withColumnsRenamed(
        {n: n + suffixes[1] for n in right_cols if n.lower() in common_cols}
    )
    join_fn = (
        grid_join if many_matches and not is_broadcastable(right) else balanced_join
    )
    return join_fn(left, right, key_map, "left")


def audit_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return one row of metrics for a left join, including unmatched and output row counts.

    The metrics are computed from per-key counts on both sides, without running the join.
    """
    left_count = col("rows")
    match_count = col("matches")
    is_unmatched = col("key").isNotNull() & (match_count == 0)
    metrics = {
        "left_rows": F.sum(left_count),
        "null_key_rows": F.sum(when(col("key").isNull(), left_count)),
        "unmatched_rows": F.sum(when(is_unmatched, left_count)),
        "unmatched_keys": count_if(is_unmatched),
        "max_matches": F.max(match_count),
        "joined_rows": F.sum(left_count * greatest(match_count, lit(1))),
    }
    key_counts = _count_rows_per_key(left, right, left_key, right_key)
    return key_counts.filter(left_count > 0).agg(
        *(coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items())
    )
