import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    bit_xor,
    count_distinct,
    expr,
    lit,
    nullif,
    spark_partition_id,
    xxhash64,
)

from gatehouse.operators.joins import (
    PAIRS_PER_TASK_SETTING,
    audit_join,
    balanced_join,
    grid_join,
    left_join,
)
from gatehouse.plans.inspection import PlanReport
from gatehouse.session import configured
from gatehouse.sources.local import create_local_dataframe
from tests.support import assert_rows_equal, max_partition_share

join_inputs = st.lists(
    st.tuples(st.none() | st.integers(0, 3), st.integers(0, 2)), max_size=8
)


@settings(max_examples=12)
@given(join_inputs, join_inputs, st.booleans())
def test_left_join_and_audit_match_nested_loop_join(
    spark, left_rows, right_rows, many_matches
):
    matches_per_row = [
        [w for j, w in right_rows if k is not None and j == k] for k, _ in left_rows
    ]
    expected = [
        (*row, w)
        for row, matches in zip(left_rows, matches_per_row)
        for w in matches or [None]
    ]
    left = create_local_dataframe(spark, left_rows, "k int, v int")
    right = create_local_dataframe(spark, right_rows, "j bigint, v int")

    salting_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        PAIRS_PER_TASK_SETTING: "1",
    }
    with configured(spark, salting_conf):
        joined_df = left_join(left, right, {"k": "j"}, many_matches=many_matches)
    assert joined_df.columns == ["k", "v_x", "v_y"]
    assert_rows_equal(joined_df, expected)

    unmatched = [
        k
        for (k, _), matches in zip(left_rows, matches_per_row)
        if k is not None and not matches
    ]
    null_key_count = sum(k is None for k, _ in left_rows)
    max_matches = max(map(len, matches_per_row), default=0)
    audit = (
        len(left_rows),
        null_key_count,
        len(unmatched),
        len(set(unmatched)),
        max_matches,
        len(expected),
    )
    assert_rows_equal(audit_join(left, right, "k", "j"), [audit])


def test_self_join_on_composite_key_with_special_column_names(spark):
    df = create_local_dataframe(
        spark, [(1, 1, "a"), (1, 2, "b")], "`a.b` int, `c d` int, v string"
    )
    joined_df = left_join(
        df, df.filter("v = 'a'"), ["a.b", "c d"], suffixes=("", "_other")
    )
    assert joined_df.columns == ["a.b", "c d", "v", "v_other"]
    assert_rows_equal(joined_df, [(1, 1, "a", "a"), (1, 2, "b", None)])


def test_left_key_name_is_preserved_on_column_collision(spark):
    left = create_local_dataframe(spark, [(1,)], "id int")
    right = create_local_dataframe(spark, [(7, 1)], "ID int, user_id int")
    assert left_join(left, right, {"id": "user_id"}).columns == ["id", "ID_y"]


def test_small_right_side_uses_single_join_without_shuffle(spark):
    plan = PlanReport.of(left_join(spark.range(10**9), spark.range(10), "id"))
    assert plan.shuffles == 0 and plan.tree.count("Join") == 1


def test_left_join_requires_join_keys(spark):
    with pytest.raises(ValueError):
        left_join(spark.range(1), spark.range(1), [])


def test_join_keys_are_case_insensitive_and_missing_keys_are_reported(spark):
    assert left_join(spark.range(1), spark.range(1).toDF("ID"), "Id").columns == ["id"]
    with pytest.raises(ValueError, match="user_id"):
        left_join(spark.range(1), spark.range(1), {"id": "user_id"})


def test_null_safe_join_is_opt_in(spark):
    left = create_local_dataframe(spark, [(None,), (0,)], "k int")
    right = create_local_dataframe(spark, [(None, "x")], "k int, v string")
    assert_rows_equal(balanced_join(left, right, "k"), [])
    assert_rows_equal(balanced_join(left, right, "k", match_nulls=True), [(None, "x")])


@pytest.fixture
def hot(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and scale down Spark's size limits."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    return spark.range(0, 60_000, numPartitions=8).withColumn(
        "k", expr("if(id % 3 = 0, 0, id)")
    )


def splits_skew(df):
    checksum_df = df.select(bit_xor(xxhash64(*df.columns)))
    checksum_df.collect()
    return PlanReport.of(checksum_df).splits_skew


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_is_split_when_joining_to_own_aggregate(hot, how):
    counts_df = hot.groupBy("k").count().filter("count > 1 OR k % 2 = 0")
    assert not splits_skew(hot.join(counts_df, "k", how))
    assert splits_skew(balanced_join(hot, counts_df, "k", how))


def test_inner_join_does_not_shuffle_null_keys(spark, hot):
    null_skewed_df = hot.withColumn("k", nullif("k", lit(0)))
    assert not splits_skew(
        balanced_join(null_skewed_df, spark.range(70_000).toDF("k"), "k")
    )


def test_left_join_splits_right_side_hot_key(spark, hot, configure):
    configure({PAIRS_PER_TASK_SETTING: "1000"})
    keys_df = spark.range(70_000).toDF("k")
    unsalted_df = keys_df.join(hot, "k", "left")
    salted_df = left_join(keys_df, hot, "k")
    assert (
        max_partition_share(salted_df) < 0.08 < 0.2 < max_partition_share(unsalted_df)
    )
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )


@pytest.mark.parametrize(
    ("how", "pairs"), [("inner", "100"), ("left", "2"), ("left", "1000000")]
)
def test_grid_join_emits_each_pair_once(spark, configure, how, pairs):
    configure({PAIRS_PER_TASK_SETTING: pairs})
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id div 9 END"
    left = spark.range(300).selectExpr(f"int({key_expr}) AS k", "map('a', id) AS a")
    right = spark.range(150).selectExpr(f"{key_expr} AS k", "id AS b")
    assert_rows_equal(grid_join(left, right, "k", how), left.join(right, "k", how))


def test_join_of_duplicate_rows_is_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "36",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    duplicates_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "id div 5000 AS k", "'same' AS v"
    )
    joined_df = left_join(duplicates_df, duplicates_df, "k")
    assert joined_df.count() == 5000**2 and max_partition_share(joined_df) < 0.25


def test_grid_join_salts_any_number_of_hot_keys(spark, configure):
    configure({PAIRS_PER_TASK_SETTING: "1", "spark.sql.shuffle.partitions": "64"})
    left, right = (
        spark.range(96_000).selectExpr("id div 8 AS k", f"id AS {alias}")
        for alias in "ab"
    )
    joined_df = grid_join(left, right, "k").withColumn("task", spark_partition_id())
    task_counts_df = joined_df.groupBy("k").agg(count_distinct("task").alias("tasks"))
    assert task_counts_df.filter("tasks > 1").count() == 12_000
