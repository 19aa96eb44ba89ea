"""Tests for basic toolbox usage, checked against hand-calculated expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    spark_partition_id,
)

import gatehouse as gh
from gatehouse.operators.verbs import first_per_key, last_per_key
from gatehouse.sources.dataset import load
from gatehouse.sources.local import TooManyRows, create_local_dataframe
from gatehouse.warehouse.reports import summarize_since
from tests.support import assert_rows_equal, at


def values(df):
    return [row[0] for row in gh.collect(df)]


def test_sequence_starts_at_one(spark):
    assert values(gh.sequence(spark, 0)) == []
    assert values(gh.sequence(spark, 1)) == [1]
    assert values(gh.top(gh.sequence(spark, 100), 5, "id")) == [1, 2, 3, 4, 5]
    assert values(gh.sequence(spark, 10**12).limit(2)) == [1, 2]
    with pytest.raises(ValueError):
        gh.sequence(spark, -1)


def test_powers_and_parity(spark):
    powers_df = gh.derive(
        gh.sequence(spark, 2000),
        squared="id * id",
        cubed="squared * id",
        is_even=gh.bucket("id", 2) == 0,
    )
    totals_df = gh.summarize(
        powers_df.where("id <= 20"),
        a=F.sum("squared"),
        b=F.sum("cubed"),
        c=count_if("is_even"),
    )
    assert_rows_equal(totals_df, [(2870, 44100, 10)])
    assert values(powers_df.where("id = 1291").select("cubed")) == [2_151_685_171]


def test_statistics_per_bucket(spark):
    df = gh.derive(
        gh.sequence(spark, 1000), category=gh.bucket("id", 5), value="id * 2"
    )
    aggregates = {
        name: f"{name}(value)" for name in ("count", "sum", "avg", "min", "max")
    }
    assert gh.collect(
        gh.arrange(gh.summarize(df, "category", **aggregates), "category")
    ) == [
        (0, 200, 201000, 1005.0, 10, 2000),
        (1, 200, 199400, 997.0, 2, 1992),
        (2, 200, 199800, 999.0, 4, 1994),
        (3, 200, 200200, 1001.0, 6, 1996),
        (4, 200, 200600, 1003.0, 8, 1998),
    ]


def test_view_is_readable_from_sql(spark):
    label = gh.concat_text("item_", col("id"))
    gh.register_view(
        gh.derive(gh.sequence(spark, 100), value="id * 10", label=label), "items"
    )
    rows = gh.collect(
        gh.query(spark, "SELECT label, value FROM items WHERE value > 500 LIMIT 10")
    )
    assert len(set(rows)) == 10
    assert set(rows) <= {(f"item_{n}", 10 * n) for n in range(51, 101)}


def test_join_on_differently_named_keys(spark):
    users_df = gh.derive(
        gh.sequence(spark, 10), name=gh.concat_text("user_", col("id"))
    )
    scores_df = gh.rename(
        gh.derive(gh.sequence(spark, 15), score="id * 10"), user_id="id"
    )
    joined_df = gh.left_join(users_df, scores_df, {"id": "user_id"})
    assert joined_df.columns == ["id", "name", "score"]
    assert_rows_equal(joined_df, [(n, f"user_{n}", 10 * n) for n in range(1, 11)])


def test_derive_supports_spark_sql_functions(spark):
    df = gh.derive(
        gh.sequence(spark, 100),
        text="string(id)",
        now="current_timestamp()",
        draw="rand()",
        distance="abs(id - 50)",
    ).where("id <= 10")
    pandas_df = gh.collect_frame(df)
    assert pandas_df.text.tolist() == [str(n) for n in range(1, 11)]
    assert pandas_df.distance.tolist() == list(range(49, 39, -1))
    assert (
        pandas_df.now.nunique() == 1
        and pandas_df.draw.between(0, 1, inclusive="left").all()
    )


def test_select_without_from(spark):
    assert (
        gh.collect(gh.query(spark, "SELECT 'ready' AS message"))[0].message == "ready"
    )


def test_summarize_since_supports_any_table_with_date_column(spark, data_root):
    events_df = load(spark, data_root / "sf0.001", "events")
    summary_df = summarize_since(events_df, "ts", "2024-01-15", "event_type", "value")
    assert [
        (event_type, n, round(mean, 4))
        for event_type, n, mean in gh.collect(summary_df)
    ] == [
        ("click", 111, 44.8453),
        ("signup", 103, 48.1383),
        ("purchase", 102, 54.2754),
        ("view", 100, 54.8266),
        ("error", 90, 43.7588),
    ]


def test_derive_can_reference_earlier_assignments(spark):
    assert_rows_equal(
        gh.derive(gh.sequence(spark, 1), id="id + 1", rows="id * 2"), [(2, 4)]
    )


def test_rename_swaps_and_rejects_unknown_columns(spark):
    df = create_local_dataframe(spark, [(1, 2)], "a int, b int")
    assert gh.rename(df, a="b", b="a").columns == ["b", "a"]
    with pytest.raises(ValueError, match="missing"):
        gh.rename(df, c="missing")


def test_aggregates_skip_nulls(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", None), ("a", 3), ("b", None)], "`g.h` string, v int"
    )
    aggregates = {name: f"{name}(v)" for name in ("sum", "avg", "min", "max")}
    summary_df = gh.summarize(df, "g.h", n="count(*)", **aggregates)
    assert_rows_equal(
        summary_df, [("a", 3, 4, 2.0, 1, 3), ("b", 1, None, None, None, None)]
    )


@pytest.mark.parametrize("partitions", [None, 3])
def test_nulls_sort_first_ascending_and_last_descending(spark, partitions):
    df = create_local_dataframe(spark, [(2,), (None,), (1,)], "v int")
    assert values(gh.arrange(df, "v", partitions=partitions)) == [None, 1, 2]
    assert values(gh.arrange(df, desc("v"), partitions=partitions)) == [2, 1, None]


def test_sort_splits_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 16_000, numPartitions=16).select(
        expr("id div 16000").alias("v")
    )
    sorted_df = gh.arrange(skewed_df, "v", partitions=8, split_ties=True)
    partition_sizes_df = sorted_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 4000


@pytest.mark.parametrize(
    ("kind", "earlier", "later", "undated"),
    [
        ("date", date(2023, 12, 31), date(2024, 1, 1), []),
        ("timestamp_ntz", at(-0.000001), at(), []),
        (
            "string",
            "2023-12-31",
            "2024-01-01",
            ["", "31/12/2024", "2024-02-30", "2024-01-02 "],
        ),
    ],
)
def test_cutoff_is_inclusive(spark, kind, earlier, later, undated):
    df = create_local_dataframe(
        spark, [(value,) for value in (earlier, later, None, *undated)], f"d {kind}"
    )
    assert values(gh.since(df, "d", "2024-01-01")) == [later]
    assert values(gh.before(df, "d", "2024-01-01")) == [earlier]


@pytest.mark.parametrize("cutoff", ["20240101", "2024-1-1", "2024-02-30", ""])
def test_cutoff_must_be_an_iso_date(spark, cutoff):
    with pytest.raises(ValueError):
        gh.since(create_local_dataframe(spark, [], "d date"), "d", cutoff)


def test_cutoff_requires_date_like_column(spark):
    with pytest.raises(TypeError):
        gh.since(gh.sequence(spark, 1), "id", "2024-01-01")


@pytest.mark.parametrize("copies", [1, 500])
def test_top_distinct_ignores_duplicates(spark, copies):
    df = gh.sequence(spark, 50 + copies).select(least("id", lit(51)).alias("v"))
    assert_rows_equal(
        gh.top_distinct(df, 3, desc("v"), rank="place"), [(1, 51), (2, 50), (3, 49)]
    )


def test_first_and_last_per_key_preserve_entire_row(spark):
    df = create_local_dataframe(
        spark, [("x", 1, 1), (None, 1, 2), ("y", None, 5)], "v string, k int, t int"
    )
    assert_rows_equal(first_per_key(df, "k", "t"), [("x", 1, 1), ("y", None, 5)])
    assert_rows_equal(last_per_key(df, "k", "t"), [(None, 1, 2), ("y", None, 5)])


def test_sample_is_reproducible_with_seed(spark):
    df = gh.sequence(spark, 1000)
    assert values(gh.sample(df, 0.2, 1)) == values(gh.sample(df, 0.2, 1))
    assert values(gh.sample(df, 0.2, 1)) != values(gh.sample(df, 0.2, 99))
    assert (gh.sample(df, 0).count(), gh.sample(df, 1).count()) == (0, 1000)
    with pytest.raises(ValueError):
        gh.sample(df, 1.5)


@pytest.mark.parametrize("fetch", [gh.collect, gh.collect_frame])
def test_collect_raises_when_max_rows_is_exceeded(spark, fetch):
    assert len(fetch(gh.sequence(spark, 10), max_rows=10)) == 10
    with pytest.raises(TooManyRows):
        fetch(gh.sequence(spark, 11), max_rows=10)
