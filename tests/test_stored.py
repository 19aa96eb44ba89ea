from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

import gatehouse as gh
from gatehouse.plans.inspection import PlanReport, estimate_size_bytes
from gatehouse.plans.storage import Location
from gatehouse.plans.workspace import materialize
from gatehouse.sources.local import create_local_dataframe
from gatehouse.sources.stored import SMALL_FILE_SETTING, LoadId, StoredTable
from gatehouse.warehouse import loads as load_jobs
from gatehouse.warehouse.loads import current_facts, daily_summary_refresh, facts_upsert
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import assert_rows_equal, at, table

SCHEMA = "k string, n bigint"


@pytest.fixture
def open_counts(spark, tmp_path):
    def sum_by_key(df):
        return gh.summarize(df, "k", n=F.sum("n"))

    return lambda: StoredTable(spark, tmp_path, SCHEMA, "k", sum_by_key)


@pytest.fixture
def one(spark):
    return lambda *keys: create_local_dataframe(
        spark, [(key, 1) for key in keys], SCHEMA
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during a test, in write order."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def fact(fact_id, revision=1, note=None, **overrides):
    return (
        dict(fact_id=fact_id, revision=revision, extra=note, loaded_at=at(days=40))
        | overrides
    )


def write_facts(spark, data_dir, facts, mode="append"):
    df = table(spark, "daily_facts", facts).coalesce(1)
    df.write.parquet(str(data_dir / "daily_facts.parquet"), mode)
    return str(data_dir)


@pytest.mark.parametrize("small_file_bytes", ["0", "1000000"])
def test_merge_applies_each_load_exactly_once(
    open_counts, one, configure, small_file_bytes
):
    configure({SMALL_FILE_SETTING: small_file_bytes})
    assert_rows_equal(open_counts().read(), [])
    for batch_id, key in enumerate(["a", None, "a", None, "a", ""]):
        assert open_counts().merge(one(key), LoadId("feed", batch_id))
    assert not open_counts().merge(one("a"), LoadId("feed", 2))
    assert open_counts().merge(one("b"), LoadId("by hand"))
    assert_rows_equal(open_counts().read(), [("a", 3), (None, 2), ("", 1), ("b", 1)])
    assert PlanReport.of(open_counts().read()).shuffles == 0


def test_failure_before_commit_leaves_table_unchanged(open_counts, one, stop_at_commit):
    open_counts().merge(one("a"), LoadId("first"))
    with stop_at_commit(1):
        open_counts().merge(one("a"), LoadId("second"))
    assert_rows_equal(open_counts().read(), [("a", 1)])
    open_counts().merge(one("a"), LoadId("second"))
    assert_rows_equal(open_counts().read(), [("a", 2)])


def test_merge_rewrites_only_affected_files(spark, open_counts, one, configure):
    configure({SMALL_FILE_SETTING: "0", "spark.sql.files.maxRecordsPerFile": "2"})
    keys = ["A", "Z", "a", "c", "e", "g", "é", "￮", "\U0001f600", "\U0001f601"]
    counts_table = open_counts()
    counts_table.merge(one(*keys), LoadId("first"))
    snapshot_df = counts_table.read()
    files_before = set(counts_table.files())
    counts_table.merge(one("Z", "d", "\U0001f600"), LoadId("second"))
    assert len(files_before) == 5 and len(files_before - set(counts_table.files())) == 2

    counts_table.merge(one("c", "d"), LoadId("third"))
    repeated_keys = {"Z", "c", "d", "\U0001f600"}
    expected = [(key, 1 + (key in repeated_keys)) for key in [*keys, "d"]]
    assert_rows_equal(spark.read.parquet(*counts_table.files()), expected)
    assert_rows_equal(snapshot_df, [(key, 1) for key in keys])


def test_merge_compacts_small_files(open_counts, one):
    for batch_id in range(3):
        open_counts().merge(one(str(batch_id)), LoadId("feed", batch_id))
    assert len(open_counts().files()) == 1


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = Location(spark, tmp_path) / "commit.json"
    commit_file.publish_text("one")
    with pytest.raises(FileExistsError):
        commit_file.publish_text("two")
    assert commit_file.read_text() == "one"


def test_upserts_are_order_independent(spark, tmp_path):
    initial_rows = [fact(1, 1, "first"), fact(2, 1, "only")]
    batches = [initial_rows * 2, [fact(1, 3, None)], [fact(1, 2, "late")]]
    for index, ordering in enumerate(permutations(batches)):
        facts_table = current_facts(spark, tmp_path / str(index))
        for batch_id, rows in enumerate([*ordering, ordering[0]]):
            facts_table.merge(
                table(spark, "daily_facts", rows), LoadId("feed", batch_id)
            )
        stored_df = facts_table.read().select("fact_id", "revision", "extra")
        assert_rows_equal(stored_df, [(1, 3, None), (2, 1, "only")])


def test_upsert_uses_single_shuffle(spark, tmp_path, configure, written):
    configure({SMALL_FILE_SETTING: "0"})
    facts_table = current_facts(spark, tmp_path)
    facts_table.merge(
        table(spark, "daily_facts", [fact(n) for n in range(500)]), LoadId("first")
    )
    facts_table.merge(
        table(spark, "daily_facts", [fact(n, 2) for n in range(400, 900)]),
        LoadId("second"),
    )
    assert [PlanReport.of(df).shuffles for df in written] == [1, 1]
    expected = [(n, 1 + (n >= 400)) for n in range(900)]
    assert_rows_equal(facts_table.read().select("fact_id", "revision"), expected)


def test_upsert_defers_compaction_until_it_can_fill_large_files(
    spark, tmp_path, configure
):
    def make_batch(ids, revision):
        df = table(spark, "daily_facts", [fact(n, revision) for n in ids])
        padding = sha2(col("fact_id").cast("string"), 256)
        return materialize(df.withColumn("extra", padding).coalesce(1))

    first_df = make_batch(range(3000), 1)
    second_df = make_batch([0, *range(3000, 6000)], 2)
    configure(
        {
            SMALL_FILE_SETTING: str(int(0.65 * estimate_size_bytes(first_df))),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    facts_table = current_facts(spark, tmp_path)
    facts_table.merge(first_df, LoadId("first"))
    small_files = set(facts_table.files())
    facts_table.merge(second_df, LoadId("second"))
    assert len(small_files) == 4 and len(small_files & set(facts_table.files())) == 3

    facts_table.merge(make_batch(range(6000, 9000), 3), LoadId("third"))
    assert len(facts_table.files()) == 4 and small_files.isdisjoint(facts_table.files())
    expected = [(0, 2), *((n, 1 + n // 3000) for n in range(1, 9000))]
    assert_rows_equal(facts_table.read().select("fact_id", "revision"), expected)


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_is_deduplicated_before_range_shuffle(
    spark, tmp_path, configure, written, hot
):
    configure({SMALL_FILE_SETTING: "0"})
    other_facts = [(n, 1) for n in range(100, 8100)]
    rows = [fact(*pair) for pair in other_facts] + [
        fact(hot, n) for n in range(1, 2001)
    ]
    facts_table = current_facts(spark, tmp_path)
    facts_table.merge(table(spark, "daily_facts", rows), LoadId("first"))
    assert spark.read.parquet(*written[-1].inputFiles()).count() == len(other_facts) + 1
    assert_rows_equal(
        facts_table.read().select("fact_id", "revision"), [*other_facts, (hot, 2000)]
    )


@pytest.mark.parametrize("small_file_bytes", ["0", "1000000"])
def test_upsert_handles_edge_case_rows(spark, tmp_path, configure, small_file_bytes):
    configure(
        {SMALL_FILE_SETTING: small_file_bytes, "spark.sql.files.maxRecordsPerFile": "2"}
    )
    batches = [
        [],
        [
            fact(None, 1, "no id"),
            fact(-5),
            fact(-1),
            fact(0, 1, "zero"),
            fact(3, None, ""),
        ]
        * 2,
        [],
        [fact(None, 2, None), fact(3, 1, "numbered"), fact(4, None, "")],
        [fact(None, 1, "no id"), fact(-5, 2, "below"), fact(3, None, "")],
    ]
    facts_table = current_facts(spark, tmp_path)
    for batch_id, rows in enumerate(batches):
        assert facts_table.merge(
            table(spark, "daily_facts", rows), LoadId("feed", batch_id)
        )
    updated = [(None, 2, None), (-5, 2, "below"), (3, 1, "numbered")]
    unchanged = [(-1, 1, None), (0, 1, "zero"), (4, None, "")]
    assert_rows_equal(
        facts_table.read().select("fact_id", "revision", "extra"), updated + unchanged
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_upsert_applies_all_same_month_batches_regardless_of_size(
    spark, tmp_path, direction
):
    batches = [
        [fact(1), fact(2), fact(3)],
        [fact(1, 2), fact(4)],
        [fact(2, 2), fact(5)],
    ]
    for index, facts in enumerate(batches[::direction]):
        input_dir = write_facts(spark, tmp_path / str(index), facts)
        stored_df = facts_upsert(spark, input_dir, tmp_path / "out")
    assert_rows_equal(
        stored_df.select("fact_id", "revision"),
        [(1, 2), (2, 2), (3, 1), (4, 1), (5, 1)],
    )
    assert (
        facts_upsert(spark, input_dir, tmp_path / "out").inputFiles()
        == stored_df.inputFiles()
    )


def test_rows_with_equal_or_older_timestamp_are_counted_once(
    spark, tmp_path, stop_at_commit, monkeypatch
):
    def make_fact(measure, **overrides):
        return fact(1, fact_date=date(2024, 2, 1), measure=measure, **overrides)

    def refresh():
        summary_df = daily_summary_refresh(
            spark, str(tmp_path), output=tmp_path / "out"
        )
        return summary_df.select("total", "mean_value").collect()

    write_facts(spark, tmp_path, [make_fact(1.0), make_fact(2.0)])
    assert refresh() == [(2, 1.5)]
    write_facts(spark, tmp_path, [make_fact(30.0), make_fact(40.0, loaded_at=at())])
    with stop_at_commit(2):
        refresh()

    loaded_paths = []
    original_load_files = load_jobs.load_files
    monkeypatch.setattr(
        load_jobs,
        "load_files",
        lambda *a: loaded_paths.extend(a[-1]) or original_load_files(*a),
    )
    assert refresh() == refresh() == [(4, 18.25)]
    assert len(loaded_paths) == 1

    write_facts(
        spark, tmp_path, list(map(make_fact, [1.0, 2.0, 30.0, 40.0, 2.0])), "overwrite"
    )
    assert refresh() == [(5, 15.0)]


@pytest.mark.parametrize("job", [facts_upsert, daily_summary_refresh])
def test_load_jobs_are_resumable_and_idempotent(
    spark, awkward_dir, tmp_path, stop_at_commit, job
):
    expected = job(spark, awkward_dir).collect()
    with stop_at_commit(2):
        job(spark, awkward_dir, output=tmp_path)
    for _ in range(2):
        assert_rows_equal(job(spark, awkward_dir, output=tmp_path), expected)


@pytest.mark.parametrize("job", [facts_upsert, daily_summary_refresh])
def test_load_jobs_complete_partially_loaded_month(spark, awkward_dir, tmp_path, job):
    initial_rows = [
        row
        for row in generate_edge_case_tables()["daily_facts"]
        if row[-1] <= at(300, days=31)
    ]
    job(
        spark,
        write_tables(tmp_path, {"daily_facts": initial_rows}),
        output=tmp_path / "out",
    )
    assert_rows_equal(
        job(spark, awkward_dir, output=tmp_path / "out"), job(spark, awkward_dir)
    )
