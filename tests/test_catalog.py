"""Tests for catalog operations, SQL execution and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

import gatehouse as gh
from gatehouse.plans.workspace import cached, materialize, get_shared_dir
from gatehouse.sources.catalog import (
    register_parquet_table,
    create_unique_database,
    using_database,
)
from gatehouse.sources.dataset import register_dataset_table
from gatehouse.warehouse.recipes import catalog_databases
from gatehouse.warehouse.sql_work import catalog_listing
from tests.support import assert_rows_equal


@pytest.fixture
def database(spark):
    name = create_unique_database(spark, "trial")
    with using_database(spark, name):
        yield name


def test_listing_distinguishes_tables_from_views(spark, database):
    gh.execute(
        spark, "CREATE TABLE pair USING parquet AS SELECT id, id AS copy FROM range(3)"
    )
    gh.register_view(gh.sequence(spark, 2), f"{database}_view")
    assert (database,) in gh.collect(gh.databases(spark))
    assert (database, "pair", False) in gh.collect(gh.tables(spark, database))
    assert_rows_equal(
        gh.browse(spark, database),
        [(database, "pair", False, 2, 3), (None, f"{database}_view", True, 1, 2)],
    )


def test_lists_full_catalog_without_scanning_tables(spark, database, awkward_dir):
    gh.execute(
        spark, "CREATE VIEW Unreadable AS SELECT raise_error('was read') IS NULL AS v"
    )
    gh.execute(spark, "CREATE VIEW dropped AS SELECT 1 AS v")
    gh.execute(spark, "DROP VIEW dropped")
    rows = catalog_listing(spark, awkward_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert [row for row in rows if row[0] == database] == [
        (database, "unreadable", False)
    ]
    assert set(rows) >= {
        ("people", "accounts", False),
        ("people", "scores", False),
        ("spare_area", None, None),
        (None, "listed_scores", True),
    }
    counts = dict(catalog_databases(spark, awkward_dir).collect())
    assert counts.keys() == {name for (name,) in gh.databases(spark).collect()}
    assert "default" in counts and (counts[database], counts["spare_area"]) == (1, 0)
    assert_rows_equal(
        catalog_databases(spark, awkward_dir, prefix="spare"), [("spare_area", 0)]
    )


def test_registering_existing_table_name_requires_repoint(spark, database, tmp_path):
    first_path = tmp_path / "it's here"
    second_path = tmp_path / "and it's here"
    gh.write_parquet(gh.sequence(spark, 1), first_path)
    gh.write_parquet(gh.sequence(spark, 2), second_path)
    register_parquet_table(spark, "ids", first_path)
    with pytest.raises(AnalysisException):
        register_parquet_table(spark, "ids", second_path)
    assert gh.open_table(spark, f"{database}.ids").count() == 1
    register_parquet_table(spark, "ids", second_path, repoint=True)
    assert gh.open_table(spark, "ids").count() == 2
    assert gh.read_parquet(spark, first_path).count() == 1


def test_data_directories_do_not_share_catalog_tables(spark, awkward_dir, empty_dir):
    names = [
        register_dataset_table(spark, data_dir, "accounts")
        for data_dir in (awkward_dir, empty_dir)
    ]
    assert [gh.open_table(spark, name).count() for name in names] == [15, 0]


def test_query_parameters_prevent_sql_injection(spark):
    text = "x' OR '1' = '1"
    assert gh.query(spark, "SELECT :text", text=text).first()[0] == text


def test_script_stops_at_first_error_without_rollback(spark, database):
    report = gh.run_script(
        spark,
        [
            "-- three rows\ncreate table if not exists `made` USING parquet AS FROM range(3)",
            "INSERT INTO made VALUES (9)",
            "SELECT * FROM made",
            "SELECT * FROM made WHERE false",
            "SELECT raise_error('only when computed') FROM made",
            "DROP TABLE made",
        ],
    ).collect()
    assert [row[:3] for row in report] == [
        (1, "ok", 3),
        (2, "ok", 0),
        (3, "ok", 4),
        (4, "ok", 0),
        (5, "error", None),
        (6, "skipped", None),
    ]
    assert [bool(row.message) for row in report] == [False] * 4 + [True, False]
    assert "only when computed" in report[4].message
    assert gh.open_table(spark, "made").count() == 4


def test_script_reports_syntax_error(spark):
    assert gh.run_script(spark, ["SELEKT 1"]).first().outcome == "error"


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(gh.sequence(spark, 5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_caching_coalesces_empty_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    with cached(gh.sequence(spark, 100).selectExpr("id % 7").distinct()) as df:
        assert df.rdd.getNumPartitions() == 1
    assert not df.is_cached


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
