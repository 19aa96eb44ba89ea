"""Test date-partitioned input, the usual layout for large tables."""

import pytest

import gatehouse as gh
from gatehouse.plans.inspection import PlanReport
from gatehouse.registry import get_jobs
from gatehouse.sources.catalog import register_parquet_table, create_unique_database
from gatehouse.sources.dataset import load, table_path
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def dated_dir(spark, awkward_dir, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("dated"))
    facts_df = load(spark, awkward_dir, "daily_facts")
    facts_df.write.partitionBy("fact_date").parquet(
        table_path(dataset_dir, "daily_facts")
    )
    return dataset_dir


@pytest.mark.parametrize(
    "name",
    [
        "daily_extract",
        "export_csv",
        "sort_whole_table",
        "facts_upsert",
        "stream_group_summary",
    ],
)
def test_partitioning_does_not_change_results(spark, awkward_dir, dated_dir, name):
    unpartitioned_df, partitioned_df = (
        get_jobs()[name](spark, path) for path in (awkward_dir, dated_dir)
    )
    assert partitioned_df.dtypes == unpartitioned_df.dtypes
    assert_rows_equal(partitioned_df, unpartitioned_df)


def test_date_cutoff_prunes_partitions(spark, dated_dir):
    plan = PlanReport.of(get_jobs()["dated_group_summary"](spark, dated_dir))
    assert "PartitionFilters: [isnotnull(fact_date" in plan.text


def test_partitions_are_discovered_without_explicit_schema(spark, dated_dir):
    table_name = f"{create_unique_database(spark, 'trial')}.facts"
    register_parquet_table(spark, table_name, table_path(dated_dir, "daily_facts"))
    assert (
        gh.open_table(spark, table_name).count()
        == load(spark, dated_dir, "daily_facts").count()
    )
