"""Check that every job with a SQL specification returns exactly the specified rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatehouse.operators.joins import PAIRS_PER_TASK_SETTING
from gatehouse.operators.windows import MIN_BLOCK_ROWS_SETTING
from gatehouse.registry import get_jobs, get_spec_sql
from gatehouse.session import configured
from gatehouse.sources.stored import SMALL_FILE_SETTING
from tests.support import assert_meets_specification

JOBS_WITH_SPEC = [name for name, job in get_jobs().items() if get_spec_sql(job)]
JOBS_WITHOUT_SPEC = [name for name in get_jobs() if name not in JOBS_WITH_SPEC]

# Force large-table query plans on small tables, and use different session defaults.
CLUSTER_LIKE_SETTINGS = {
    MIN_BLOCK_ROWS_SETTING: "1",
    SMALL_FILE_SETTING: "0",
    PAIRS_PER_TASK_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}

# Scenario name -> (data directory fixture, session settings)
SCENARIOS = {
    "sample": ("data_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_like_a_cluster": ("awkward_dir", CLUSTER_LIKE_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def trial(request, spark):
    """Check the selected jobs against their specs and return completed futures by job name.

    The checks run concurrently because small jobs underutilize Spark.
    """
    fixture_name, settings = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    job_names = [
        params["name"] for params in test_params if params.get("trial") == request.param
    ]
    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        return {
            n: pool.submit(assert_meets_specification, spark, get_jobs()[n], input_dir)
            for n in job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_meets_its_specification(trial, name):
    trial[name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SPEC)
def test_job_without_spec_handles_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df, empty_input_df = (
        get_jobs()[name](spark, input_dir) for input_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert len(edge_case_df.collect()) >= max(1, len(empty_input_df.collect()))
