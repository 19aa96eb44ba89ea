"""End-to-end job tests on skewed tables, where one key accounts for a third of the rows."""

import re

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gatehouse.operators.joins import PAIRS_PER_TASK_SETTING
from gatehouse.operators.windows import MIN_BLOCK_ROWS_SETTING
from gatehouse.plans.inspection import PlanReport
from gatehouse.registry import get_jobs
from gatehouse.sources.dataset import SCHEMAS
from tests.support import (
    assert_meets_specification,
    assert_rows_equal,
    max_partition_share,
)

ROWS = 30_000
TIMESTAMP_EXPR = "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id div 5)"
STATE_EXPR = "if(hash(id) % 3 = 0, 'idle', 'dead')"

# Column expressions for each table, based on `id` and `key`. Every third row has the hot key, 0.
TABLES = {
    "accounts": {"account_id": "id", "user_name": "md5(string(id))"},
    "scores": {"user_id": "key", "score": "hash(id)"},
    "daily_facts": {
        "fact_id": "id",
        "group_key": "string(key)",
        "measure": "hash(id) / 1e6",
    },
    "connect_attempts": {
        "attempt_id": "id",
        "account_id": "key",
        "started_at": TIMESTAMP_EXPR,
    },
    "session_records": {
        "session_id": "id",
        "attempt_id": "key",
        "app_id": "string(id)",
        "state": f"if(id = 0, 'dead', {STATE_EXPR})",
        "log_lines": "array(concat('Unknown queue ', md5(string(id))))",
        "created_at": TIMESTAMP_EXPR,
        "seen_at": f"{TIMESTAMP_EXPR} + INTERVAL 1 DAY",
    },
    "app_logs": {
        "app_id": "string(key)",
        "container_no": "1",
        "line_no": "int(id)",
        "line_text": "md5(string(id))",
    },
    "gateway_responses": {
        "response_id": "id",
        "received_at": TIMESTAMP_EXPR,
        "http_method": "'GET'",
        "url_path": "concat('/sessions/', key)",
        "body": f"to_json(named_struct('id', key, 'state', {STATE_EXPR}))",
    },
}


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("hot")
    skewed_df = spark.range(0, ROWS, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    for name, columns in TABLES.items():
        df = skewed_df.select(
            *(expr(sql_expr).alias(column) for column, sql_expr in columns.items())
        )
        df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
            f"{dataset_dir}/{name}.parquet"
        )
    return str(dataset_dir)


@pytest.fixture(autouse=True)
def limits_scaled_down(configure):
    configure(
        {
            MIN_BLOCK_ROWS_SETTING: "500",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.mark.parametrize(
    "name", ["far_from_group_mean", "failure_diagnosis", "failed_session_app_logs"]
)
def test_joins_split_skewed_partitions(spark, hot_dir, name):
    result_df = assert_meets_specification(spark, get_jobs()[name], hot_dir)
    assert PlanReport.of(result_df).splits_skew


def test_left_join_salts_right_side_hot_key(spark, hot_dir, configure):
    configure({PAIRS_PER_TASK_SETTING: "500"})
    result_df = assert_meets_specification(
        spark, get_jobs()["accounts_left_join_scores"], hot_dir
    )
    assert max_partition_share(result_df) < 0.08


@pytest.mark.parametrize(
    "name",
    [
        "failed_session_app_logs",
        "reconnect_streaks",
        "session_state_periods",
        "queue_daily_load",
    ],
)
def test_windows_split_skewed_group_into_blocks(spark, hot_dir, name):
    result_df = assert_meets_specification(spark, get_jobs()[name], hot_dir)
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindow", PlanReport.of(result_df).text
    )
    assert window_specs and all("_block" in spec for spec in window_specs)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [("session_state_periods", 2, 3), ("failed_session_app_logs", 3, 6)],
)
def test_group_splitting_limits_scans_and_shuffles(
    spark, hot_dir, name, scans, shuffles
):
    plan = PlanReport.of(get_jobs()[name](spark, hot_dir))
    assert (len(plan.read_schemas), plan.shuffles) == (scans, shuffles)


def test_split_group_row_numbers_are_stable_after_shuffle_output_loss(spark, hot_dir):
    result_df = get_jobs()["failed_session_app_logs"](spark, hot_dir)
    original_rows = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, original_rows)
