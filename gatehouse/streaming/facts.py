"""A streaming per-group summary of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatehouse.operators.verbs import since, summarize
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.streaming.feeds import BATCH_BYTES
from gatehouse.streaming.live import StreamingTable
from gatehouse.warehouse.defaults import REPORTING_START
from gatehouse.warehouse.loads import (
    TALLY_SCHEMA,
    tally_aggregates,
    row_tally_columns,
    tally_mean,
)


class GroupSummary(StreamingTable):
    """Count, mean and latest date per group for facts dated on or after ``cutoff``."""

    SOURCE = "daily_facts"
    SCHEMA = f"group_key string, {TALLY_SCHEMA}, latest_date date"
    KEY = ("group_key",)

    def __init__(self, spark: SparkSession, folder: str, cutoff: str = REPORTING_START):
        super().__init__(spark, folder)
        self.cutoff = cutoff

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        recent_df = since(stream_df, "fact_date", self.cutoff)
        return recent_df.select(
            "group_key", *row_tally_columns(), col("fact_date").alias("latest_date")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return summarize(
            df, "group_key", **tally_aggregates(), latest_date=F.max("latest_date")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "group_key", "total", tally_mean(), "latest_date"
        )


@job
def stream_group_summary(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = REPORTING_START,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream facts on or after a cutoff date into a stored count and mean per group."""
    summary = GroupSummary(
        spark, resolve_output_dir(spark, "group_summary", output), cutoff
    )
    return summary.backfill(data_dir, batch_bytes)
