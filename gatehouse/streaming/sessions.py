"""Streaming session tables. Each keeps the first or last poll, so no deduplication is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, get, lit, struct

from gatehouse.functions import starts_with_any
from gatehouse.gateway.protocol import (
    ARRIVAL_ORDER,
    has_failed,
    is_disconnect,
    session_id_from_path,
    session_polls,
)
from gatehouse.logs.format import ERROR_PREFIXES
from gatehouse.operators.verbs import first_per_key, summarize
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.streaming.feeds import BATCH_BYTES
from gatehouse.streaming.live import StreamingTable


class SessionStates(StreamingTable):
    """Latest state per polled session. A disconnect is stored but hidden until a poll arrives."""

    SOURCE = "gateway_responses"
    SCHEMA = """
        session_id bigint, is_disconnected boolean,
        poll struct<received_at timestamp_ntz, response_id bigint, state string, app_id string>"""
    KEY = ("session_id",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        polls_df = session_polls(stream_df, "appId string").select(
            "session_id",
            lit(False).alias("is_disconnected"),
            struct(*ARRIVAL_ORDER, "state", col("record.appId").alias("app_id")).alias(
                "poll"
            ),
        )
        disconnects_df = stream_df.filter(is_disconnect()).select(
            session_id_from_path().alias("session_id"),
            lit(True).alias("is_disconnected"),
        )
        return polls_df.unionByName(disconnects_df, allowMissingColumns=True)

    def combine(self, df: DataFrame) -> DataFrame:
        return summarize(
            df,
            "session_id",
            is_disconnected=bool_or("is_disconnected"),
            poll=F.max("poll"),
        )

    def read(self) -> DataFrame:
        polled_df = self.table.read().filter(col("poll").isNotNull())
        return polled_df.select(
            "session_id",
            "poll.state",
            "poll.app_id",
            col("poll.received_at").alias("polled_at"),
            "is_disconnected",
        )


@job
def stream_session_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream polls and disconnects into a stored table of each session's latest state."""
    states = SessionStates(spark, resolve_output_dir(spark, "session_states", output))
    return states.backfill(data_dir, batch_bytes)


class FailureAlerts(StreamingTable):
    """One alert per failed session, emitted immediately and updated if an earlier poll arrives."""

    SOURCE = "gateway_responses"
    SCHEMA = """
        session_id bigint, failed_at timestamp_ntz, response_id bigint, state string,
        account_id bigint, error_line string"""
    KEY = ("session_id",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        error_lines = F.filter(
            "record.log", lambda line: starts_with_any(line, ERROR_PREFIXES)
        )
        failures_df = session_polls(stream_df, "log array<string>").filter(has_failed())
        return failures_df.select(
            "session_id",
            col("received_at").alias("failed_at"),
            "response_id",
            "state",
            "account_id",
            get(error_lines, 0).alias("error_line"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, "session_id", "failed_at", "response_id")

    def read(self) -> DataFrame:
        return self.table.read().drop("response_id")


@job
def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream polls into one stored alert per failed session, with its first error line."""
    alerts = FailureAlerts(spark, resolve_output_dir(spark, "failure_alerts", output))
    return alerts.backfill(data_dir, batch_bytes)
