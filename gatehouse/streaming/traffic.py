"""Streaming tables of gateway traffic that count each response exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, try_divide, when

from gatehouse.functions import hour_start
from gatehouse.gateway.protocol import (
    ARRIVAL_ORDER,
    is_empty_success,
    session_id_from_path,
    request_kind,
)
from gatehouse.operators.payloads import decode_json
from gatehouse.operators.verbs import summarize
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.stored import LoadId, StoredTable
from gatehouse.streaming.feeds import BATCH_BYTES
from gatehouse.streaming.live import DeduplicationStore, StreamingTable


class ResponseArchive(StreamingTable):
    """Deduplicated responses by request kind. Malformed bodies are stored in ``quarantine``."""

    SOURCE = "gateway_responses"
    SCHEMA = """
        response_id bigint, attempt_id bigint, received_at timestamp_ntz, request_kind string,
        session_id bigint, decode_status string, state string, day date"""
    KEY = ("day", "request_kind", "response_id")
    QUARANTINE_SCHEMA = "response_id bigint, received_at timestamp_ntz, raw_body string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = DeduplicationStore(spark, f"{folder}/table", self.SCHEMA, self.KEY)
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", self.QUARANTINE_SCHEMA, "response_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        decoded_df = decode_json(stream_df, "body", "state string")
        return decoded_df.withColumn("request_kind", request_kind()).select(
            "response_id",
            "attempt_id",
            "received_at",
            "request_kind",
            when(col("request_kind") != "other", session_id_from_path()).alias(
                "session_id"
            ),
            "decode_status",
            "record.state",
            when(col("decode_status") == "malformed", col("body")).alias("raw_body"),
            to_date("received_at").alias("day"),
        )

    def absorb(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with self.table.admit(batch_df, ["response_id"], load_id) as new_df:
            self.quarantine.merge(
                new_df.filter(col("decode_status") == "malformed"), load_id
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


@job
def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream raw responses into a deduplicated table and quarantine malformed bodies."""
    archive = ResponseArchive(
        spark, resolve_output_dir(spark, "response_archive", output)
    )
    return archive.backfill(data_dir, batch_bytes)


class HourlyHealth(StreamingTable):
    """Hourly traffic, error and latency metrics. A late response updates its event-time hour."""

    SOURCE = "gateway_responses"
    SCHEMA = """
        hour_start timestamp_ntz, response_count bigint, http_error_count bigint,
        dropped_count bigint, empty_count bigint, timed_count bigint, elapsed_sum bigint,
        max_elapsed_ms int"""
    KEY = ("hour_start",)
    COUNTS = ("response_count", "http_error_count", "dropped_count", "empty_count")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DeduplicationStore(
            spark,
            f"{folder}/seen",
            "received_at timestamp_ntz, response_id bigint",
            ARRIVAL_ORDER,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status = col("http_status")
        elapsed = col("elapsed_ms")
        count_conditions = {
            "response_count": lit(True),
            "http_error_count": status >= 400,
            "dropped_count": status.isNull(),
            "empty_count": is_empty_success(),
            "timed_count": elapsed.isNotNull(),
        }
        return stream_df.select(
            *ARRIVAL_ORDER,
            hour_start("received_at").alias("hour_start"),
            *(
                when(cond, 1).otherwise(0).alias(name)
                for name, cond in count_conditions.items()
            ),
            elapsed.alias("elapsed_sum"),
            elapsed.alias("max_elapsed_ms"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sums = {
            name: F.sum(name) for name in (*self.COUNTS, "timed_count", "elapsed_sum")
        }
        return summarize(
            df, "hour_start", **sums, max_elapsed_ms=F.max("max_elapsed_ms")
        )

    def absorb(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with self.seen.admit(batch_df, ["response_id"], load_id) as new_df:
            self.table.merge(new_df, load_id)

    def read(self) -> DataFrame:
        mean_elapsed = try_divide("elapsed_sum", "timed_count").alias("mean_elapsed_ms")
        return self.table.read().select(
            "hour_start", *self.COUNTS, mean_elapsed, "max_elapsed_ms"
        )


@job
def stream_gateway_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream responses into hourly metrics for traffic, errors, empty responses and latency."""
    health = HourlyHealth(spark, resolve_output_dir(spark, "hourly_health", output))
    return health.backfill(data_dir, batch_bytes)
