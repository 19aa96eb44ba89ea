"""A streaming table of error lines in application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from gatehouse.functions import starts_with_any
from gatehouse.logs.app_logs import CONTAINER_KEYS
from gatehouse.logs.format import ERROR_PREFIXES
from gatehouse.operators.verbs import summarize
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.stored import LoadId
from gatehouse.streaming.feeds import BATCH_BYTES
from gatehouse.streaming.live import DeduplicationStore, StreamingTable

_LINE_KEY = [*CONTAINER_KEYS, "line_no"]
_LINE_SCHEMA = "app_id string, container_no int, line_no int"


class AppErrors(StreamingTable):
    """Error line count, affected container count and first error line per application.

    Counts are stored per container, which gives an exact distinct container count without
    maintaining a set of containers for each application.
    """

    SOURCE = "app_logs"
    SCHEMA = """
        app_id string, container_no int, error_count bigint,
        first_line struct<container_no int, line_no int, line_text string>"""
    KEY = CONTAINER_KEYS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DeduplicationStore(spark, f"{folder}/seen", _LINE_SCHEMA, _LINE_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(starts_with_any("line_text", ERROR_PREFIXES)).select(
            *CONTAINER_KEYS,
            "line_no",
            lit(1).alias("error_count"),
            struct("container_no", "line_no", "line_text").alias("first_line"),
        )

    def absorb(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with self.seen.admit(batch_df, _LINE_KEY, load_id) as new_df:
            self.table.merge(new_df, load_id)

    def combine(self, df: DataFrame) -> DataFrame:
        return summarize(
            df,
            CONTAINER_KEYS,
            error_count=F.sum("error_count"),
            first_line=F.min("first_line"),
        )

    def read(self) -> DataFrame:
        return summarize(
            self.table.read(),
            "app_id",
            error_count=F.sum("error_count"),
            container_count=count("*"),
            first_line=F.min("first_line"),
        ).select("app_id", "error_count", "container_count", "first_line.*")


@job
def stream_app_log_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream application logs into an error count and first error line per application."""
    errors = AppErrors(spark, resolve_output_dir(spark, "app_errors", output))
    return errors.backfill(data_dir, batch_bytes)
