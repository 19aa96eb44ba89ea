"""A streaming table that matches statement submissions to their final responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from gatehouse.gateway.protocol import (
    ARRIVAL_ORDER,
    PENDING_STATES,
    STATEMENT_KEYS,
    STATEMENT_TIMEOUT_SECONDS,
    parse_statement_responses,
)
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.payloads import may_match
from gatehouse.operators.verbs import summarize
from gatehouse.plans.workspace import cached, resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.stored import LoadId
from gatehouse.streaming.feeds import BATCH_BYTES
from gatehouse.streaming.live import DeduplicationStore, StreamingTable

# Most polls only report a pending state, so they can be filtered out before decoding.
_MAYBE_NOT_PENDING_PATTERN = f'"state"(?!:"(?:{"|".join(PENDING_STATES)})")'

_RESPONSE_SCHEMA = """
    answer struct<received_at timestamp_ntz, response_id bigint, state string, output_status string>
"""


class StatementCompletions(StreamingTable):
    """Each statement's earliest submission and its first final response within the timeout.

    Events can arrive out of order, and a late submission with an earlier timestamp shifts the
    time window. Submissions and final responses are therefore kept in an event store; pending
    polls, which make up most of the traffic, are not. Matching events are at most one timeout
    apart, so a lookup only needs to search the same day and the adjacent days.
    """

    SOURCE = "gateway_responses"
    SCHEMA = f"session_id bigint, statement_no bigint, submitted_at timestamp_ntz, {_RESPONSE_SCHEMA}"
    KEY = STATEMENT_KEYS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = DeduplicationStore(
            spark,
            f"{folder}/events",
            f"{self.SCHEMA}, day date",
            ["day", *STATEMENT_KEYS],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_submission = col("is_submission")
        is_final = col("state").isNotNull() & ~col("is_pending")
        is_candidate = (col("http_method") == "POST") | may_match(
            "body", _MAYBE_NOT_PENDING_PATTERN
        )
        events_df = parse_statement_responses(stream_df.filter(is_candidate)).filter(
            is_submission | is_final
        )
        return events_df.select(
            *STATEMENT_KEYS,
            when(is_submission, col("received_at")).alias("submitted_at"),
            when(is_final, struct(*ARRIVAL_ORDER, "state", "output_status")).alias(
                "answer"
            ),
            to_date("received_at").alias("day"),
        )

    def absorb(self, batch_df: DataFrame, load_id: LoadId) -> None:
        lookup_day = explode(array(*(date_add("day", offset) for offset in (-1, 0, 1))))
        with cached(batch_df.distinct()) as deduped_df:
            lookup_keys_df = deduped_df.select(lookup_day.alias("day"), *STATEMENT_KEYS)
            with cached(
                self.events.lookup(lookup_keys_df, STATEMENT_KEYS)
            ) as stored_df:
                self.table.merge(
                    _match_submissions_to_responses(deduped_df.unionByName(stored_df)),
                    load_id,
                )
            self.events.merge(deduped_df, load_id)

    def combine(self, df: DataFrame) -> DataFrame:
        """Keep each statement's earliest submission and the earliest response matched to it."""
        sort_key = struct(
            "submitted_at", col("answer").isNull().alias("unanswered"), "answer"
        )
        return summarize(df, STATEMENT_KEYS, best=F.min(sort_key)).select(
            *STATEMENT_KEYS, "best.*"
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *STATEMENT_KEYS,
            "submitted_at",
            col("answer.received_at").alias("finished_at"),
            col("answer.state").alias("final_state"),
            "answer.output_status",
        )


def _match_submissions_to_responses(events_df: DataFrame) -> DataFrame:
    """Join each statement's earliest submission to its responses within the timeout.

    Each earliest submission is also returned with a null ``answer``, so unmatched ones are kept.
    """
    submissions_df = events_df.filter(col("submitted_at").isNotNull())
    earliest_df = summarize(
        submissions_df, STATEMENT_KEYS, submitted_at=F.min("submitted_at")
    )
    responses_df = events_df.filter(col("answer").isNotNull()).select(
        *STATEMENT_KEYS, "answer"
    )
    deadline = col("submitted_at") + make_dt_interval(
        secs=lit(STATEMENT_TIMEOUT_SECONDS)
    )
    within_timeout = col("answer.received_at").between(col("submitted_at"), deadline)
    matched_df = balanced_join(responses_df, earliest_df, STATEMENT_KEYS).filter(
        within_timeout
    )
    return matched_df.unionByName(earliest_df, allowMissingColumns=True)


@job
def stream_statement_completion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream submissions and responses to track which statements finished within the timeout."""
    completions = StatementCompletions(
        spark, resolve_output_dir(spark, "statement_completions", output)
    )
    return completions.backfill(data_dir, batch_bytes)
