"""Derive requests, outcomes, results, errors and transcripts from stored statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    try_element_at,
    when,
)

from gatehouse.functions import mask_digits
from gatehouse.gateway.protocol import is_pending, session_path, terminal_outcome
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.payloads import encode_json
from gatehouse.operators.verbs import summarize
from gatehouse.operators.windows import SplitWindow, running_sum
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.dataset import load
from gatehouse.sources.files import write_parquet

PLAIN_TEXT = "text/plain"


def outcome() -> Column:
    """Classify a statement as ``rejected``, ``pending``, ``bad_state``, ``error`` or ``ok``."""
    state = F.col("state")
    output = F.col("stmt_output")
    return (
        when(F.col("statement_no").isNull(), "rejected")
        .when(is_pending(state, output.isNotNull()), "pending")
        .otherwise(terminal_outcome(state, output["status"]))
    )


def _plain_text_result() -> Column:
    return try_element_at("stmt_output.mime_data", lit(PLAIN_TEXT))


def build_submission_requests(statements: DataFrame) -> DataFrame:
    """Build the URL path and JSON body needed to resubmit each statement."""
    with_code = statements.filter(F.col("code_text").isNotNull())
    return (
        with_code.select("record_id", "session_id", "code_text")
        .distinct()
        .select(
            "record_id",
            session_path("session_id", "/statements").alias("url_path"),
            encode_json({"code": "code_text"}).alias("request_body"),
        )
    )


@job
def statement_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each statement as a submission request so it can be replayed."""
    return build_submission_requests(load(spark, data_dir, "statement_records"))


def classify_statements(statements: DataFrame) -> DataFrame:
    """Return each statement's outcome and message, plus its JSON record if an error has no text."""
    outcome_col = F.col("outcome")
    output = F.col("stmt_output")
    is_error = outcome_col == "error"
    message = (
        when(outcome_col == "bad_state", F.col("state"))
        .when(is_error, output["evalue"])
        .when(outcome_col == "ok", _plain_text_result())
    )
    record_json = to_json(
        struct("statement_no", "state", output), {"ignoreNullFields": "false"}
    )
    return (
        statements.withColumn("outcome", outcome())
        .select(
            "record_id",
            "session_id",
            "outcome",
            message.alias("message"),
            when(is_error, concat_ws("", output["traceback"])).alias("traceback_text"),
            when(is_error & output["evalue"].isNull(), record_json).alias(
                "record_json"
            ),
        )
        .distinct()
    )


@job
def statement_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every stored statement and extract its message.

    The message is the plain-text result for ``ok``, the error text for ``error`` and the state for
    ``bad_state``. It is null for ``pending`` and ``rejected`` statements.
    """
    return classify_statements(load(spark, data_dir, "statement_records"))


def server_errors(statements: DataFrame) -> DataFrame:
    """Return statements in state ``error``, with their error text and multiline traceback."""
    return (
        statements.filter(F.col("state") == "error")
        .select(
            "record_id",
            "session_id",
            "statement_no",
            F.col("stmt_output").isNotNull().alias("has_output"),
            F.col("stmt_output.evalue").alias("error_text"),
            array_join("stmt_output.traceback", "\n").alias("traceback_text"),
        )
        .distinct()
    )


@job
def statement_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statements whose server-side state is ``error``."""
    return server_errors(load(spark, data_dir, "statement_records"))


def results_by_type(statements: DataFrame) -> DataFrame:
    """Explode each successful statement's result into one row per MIME type."""
    entries = statements.filter(outcome() == "ok").select(
        "record_id",
        "session_id",
        explode("stmt_output.mime_data").alias("mime_type", "text"),
    )
    return entries.distinct().select(
        "record_id",
        "mime_type",
        "session_id",
        F.col("text").alias("result_text"),
        length("text").alias("char_count"),
    )


@job
def statement_result_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of successful statements, one row per MIME type."""
    return results_by_type(load(spark, data_dir, "statement_records"))


def transcripts(statements: DataFrame) -> DataFrame:
    """Return each session's code and plain-text results, numbered from 1 in submission order."""
    text_cols = {
        "code": F.col("code_text"),
        "output": when(outcome() == "ok", _plain_text_result()),
    }
    records = statements.select(
        "session_id",
        "submitted_at",
        "record_id",
        *(col.alias(kind) for kind, col in text_cols.items()),
    ).distinct()
    entry_count = sum(F.col(kind).isNotNull().cast("int") for kind in text_cols)
    entry_structs = (
        struct(lit(kind).alias("kind"), F.col(kind).alias("text")) for kind in text_cols
    )
    entries = F.filter(array(*entry_structs), lambda entry: entry["text"].isNotNull())
    window = SplitWindow.fit(statements, "session_id", ["submitted_at", "record_id"])
    return (
        window.apply(records, entries_so_far=running_sum(entry_count))
        .select(
            "session_id",
            "record_id",
            (F.col("entries_so_far") - entry_count).alias("entries_before"),
            posexplode(entries).alias("index", "entry"),
        )
        .select(
            "session_id",
            (F.col("entries_before") + F.col("index") + 1).alias("entry_no"),
            "record_id",
            F.col("entry.kind").alias("entry_kind"),
            F.col("entry.text").alias("entry_text"),
        )
    )


@job
def session_transcript(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and save each session's transcript of submitted code and plain-text output."""
    entries = transcripts(load(spark, data_dir, "statement_records"))
    return write_parquet(entries, resolve_output_dir(spark, "transcripts", output))


def rank_errors(statements: DataFrame) -> DataFrame:
    """Group errors by message with digits masked and rank by frequency; ties share a rank.

    To avoid a global sort of the patterns, ranks are computed from a histogram of their counts.
    For n errors there are fewer than ``sqrt(2n)`` distinct counts, which a single task can rank.
    """
    errors = statements.filter(F.col("stmt_output.status") == "error").select(
        "record_id",
        "session_id",
        "submitted_at",
        mask_digits("stmt_output.evalue").alias("error_pattern"),
    )
    patterns = summarize(
        errors.distinct(),
        "error_pattern",
        error_count=count("*"),
        session_count=count_distinct("session_id"),
        first_at=F.min("submitted_at"),
        last_at=F.max("submitted_at"),
    )
    cumulative_count = F.sum("tied").over(Window.orderBy(desc("error_count")))
    ranks = summarize(patterns, "error_count", tied=count("*")).select(
        "error_count", (cumulative_count - F.col("tied") + 1).alias("rank_no")
    )
    return balanced_join(patterns, ranks, "error_count").select(
        "error_pattern",
        "rank_no",
        "error_count",
        "session_count",
        "first_at",
        "last_at",
    )


@job
def statement_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank statement errors by frequency, grouping messages that differ only in their numbers."""
    return rank_errors(load(spark, data_dir, "statement_records"))
