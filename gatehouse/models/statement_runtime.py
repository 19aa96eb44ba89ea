"""Predict a statement's runtime from its SQL text and its session's resources."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    exp,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from gatehouse.functions import widen
from gatehouse.gateway.capacity import run_seconds, with_session_settings
from gatehouse.gateway.settings import DEFAULT_SETTINGS, memory_mb, setting_or_default
from gatehouse.models import linear
from gatehouse.operators.verbs import before, derive, since
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.dataset import load

# SQL keywords that indicate which operations a statement performs.
KEYWORDS = (
    "select",
    "create",
    "insert",
    "drop",
    "show",
    "describe",
    "view",
    "table",
    "where",
    "join",
    "group",
    "order",
    "distinct",
    "union",
    "over",
    "limit",
)

# Runtimes span orders of magnitude, so the model is trained on ln(seconds + this offset).
_MIN_RUNTIME_SECONDS = 0.01
# Cap on the predicted log runtime, so that exp() does not overflow a double.
_MAX_LOG_RUNTIME = 709.0


def _build_features(
    statements: DataFrame, sessions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Build one feature row per statement with code, dropping the raw text before any shuffle."""
    keyword_pattern = lit(rf"\b({'|'.join(KEYWORDS)})\b")
    deduplicated = (
        statements.filter(col("code_text").isNotNull())
        .select(
            "record_id",
            "session_id",
            run_seconds().alias("actual_seconds"),
            array_distinct(
                regexp_extract_all(lower("code_text"), keyword_pattern)
            ).alias("words"),
            length("code_text").alias("length"),
        )
        .distinct()
    )
    resources = attempts.select(
        "attempt_id", "num_executors", "executor_cores", "executor_memory"
    )
    default_cores = (
        DEFAULT_SETTINGS["num_executors"] * DEFAULT_SETTINGS["executor_cores"]
    )
    default_memory_mb = memory_mb(lit(DEFAULT_SETTINGS["executor_memory"]))
    # Resources are log ratios to the defaults, so an unparseable value (filled with 0) acts as the default.
    enriched = derive(
        with_session_settings(deduplicated, sessions, resources),
        cores=log(
            widen(setting_or_default("num_executors"))
            * setting_or_default("executor_cores")
            / default_cores
        ),
        memory=log(
            memory_mb(setting_or_default("executor_memory")) / default_memory_mb
        ),
    )
    keyword_flags = {keyword: array_contains("words", keyword) for keyword in KEYWORDS}
    return linear.with_features(
        enriched,
        {
            **keyword_flags,
            **{
                f"{keyword}_cores": when(flag, col("cores"))
                for keyword, flag in keyword_flags.items()
            },
            "cores": col("cores"),
            "memory": col("memory"),
            "length": log1p("length"),
        },
    )


def train(
    statements: DataFrame, sessions: DataFrame, attempts: DataFrame
) -> PipelineModel:
    """Fit a ridge regression to the logarithm of the known runtimes."""
    training_df = _build_features(statements, sessions, attempts).filter(
        col("actual_seconds").isNotNull()
    )
    return linear.fit(
        training_df,
        log(col("actual_seconds") + _MIN_RUNTIME_SECONDS),
        "gaussian",
        penalty=5,
    )


def score(
    model: PipelineModel,
    statements: DataFrame,
    sessions: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Return each statement's predicted runtime, along with its actual runtime where known."""
    log_runtime = least("prediction", lit(_MAX_LOG_RUNTIME))
    seconds = greatest(exp(log_runtime) - _MIN_RUNTIME_SECONDS, lit(0.0))
    predictions = model.transform(_build_features(statements, sessions, attempts))
    return predictions.select(
        "record_id", "actual_seconds", seconds.alias("predicted_seconds")
    )


@job
def predict_statement_runtime(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-02-01",
    output: str | None = None,
) -> DataFrame:
    """Train on statements before the cutoff date, save the model, and score all later statements."""
    statements = load(spark, data_dir, "statement_records")
    sessions = load(spark, data_dir, "session_records")
    attempts = load(spark, data_dir, "connect_attempts")
    model = train(before(statements, "submitted_at", cutoff), sessions, attempts)
    model.save(resolve_output_dir(spark, "statement_runtime_model", output))
    return score(model, since(statements, "submitted_at", cutoff), sessions, attempts)
