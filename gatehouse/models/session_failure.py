"""Predict the probability of session failure from a connection attempt's settings alone."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, try_divide

from gatehouse.gateway.connections import sessions_per_attempt
from gatehouse.gateway.settings import (
    archive_versions,
    check_queue_limits,
    has_required_settings,
    jar_source,
    memory_mb,
    run_as,
    spark_version,
)
from gatehouse.models import linear
from gatehouse.operators.verbs import before, derive, since
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.dataset import load

_QUEUE_PROBLEMS = ("bad_size", "unknown_queue", "too_many_cores", "too_much_memory")
_UNUSUAL_SOURCES = ("file", "web", "other")


def _build_features(attempts: DataFrame, queues: DataFrame) -> DataFrame:
    checked_attempts = derive(
        check_queue_limits(attempts, queues), jar_source=jar_source()
    )
    return linear.with_features(
        checked_attempts,
        {
            **{problem: col("verdict") == problem for problem in _QUEUE_PROBLEMS},
            **{
                f"jar_{source}": col("jar_source") == source
                for source in _UNUSUAL_SOURCES
            },
            "jar_for_other_version": archive_versions()[0] != spark_version(),
            "incomplete": ~has_required_settings(),
            "runs_as_service": run_as().isNull(),
            "runs_as_other": run_as() != col("user_name"),
            "builtin_client": col("http_client") == "builtin",
            "core_share": log1p(try_divide("total_cores", "max_cores")),
            "memory_share": log1p(
                try_divide("total_memory_mb", "max_memory_gb") / 1024
            ),
            "cores": log1p("total_cores"),
            "executor_gb": log1p(memory_mb(col("executor_memory")) / 1024),
            "timeout": log1p("connect_timeout"),
        },
    )


def with_failure_label(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``did_fail``: whether any session of the attempt failed, or null if it has no sessions."""
    labels = sessions_per_attempt(sessions).select(
        "attempt_id", (col("failed_count") > 0).alias("did_fail")
    )
    return attempts.join(labels, "attempt_id", "left")


def train(attempts: DataFrame, sessions: DataFrame, queues: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the attempts that created a session."""
    labelled = with_failure_label(attempts, sessions).filter(
        col("did_fail").isNotNull()
    )
    return linear.fit(
        _build_features(labelled, queues), col("did_fail"), "binomial", penalty=20
    )


def score(model: PipelineModel, attempts: DataFrame, queues: DataFrame) -> DataFrame:
    """Predict each attempt's ``failure_risk``. Load a saved model with ``PipelineModel.load``."""
    predictions = model.transform(_build_features(attempts, queues))
    return predictions.select("attempt_id", col("prediction").alias("failure_risk"))


@job
def predict_session_failure(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-02-01",
    output: str | None = None,
) -> DataFrame:
    """Train on attempts before the cutoff date, save the model, and score all later attempts."""
    attempts = load(spark, data_dir, "connect_attempts")
    sessions = load(spark, data_dir, "session_records")
    queues = load(spark, data_dir, "cluster_queues")
    model = train(before(attempts, "started_at", cutoff), sessions, queues)
    model.save(resolve_output_dir(spark, "session_failure_model", output))
    risk_scores = score(model, since(attempts, "started_at", cutoff), queues)
    return with_failure_label(risk_scores, sessions).select(
        "attempt_id", "did_fail", "failure_risk"
    )
