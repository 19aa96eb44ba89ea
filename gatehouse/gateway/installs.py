"""Helper archive installations, reconstructed from cluster file system requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from gatehouse.functions import is_missing
from gatehouse.operators.payloads import decode_json
from gatehouse.operators.verbs import derive, summarize
from gatehouse.registry import job
from gatehouse.sources.dataset import load

# Installer steps, in their usual order, mapped to their file system operations.
INSTALL_OPERATIONS = {
    "folder": "MKDIRS",
    "create": "CREATE",
    "upload": "UPLOAD",
    "check": "GETFILESTATUS",
}


def trace_installs(requests: DataFrame) -> DataFrame:
    """Return one row per installation, classified by its latest request for each operation.

    Fields are extracted from bodies before the shuffle and the rest is aggregation, so a skewed
    install id (such as a watchdog's) sends only a few partial aggregates to its final task.
    """
    decoded = decode_json(
        requests.filter(col("install_id").isNotNull()),
        "body",
        "boolean boolean, FileStatus struct<length bigint>",
    )
    request = struct(
        struct("received_at", "request_id").alias("place"),
        "account_id",
        "http_status",
        "exit_code",
        "archive_bytes",
        is_missing("redirect_url").alias("lacks_redirect"),
        col("record.boolean").alias("confirmed"),
        col("record.FileStatus.length").alias("stored_bytes"),
    )
    deduped = decoded.select(
        "install_id", "operation", request.alias("request")
    ).distinct()
    installs = summarize(
        deduped,
        "install_id",
        request_count=count("*"),
        first=F.min("request"),
        **{
            step: F.max(when(col("operation") == operation, col("request")))
            for step, operation in INSTALL_OPERATIONS.items()
        },
    )
    return derive(installs, outcome=_install_outcome(), hint=_failure_hint()).select(
        "install_id",
        "first.account_id",
        col("first.place.received_at").alias("started_at"),
        "request_count",
        col("folder.confirmed").eqNullSafe(True).alias("folder_ok"),
        "outcome",
        "hint",
    )


def _install_outcome() -> Column:
    def is_after(step: str, previous_step: str) -> Column:
        return (col(f"{step}.place") > col(f"{previous_step}.place")).eqNullSafe(True)

    return (
        when(col("create.lacks_redirect"), "no_redirect")
        .when(~is_after("upload", "create"), "unfinished")
        .when(col("upload.exit_code") != 0, "upload_failed")
        .when(~is_after("check", "upload"), "unchecked")
        .when(col("check.stored_bytes") == col("upload.archive_bytes"), "verified")
        .otherwise("unconfirmed")
    )


def _failure_hint() -> Column:
    def get_status_hint(step: str) -> Column:
        status = col(f"{step}.http_status")
        return (
            when(status == 403, "credentials")
            .when(status == 404, "address")
            .when(status.isNull(), "unreachable")
        )

    outcome = col("outcome")
    return when(outcome == "no_redirect", get_status_hint("create")).when(
        outcome == "upload_failed", get_status_hint("upload")
    )


@job
def archive_install_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each installation of the helper archive and detect silent upload failures.

    The transfer tool reports success regardless of HTTP status, so an upload is ``verified`` only
    if a later status check finds a file of the expected size. Otherwise it is ``unconfirmed`` or
    ``unchecked``. An installation that stopped earlier is ``unfinished``, ``no_redirect`` or
    ``upload_failed``; for the last two, ``hint`` gives the likely cause.
    """
    return trace_installs(load(spark, data_dir, "file_requests"))
