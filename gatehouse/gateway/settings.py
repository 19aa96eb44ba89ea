"""Validate user-supplied connection settings and build session creation requests."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    when,
)

from gatehouse.functions import contains_any, is_missing, matches, widen
from gatehouse.gateway.protocol import CONNECT_TIMEOUT_SECONDS, SESSION_KIND
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.payloads import encode_json, json_object
from gatehouse.operators.verbs import derive
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.dataset import load
from gatehouse.sources.files import write_parquet

# Required settings, keyed by the error code reported when the setting is missing.
REQUIRED_SETTINGS = {
    "no_user": "user_name",
    "no_url": "master_url",
    "no_jar": "jar_path",
}

# Default values for omitted settings.
DEFAULT_SETTINGS = {
    "driver_memory": "4G",
    "executor_memory": "4G",
    "num_executors": 2,
    "executor_cores": 2,
    "queue_name": "default",
    "connect_timeout": CONNECT_TIMEOUT_SECONDS,
}

# (column, Spark property, creation request field) for each resource setting.
RESOURCE_SETTINGS = (
    ("driver_memory", "spark.driver.memory", "driverMemory"),
    ("executor_memory", "spark.executor.memory", "executorMemory"),
    ("num_executors", "spark.executor.instances", "numExecutors"),
    ("executor_cores", "spark.executor.cores", "executorCores"),
    ("queue_name", "spark.yarn.queue", "queue"),
)

# Maps a substring of the gateway URL to a Spark version; the first matching entry is used.
SPARK_VERSIONS = {"spark3": "3.0", "spark2": "2.4"}
DEFAULT_SPARK_VERSION = "3.0"
SCALA_VERSION = "2.12"

# URI scheme pattern for each helper JAR source.
ARCHIVE_SCHEMES = {"hdfs": "hdfs", "file": "file", "web": "https?"}


def setting_or_default(name: str) -> Column:
    """Return a setting's value, or its default if null."""
    return coalesce(name, lit(DEFAULT_SETTINGS[name]))


def has_required_settings() -> Column:
    """Return whether all required connection settings are present. Never null."""
    return ~reduce(or_, map(is_missing, REQUIRED_SETTINGS.values()))


def run_as() -> Column:
    """Return the user a session should run as, or null for the service account."""
    default_user = when(col("disable_proxy"), None).otherwise(col("user_name"))
    return coalesce("proxy_user", default_user)


def spark_version() -> Column:
    """Infer the Spark version from the gateway URL."""
    candidates = (
        when(contains_any("master_url", k), v) for k, v in SPARK_VERSIONS.items()
    )
    return coalesce(*candidates, lit(DEFAULT_SPARK_VERSION))


def jar_source() -> Column:
    """Classify the helper JAR's source as ``hdfs``, ``file``, ``web``, ``other`` or ``none``."""
    source = when(is_missing("jar_path"), "none")
    for name, scheme in ARCHIVE_SCHEMES.items():
        source = source.when(col("jar_path").rlike(rf"(?i)\A{scheme}://"), name)
    return source.otherwise("other")


def archive_versions() -> tuple[Column, Column]:
    """Extract both versions from ``<name>-<Spark>-<Scala>.jar``, or nulls for any other name."""
    pattern = r"-([0-9]+\.[0-9]+)-([0-9]+\.[0-9]+)\.jar\z"
    return tuple(
        nullif(regexp_extract("jar_path", pattern, n), lit("")) for n in (1, 2)
    )


def memory_mb(size: Column) -> Column:
    """Parse a memory size such as ``4G`` or ``4096m`` into megabytes, or null if invalid."""
    amount = left(size, length(size) - 1).try_cast("bigint")
    return when(matches(size, "[0-9]{1,6}[Mm]"), amount).when(
        matches(size, "[0-9]{1,6}[Gg]"), amount * 1024
    )


def check_settings(attempts: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``problems``, ``timeout_s`` and ``spark_version`` to each attempt."""
    error_codes = (
        when(is_missing(column), code) for code, column in REQUIRED_SETTINGS.items()
    )
    return derive(
        attempts,
        is_valid=has_required_settings(),
        problems=concat_ws(",", *error_codes),
        timeout_s=setting_or_default("connect_timeout"),
        spark_version=spark_version(),
    )


@job
def validate_connection_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check attempts for missing settings and write invalid ones to a quarantine directory."""
    checked = check_settings(load(spark, data_dir, "connect_attempts"))
    quarantine_dir = resolve_output_dir(spark, "invalid_settings", output)
    write_parquet(checked.filter(~col("is_valid")), quarantine_dir)
    return checked.select(
        "attempt_id", "is_valid", "problems", "timeout_s", "spark_version"
    )


def check_archives(attempts: DataFrame) -> DataFrame:
    """Check whether each attempt's helper JAR is usable on a cluster without internet access."""
    source = col("jar_source")
    jar_spark_version, jar_scala_version = archive_versions()
    verdict = (
        when(source == "none", "missing")
        .when(source == "web", "needs_internet")
        .when(source == "other", "unknown_location")
        .when(col("archive_version").isNull(), "unversioned")
        .when(col("archive_version") != col("spark_version"), "wrong_version")
        .when(col("archive_scala") != SCALA_VERSION, "wrong_scala")
        .otherwise("usable")
    )
    return attempts.select(
        "attempt_id",
        jar_source().alias("jar_source"),
        spark_version().alias("spark_version"),
        jar_spark_version.alias("archive_version"),
        jar_scala_version.alias("archive_scala"),
    ).withColumn("verdict", verdict)


@job
def helper_archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts whose helper JAR is unreachable or has a Spark or Scala version mismatch.

    The verdict is the first match among ``missing``, ``needs_internet``, ``unknown_location``,
    ``unversioned``, ``wrong_version`` and ``wrong_scala``, otherwise ``usable``.
    """
    return check_archives(load(spark, data_dir, "connect_attempts"))


def build_creation_requests(attempts: DataFrame) -> DataFrame:
    """Build the JSON session creation request for each attempt with valid settings."""
    properties = {
        key: col(column).cast("string") for column, key, _ in RESOURCE_SETTINGS
    }
    body = {
        "kind": lit(SESSION_KIND),
        "proxyUser": run_as(),
        "jars": array("jar_path"),
        "conf": json_object(properties),
    } | {field: column for column, _, field in RESOURCE_SETTINGS}
    return attempts.filter(has_required_settings()).select(
        "attempt_id", run_as().alias("run_as"), encode_json(body).alias("request_body")
    )


@job
def session_request_bodies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build session creation requests for valid attempts and write them as JSON Lines."""
    requests = build_creation_requests(load(spark, data_dir, "connect_attempts"))
    requests.select("request_body").write.text(
        resolve_output_dir(spark, "session_requests", output)
    )
    return requests


def check_queue_limits(attempts: DataFrame, queues: DataFrame) -> DataFrame:
    """Apply defaults, then add resource totals, queue limits and a ``verdict`` to each attempt."""
    executors = widen("num_executors")
    cores = widen("executor_cores")
    total_memory = memory_mb(col("driver_memory")) + executors * memory_mb(
        col("executor_memory")
    )
    has_valid_size = total_memory.isNotNull() & (executors > 0) & (cores > 0)
    with_totals = derive(
        attempts.withColumns(
            {name: setting_or_default(name) for name in DEFAULT_SETTINGS}
        ),
        total_cores=when(has_valid_size, executors * cores),
        total_memory_mb=when(has_valid_size, total_memory),
    )
    verdict = (
        when(col("total_cores").isNull(), "bad_size")
        .when(~col("queue_known"), "unknown_queue")
        .when(col("total_cores") > col("max_cores"), "too_many_cores")
        .when(col("total_memory_mb") > widen("max_memory_gb") * 1024, "too_much_memory")
        .otherwise("fits")
    )
    return with_queue_limits(with_totals, queues).withColumn("verdict", verdict)


def with_queue_limits(df: DataFrame, queues: DataFrame) -> DataFrame:
    """Left join queue limits on ``queue_name`` and add a ``queue_known`` flag."""
    known_queues = queues.withColumn("queue_known", lit(True))
    return balanced_join(df, known_queues, "queue_name", "left").fillna(
        {"queue_known": False}
    )


@job
def queue_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each attempt's memory and cores against the limits of its requested queue.

    The verdict is the first match among ``bad_size``, ``unknown_queue``, ``too_many_cores``
    and ``too_much_memory``, otherwise ``fits``. A null queue limit means unlimited.
    """
    attempts = load(spark, data_dir, "connect_attempts")
    checked = check_queue_limits(attempts, load(spark, data_dir, "cluster_queues"))
    return checked.select(
        "attempt_id", "queue_name", "total_cores", "total_memory_mb", "verdict"
    )
