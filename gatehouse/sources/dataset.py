"""Input tables for the jobs, each a file or directory at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from gatehouse.plans.storage import Location
from gatehouse.sources.catalog import register_parquet_table, create_database
from gatehouse.sources.files import read_parquet
from gatehouse.sources.local import create_local_dataframe

SCHEMAS = {
    "accounts": "account_id bigint, user_name string, team string",
    "scores": "user_id bigint, score int, scored_on string",
    "daily_facts": """
        fact_id bigint, revision int, fact_date date, group_key string, measure double,
        units smallint, extra string, account_id bigint, loaded_at timestamp_ntz""",
    "csv_lines": "file_id bigint, line_no int, line_text string",
    "cluster_queues": "queue_name string, max_cores int, max_memory_gb int",
    "connect_attempts": """
        attempt_id bigint, account_id bigint, started_at timestamp_ntz, user_name string,
        master_url string, jar_path string, driver_memory string, executor_memory string,
        num_executors int, executor_cores int, queue_name string, connect_timeout int,
        proxy_user string, disable_proxy boolean, http_client string""",
    "session_records": """
        session_id bigint, attempt_id bigint, state string, kind string, proxy_user string,
        owner_name string, app_id string, app_info map<string, string>, log_lines array<string>,
        created_at timestamp_ntz, seen_at timestamp_ntz""",
    "statement_records": """
        record_id bigint, session_id bigint, statement_no bigint, code_text string, state string,
        stmt_output struct<
            status string, evalue string, traceback array<string>, mime_data map<string, string>>,
        submitted_at timestamp_ntz, completed_at timestamp_ntz""",
    "gateway_responses": """
        response_id bigint, attempt_id bigint, account_id bigint, received_at timestamp_ntz,
        logged_at timestamp_ntz, http_method string, url_path string, http_status int,
        elapsed_ms int, body string""",
    "app_logs": "app_id string, container_no int, line_no int, line_text string",
    "file_requests": """
        request_id bigint, install_id bigint, account_id bigint, received_at timestamp_ntz,
        operation string, file_path string, http_status int, exit_code int, redirect_url string,
        archive_bytes bigint, body string""",
}

UNDECLARED_TABLES = ("customer", "events", "nation", "orders")

_PARSERS_PER_SPLIT = 4


class DataFile(NamedTuple):
    """Metadata for one data file. Rewriting a file changes its size or modification time."""

    path: str
    size: int
    modified_ms: int


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table lazily, skipping schema inference if it has a declared schema."""
    return read_parquet(spark, table_path(data_dir, table), schema=SCHEMAS.get(table))


def list_data_files(spark: SparkSession, data_dir: str, table: str) -> list[DataFile]:
    """List a table's current data files using Spark's file listing, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(table_path(data_dir, table))
    metadata_df = files_df.select("path", "length", unix_millis("modificationTime"))
    return sorted(map(DataFile._make, metadata_df.collect()))


def load_files(
    spark: SparkSession, data_dir: str, table: str, files: Sequence[DataFile]
) -> DataFrame:
    """Like :func:`load`, but read only the given files."""
    if not files:
        return create_local_dataframe(spark, [], SCHEMAS[table])
    schema = StructType.fromDDL(SCHEMAS[table])
    root = Location(spark, table_path(data_dir, table))
    options = {"basePath": str(root)} if root.is_folder() else {}
    df = spark.read.load([file.path for file in files], "parquet", schema, **options)
    return df.select(*schema.names)


def load_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like :func:`load`, for CPU-bound work that costs far more per row than the read.

    A table with too few input splits to use half the cores is repartitioned to increase
    parallelism. Large tables are never shuffled here.
    """
    df = load(spark, data_dir, table)
    num_splits = df.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < 2 * num_splits < num_cores:
        return df
    return df.repartition(min(num_cores, num_splits * _PARSERS_PER_SPLIT))


def query_tables(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run SQL against a data directory, registering each referenced table as a temporary view."""
    for table in {*SCHEMAS, *UNDECLARED_TABLES}.intersection(re.findall(r"\w+", query)):
        load(spark, data_dir, table).createOrReplaceTempView(table)
    return spark.sql(query)


def ensure_dataset_database(spark: SparkSession, data_dir: str) -> str:
    """Create the catalog database for a data directory if needed and return its name."""
    name = "dataset_" + hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
    create_database(spark, name)
    return name


def register_dataset_table(
    spark: SparkSession, data_dir: str, table: str, database: str | None = None
) -> str:
    """Register a table in the catalog without copying its data, and return its qualified name."""
    name = f"{database or ensure_dataset_database(spark, data_dir)}.{table}"
    register_parquet_table(
        spark, name, table_path(data_dir, table), SCHEMAS.get(table), repoint=True
    )
    return name
