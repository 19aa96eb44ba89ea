"""Catalog table usage and lineage, extracted from users' SQL statements.

Extraction uses regular expressions rather than a SQL parser. A table reference is a
whitespace-delimited ``database.table`` token after one of a few keywords, matched
case-insensitively. Quotes and comments get no special treatment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
)

from gatehouse.gateway.protocol import FINISHED_STATE
from gatehouse.operators.graphs import connected_components, shortest_path_lengths
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.verbs import rename, summarize
from gatehouse.registry import job
from gatehouse.sources.dataset import load

_TABLE_PATTERN = r"(\w++\.\w++)(?!\S)"
_TABLE_READ_PATTERN = rf"(?<!\S)(?:from|join)\s++{_TABLE_PATTERN}"
_CREATE_TABLE_PATTERN = (
    rf"\A\s*+create\s++table\s++(?:if\s++not\s++exists\s++)?{_TABLE_PATTERN}"
)


def _tables_read() -> Column:
    return array_distinct(
        regexp_extract_all(lower("code_text"), lit(_TABLE_READ_PATTERN))
    )


def count_table_reads(statements: DataFrame) -> DataFrame:
    """Return statement, session and error counts and the latest read time for each table read."""
    reads = statements.select(
        "record_id",
        "session_id",
        "submitted_at",
        (col("stmt_output.status") == "error").alias("failed"),
        explode(_tables_read()).alias("table_name"),
    )
    return summarize(
        reads.distinct(),
        "table_name",
        statement_count=count("*"),
        session_count=count_distinct("session_id"),
        error_count=count_if("failed"),
        last_read_at=F.max("submitted_at"),
    )


@job
def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report read and error counts for each table queried by users' SQL."""
    return count_table_reads(load(spark, data_dir, "statement_records"))


def build_lineage_edges(statements: DataFrame) -> DataFrame:
    """Build edges from each successfully created table (``source``) to its inputs (``target``)."""
    succeeded = (col("state") == FINISHED_STATE) & (col("stmt_output.status") == "ok")
    created_table = regexp_extract(lower("code_text"), _CREATE_TABLE_PATTERN, 1)
    creates = statements.filter(succeeded & (created_table != ""))
    return creates.select(
        created_table.alias("source"), explode(_tables_read()).alias("target")
    )


def upstream_tables(statements: DataFrame) -> DataFrame:
    """Return all upstream tables of each created table, with the shortest path length to each."""
    paths = shortest_path_lengths(build_lineage_edges(statements))
    return rename(paths, table_name="source", upstream_name="target")


@job
def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the direct and transitive upstream dependencies of each created table.

    Filter on ``upstream_name`` to find every table downstream of a bad source. A table created
    more than once includes the sources of every version, and the graph may contain cycles.
    """
    return upstream_tables(load(spark, data_dir, "statement_records"))


def related_tables(statements: DataFrame) -> DataFrame:
    """Label each linked table with its connected component's minimum table name and size."""
    components = connected_components(build_lineage_edges(statements))
    members = rename(components, table_name="node", group_name="root")
    sizes = summarize(members, "group_name", group_size=count("*"))
    return balanced_join(members, sizes, "group_name")


@job
def table_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables connected by lineage so they can be migrated or retired together."""
    return related_tables(load(spark, data_dir, "statement_records"))
