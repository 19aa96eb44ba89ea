"""Short example jobs, each running one basic operation over a whole table.

They demonstrate the library and serve as smoke tests for a new cluster: when a report fails
there, the recipe that also fails identifies the broken operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp, desc, rand

from gatehouse.functions import bucket, concat_text, widen
from gatehouse.operators.joins import left_join
from gatehouse.operators.payloads import decode_json, encode_json
from gatehouse.operators.verbs import arrange, derive, rename, since, summarize, top
from gatehouse.plans.workspace import resolve_output_dir, new_scratch_dir
from gatehouse.registry import job
from gatehouse.sources.catalog import (
    browse,
    create_unique_database,
    list_catalog,
    open_table,
    register_view,
)
from gatehouse.sources.dataset import register_dataset_table, load, table_path
from gatehouse.sources.files import read_csv, read_parquet, write_csv, write_parquet
from gatehouse.sources.local import collect, create_local_dataframe, sequence
from gatehouse.sources.statements import execute, query
from gatehouse.warehouse.defaults import REPORTING_START
from gatehouse.warehouse.sql_work import set_up_databases

# Sources, SQL and the catalog


@job
def source_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the IDs 1 to n on the cluster, where n is the number of fact rows."""
    return sequence(spark, load(spark, data_dir, "daily_facts").count())


@job
def source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts table from the catalog by name."""
    return open_table(spark, register_dataset_table(spark, data_dir, "accounts"))


@job
def source_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores from Parquet using the file schema and register them under a table name."""
    return read_parquet(spark, table_path(data_dir, "scores"), name="parquet_scores")


@job
def source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a CSV copy of the accounts and register it under a table name."""
    accounts = load(spark, data_dir, "accounts")
    path = new_scratch_dir(spark)
    write_csv(accounts, path)
    return read_csv(spark, path, "csv_accounts", accounts.schema, multi_line=True)


@job
def sql_query(spark: SparkSession, data_dir: str, above: float = 500.0) -> DataFrame:
    """Filter the facts by measure in SQL, binding the table name and threshold as parameters."""
    sql = "SELECT fact_id, group_key, measure FROM IDENTIFIER(:facts) WHERE measure > :above"
    return query(
        spark,
        sql,
        facts=register_dataset_table(spark, data_dir, "daily_facts"),
        above=above,
    )


@job
def sql_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the session responds and can count the facts, using a SELECT without FROM."""
    sql = "SELECT 'ready' AS message, (SELECT count(*) FROM IDENTIFIER(:facts)) AS fact_rows"
    return query(
        spark, sql, facts=register_dataset_table(spark, data_dir, "daily_facts")
    )


@job
def sql_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of fact corrections with CREATE TABLE AS SELECT."""
    target = f"{create_unique_database(spark, 'recipes')}.corrections"
    sql = """
        CREATE TABLE IDENTIFIER(:target) USING parquet AS
        SELECT fact_id, revision, measure FROM IDENTIFIER(:facts) WHERE revision > 1"""
    execute(
        spark,
        sql,
        target=target,
        facts=register_dataset_table(spark, data_dir, "daily_facts"),
    )
    return open_table(spark, target)


@job
def catalog_databases(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """List databases with their table counts, optionally filtered by name prefix."""
    set_up_databases(spark, data_dir)
    listing = list_catalog(spark, prefix).filter(col("database_name").isNotNull())
    return summarize(listing, "database_name", table_count=count("table_name"))


@job
def catalog_tables(
    spark: SparkSession, data_dir: str, database: str = "browse_people"
) -> DataFrame:
    """List the tables in a database with their column and row counts."""
    set_up_databases(spark, data_dir)
    listing = browse(spark, database).filter(col("database_name") == database)
    return listing.select("table_name", "column_count", "row_count")


@job
def temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each user's best score as a temporary view and count users per score in SQL."""
    best_scores = summarize(
        load(spark, data_dir, "scores"), "user_id", best_score=F.max("score")
    )
    register_view(best_scores, "best_scores")
    return query(
        spark, "SELECT best_score, count(*) AS user_count FROM best_scores GROUP BY 1"
    )


# Sinks


@job
def sink_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the connection attempts as Parquet and read them back."""
    attempts = load(spark, data_dir, "connect_attempts")
    return write_parquet(attempts, resolve_output_dir(spark, "sink_parquet", output))


@job
def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the application log lines as CSV and read them back."""
    lines = load(spark, data_dir, "app_logs")
    path = resolve_output_dir(spark, "sink_csv", output)
    write_csv(lines, path)
    return read_csv(spark, path, schema=lines.schema, multi_line=True)


@job
def sink_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts per day on the cluster and collect only the counts to the driver."""
    daily_counts = summarize(
        load(spark, data_dir, "daily_facts"), "fact_date", total=count("*")
    )
    return create_local_dataframe(
        spark, collect(daily_counts), "fact_date date, total bigint"
    )


# Columns and filters


@job
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and reorder two columns of the fact table."""
    return load(spark, data_dir, "daily_facts").select("group_key", "fact_id")


@job
def project_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a column and derive another from its new value, using SQL expressions."""
    facts = load(spark, data_dir, "daily_facts").select("fact_id", "units")
    return derive(facts, units="bigint(units) + 1", doubled="units * 2")


@job
def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the accounts key from ``account_id`` to ``user_id`` to match the scores table."""
    return rename(load(spark, data_dir, "accounts"), user_id="account_id")


@job
def project_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select every column of the connection attempts in SQL."""
    attempts_table = register_dataset_table(spark, data_dir, "connect_attempts")
    return query(spark, "SELECT * FROM IDENTIFIER(:attempts)", attempts=attempts_table)


@job
def filter_rows(spark: SparkSession, data_dir: str, max_units: int = 20) -> DataFrame:
    """Filter to facts with at most ``max_units`` units."""
    facts = load(spark, data_dir, "daily_facts")
    return facts.filter(col("units") <= max_units).select("fact_id", "units")


@job
def filter_date(
    spark: SparkSession, data_dir: str, cutoff: str = REPORTING_START
) -> DataFrame:
    """Filter to scores whose date, stored as a string, is on or after the cutoff."""
    return since(load(spark, data_dir, "scores"), "scored_on", cutoff)


@job
def predicate_compare(spark: SparkSession, data_dir: str, mark: int = 50) -> DataFrame:
    """Compare each score with a threshold using ``==``, ``<=``, ``>`` and ``>=``."""
    score = col("score")
    scores = load(spark, data_dir, "scores").select("user_id", score)
    return derive(
        scores, eq=score == mark, le=score <= mark, gt=score > mark, ge=score >= mark
    )


# Joins and aggregates


@job
def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each score to its user's team, keeping scores with no matching account."""
    scores = load(spark, data_dir, "scores").select("user_id", "score")
    teams = load(spark, data_dir, "accounts").select("account_id", "team")
    return left_join(scores, teams, {"user_id": "account_id"}, many_matches=False)


@job
def agg_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact count and mean measure, grouped by a source column and a derived column."""
    facts = derive(
        load(spark, data_dir, "daily_facts"), is_correction=col("revision") > 1
    )
    keys = ["fact_date", "is_correction"]
    return summarize(facts, keys, total=count("*"), mean_value=avg("measure"))


@job
def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts per team."""
    return summarize(
        load(spark, data_dir, "accounts"), "team", account_count=count("*")
    )


@job
def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units per group, ignoring nulls."""
    return summarize(
        load(spark, data_dir, "daily_facts"), "group_key", units_sum=F.sum("units")
    )


@job
def agg_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per user, ignoring nulls."""
    return summarize(
        load(spark, data_dir, "scores"), "user_id", mean_score=avg("score")
    )


@job
def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum measure per group, ignoring nulls."""
    return summarize(
        load(spark, data_dir, "daily_facts"), "group_key", lowest=F.min("measure")
    )


@job
def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum measure per group, ignoring nulls."""
    return summarize(
        load(spark, data_dir, "daily_facts"), "group_key", highest=F.max("measure")
    )


# Sorting and limits


@job
def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all scores in ascending order, nulls first."""
    scores = load(spark, data_dir, "scores").select("user_id", "score")
    return arrange(scores, "score", split_ties=True)


@job
def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts per account and sort by count in descending order."""
    totals = summarize(
        load(spark, data_dir, "daily_facts"), "account_id", total=count("*")
    )
    return arrange(totals, desc("total"), "account_id")


@job
def limit_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the most recent connection attempts."""
    attempts = load(spark, data_dir, "connect_attempts").select(
        "attempt_id", "started_at"
    )
    return top(attempts, rows, desc("started_at"), "attempt_id")


# Scalar functions


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scores").select("user_id", "score")


@job
def math_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each score by itself and by a constant, avoiding 32-bit overflow."""
    score = widen("score")
    return derive(
        _load_scores(spark, data_dir), squared=score * score, tenfold=score * 10
    )


@job
def math_subtract(spark: SparkSession, data_dir: str, mark: int = 50) -> DataFrame:
    """Subtract a threshold from each score."""
    return derive(_load_scores(spark, data_dir), margin=widen("score") - mark)


@job
def math_modulo(spark: SparkSession, data_dir: str, buckets: int = 5) -> DataFrame:
    """Assign each score, including negative values, to a bucket using modulo."""
    return derive(_load_scores(spark, data_dir), bucket=bucket("score", buckets))


@job
def math_abs(spark: SparkSession, data_dir: str, mark: int = 50) -> DataFrame:
    """Compute the absolute difference between each score and a threshold."""
    return derive(_load_scores(spark, data_dir), distance=F.abs(widen("score") - mark))


@job
def math_random(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """Add a column of uniform random values in [0, 1) to the scores."""
    return derive(_load_scores(spark, data_dir), draw=rand(seed))


@job
def string_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account by concatenating its team and numeric ID."""
    accounts = load(spark, data_dir, "accounts").select("account_id", "team")
    return derive(accounts, label=concat_text(col("team"), "/user_", col("account_id")))


@job
def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each fact ID to a string."""
    facts = load(spark, data_dir, "daily_facts").select("fact_id")
    return derive(facts, id_text=col("fact_id").cast("string"))


@job
def time_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the query timestamp, which is the same for every row, to the scores."""
    return derive(_load_scores(spark, data_dir), queried_at=current_timestamp())


# JSON


@job
def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer ``k`` from each event's JSON properties, flagging invalid payloads."""
    decoded = decode_json(load(spark, data_dir, "events"), "props", "k bigint")
    return decoded.select("event_id", "record.k", "decode_status")


@job
def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each account as a JSON object."""
    body = encode_json({"user": "user_name", "team": "team"})
    return load(spark, data_dir, "accounts").select("account_id", body.alias("body"))
