"""Spark SQL and catalog jobs: views, table creation, scripts and catalog browsing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatehouse.functions import concat_text, widen
from gatehouse.operators.verbs import derive, since
from gatehouse.registry import job
from gatehouse.sources.catalog import (
    browse,
    create_database,
    create_unique_database,
    list_catalog,
    open_table,
    register_view,
    using_database,
)
from gatehouse.sources.dataset import register_dataset_table, load
from gatehouse.sources.statements import execute, query, run_script
from gatehouse.warehouse.defaults import REPORTING_START

CREATE_ACCOUNT_MONTHS_SQL = """
    CREATE TABLE IDENTIFIER(:target) USING parquet AS
    SELECT account_id, trunc(fact_date, 'month') AS fact_month,
           count(*) AS row_count, sum(units) AS units_sum
    FROM IDENTIFIER(:facts)
    GROUP BY account_id, fact_month
"""

# The fourth statement references a nonexistent table to show that a script stops on error.
BEST_SCORES_SCRIPT = (
    "CREATE TABLE kept USING parquet AS SELECT * FROM {scores} WHERE score IS NOT NULL",
    "CREATE TABLE best USING parquet AS SELECT user_id, max(score) AS score FROM kept GROUP BY 1",
    "SELECT * FROM best WHERE score > 50",
    "SELECT * FROM never_created",
    "CREATE TABLE unreached USING parquet AS SELECT * FROM best",
)

BROWSE_PREFIX = "browse_"
BROWSE_DATABASES = {
    "browse_people": ("accounts", "scores"),
    "browse_facts": ("daily_facts",),
    "browse_empty": (),
}
LISTED_DATABASES = {"people": ("accounts", "scores"), "spare_area": ()}


@job
def view_then_sql(spark: SparkSession, data_dir: str, above: int = 500) -> DataFrame:
    """Register scaled and labelled scores as a temporary view, then filter the view in SQL."""
    scaled = derive(
        load(spark, data_dir, "scores"),
        scaled_value=widen("score") * 10,
        label=concat_text("item_", col("user_id")),
    )
    register_view(scaled, "scaled_scores")
    sql = "SELECT label, scaled_value FROM scaled_scores WHERE scaled_value > :above"
    return query(spark, sql, above=above)


@job
def create_table_as_select(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Create a catalog table of monthly totals per account, failing if it already exists."""
    target = table or f"{create_unique_database(spark, 'summaries')}.account_months"
    facts_table = register_dataset_table(spark, data_dir, "daily_facts")
    execute(spark, CREATE_ACCOUNT_MONTHS_SQL, target=target, facts=facts_table)
    return open_table(spark, target)


@job
def run_sql_script(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a SQL script on the scores in a dedicated database and report on each statement."""
    scores_table = register_dataset_table(spark, data_dir, "scores")
    with using_database(spark, create_unique_database(spark, "script", output)):
        return run_script(
            spark, [sql.format(scores=scores_table) for sql in BEST_SCORES_SCRIPT]
        )


def set_up_databases(
    spark: SparkSession,
    data_dir: str,
    tables_by_db: Mapping[str, Iterable[str]] = BROWSE_DATABASES,
) -> None:
    """Create the analyst databases and register their tables. Idempotent."""
    for database, tables in tables_by_db.items():
        create_database(spark, database)
        for table in tables:
            register_dataset_table(spark, data_dir, table, database)


@job
def catalog_browse(
    spark: SparkSession, data_dir: str, cutoff: str = REPORTING_START
) -> DataFrame:
    """List the analyst databases, their tables and a view of recent facts, with their sizes."""
    set_up_databases(spark, data_dir)
    recent = since(open_table(spark, "browse_facts.daily_facts"), "fact_date", cutoff)
    register_view(recent, "browse_recent")
    return browse(spark, BROWSE_PREFIX)


@job
def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the accounts and scores, then list all catalog entries without scanning data."""
    set_up_databases(spark, data_dir, LISTED_DATABASES)
    register_view(open_table(spark, "people.scores"), "listed_scores")
    return list_catalog(spark)
