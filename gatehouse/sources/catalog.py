"""Manage databases, tables and views in the session's catalog."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from gatehouse.functions import quote
from gatehouse.plans.storage import Location
from gatehouse.plans.workspace import materialize, resolve_output_dir
from gatehouse.sources.local import collect, create_local_dataframe

LISTING_SCHEMA = "database_name string, table_name string, is_temporary boolean"
SIZES_SCHEMA = f"{LISTING_SCHEMA}, column_count int, row_count bigint"

# Each table adds a union branch to the row count plan, so limit the number of tables per plan.
_TABLES_PER_PLAN = 64


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """Lazily load a table or view by its unqualified or database-qualified name."""
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return it. Nothing is cached."""
    df.createOrReplaceTempView(quote(name))
    return df.sparkSession.table(quote(name))


def create_database(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Create a database if it does not exist, located at ``path`` or in the shared directory."""
    if not spark.catalog.databaseExists(quote(name)):
        location = str(Location(spark, resolve_output_dir(spark, "database", path)))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION :at",
            {"at": location},
        )


def create_unique_database(
    spark: SparkSession, prefix: str, path: str | None = None
) -> str:
    """Create an empty, uniquely named database and return its name."""
    name = f"{prefix}_{uuid4().hex[:12]}"
    create_database(spark, name, path)
    return name


@contextmanager
def using_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the current database within a ``with`` block and restore the previous one on exit."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote(name))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def register_parquet_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | str | None = None,
    repoint: bool = False,
) -> None:
    """Register existing Parquet files in the catalog as an external table.

    Fails if the table already exists, unless ``repoint`` is set, which updates its location to
    ``path``. No files are copied or deleted.
    """
    params = {"name": name, "at": str(Location(spark, path))}
    if repoint and spark.catalog.tableExists(name):
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :at", params)
        return
    # Another job may register the same table concurrently.
    if_not_exists = "IF NOT EXISTS" if repoint else ""
    # Without an explicit schema, the catalog would manage the partition list, which starts out
    # empty. With one, Spark runs partition discovery whenever it loads the table.
    schema = schema or spark.read.parquet(str(path)).schema
    columns = schema.toDDL() if isinstance(schema, StructType) else schema
    ddl = f"CREATE TABLE {if_not_exists} IDENTIFIER(:name) ({columns}) USING parquet LOCATION :at"
    spark.sql(ddl, params)


def databases(spark: SparkSession) -> DataFrame:
    """List the catalog's databases in a ``database_name`` column."""
    return spark.sql("SHOW DATABASES").toDF("database_name")


def tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """List a database's tables and the session's temporary views, which have a null database."""
    tables_df = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:name)",
        {"name": database or spark.catalog.currentDatabase()},
    )
    return tables_df.select(
        when(~col("isTemporary"), col("namespace")).alias("database_name"),
        col("tableName").alias("table_name"),
        col("isTemporary").alias("is_temporary"),
    )


def list_catalog(spark: SparkSession, prefix: str = "") -> DataFrame:
    """List the whole catalog, or the databases and temporary views that start with ``prefix``.

    Returns one row per table, view or empty database. No table data is read.
    """
    return create_local_dataframe(
        spark, _iter_catalog_entries(spark, prefix), LISTING_SCHEMA
    )


def browse(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Like :func:`list_catalog`, but include each table's column and row counts."""
    entries = list(_iter_catalog_entries(spark, prefix))
    sizes_df = create_local_dataframe(
        spark, [(*e, None, None) for e in entries if not e[1]], SIZES_SCHEMA
    )
    for table_count, entry in enumerate(
        (entry for entry in entries if entry[1]), start=1
    ):
        sizes_df = sizes_df.union(_get_table_size(spark, *entry))
        if table_count % _TABLES_PER_PLAN == 0:
            sizes_df = materialize(sizes_df)
    return sizes_df


def _iter_catalog_entries(spark: SparkSession, prefix: str) -> Iterator[tuple]:
    prefix = prefix.lower()
    for _, view, _ in collect(tables(spark).filter("is_temporary")):
        if view.lower().startswith(prefix):
            yield None, view.lower(), True
    for (database,) in collect(databases(spark)):
        if (name := database.strip("`").lower()).startswith(prefix):
            permanent_tables = collect(
                tables(spark, database).filter("NOT is_temporary")
            )
            yield from (
                (name, table.lower(), False) for _, table, _ in permanent_tables
            )
            if not permanent_tables:
                yield name, None, None


def _get_table_size(
    spark: SparkSession, database: str | None, name: str, is_temporary: bool
) -> DataFrame:
    df = spark.table(
        quote(name) if is_temporary else f"{quote(database)}.{quote(name)}"
    )
    metadata_cols = (lit(database).cast("string"), lit(name), lit(is_temporary))
    return df.select(*metadata_cols, lit(len(df.columns)), count("*"))
