"""Save validated rows as a table and route rejected rows to a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from gatehouse.plans.storage import Location
from gatehouse.sources.catalog import register_parquet_table


def save_with_quarantine(
    df: DataFrame,
    rejected: Column,
    table: str,
    folder: str,
    evidence: Sequence[str] = (),
) -> DataFrame:
    """Save rows to ``table``, or to ``<table>_quarantine`` where ``rejected`` is true.

    Both tables are written under ``folder`` in a single pass, so validation runs only once. The
    ``evidence`` columns, such as the raw input line, appear only in the quarantine table. Returns
    the union of both tables.
    """
    spark = df.sparkSession
    quarantine_table = f"{table}_quarantine"
    for name in (table, quarantine_table):
        if spark.catalog.tableExists(name):
            raise ValueError(f"table {name} already exists")

    routed_df = df.withColumn(
        "route", when(rejected, "quarantine").otherwise("accepted")
    )
    routed_df.write.partitionBy("route").parquet(str(folder))
    for name, route, schema in (
        (table, "accepted", df.drop(*evidence).schema),
        (quarantine_table, "quarantine", df.schema),
    ):
        location = Location(spark, f"{folder}/route={route}")
        location.make_folder()
        register_parquet_table(spark, name, str(location), schema)
    return spark.table(quarantine_table).unionByName(
        spark.table(table), allowMissingColumns=True
    )
