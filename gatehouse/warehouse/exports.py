"""Fact table exports. Each job builds its result by reading back the files it wrote."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from gatehouse.operators.verbs import before, since
from gatehouse.plans.workspace import resolve_output_dir
from gatehouse.registry import job
from gatehouse.sources.dataset import load
from gatehouse.sources.files import read_csv, read_parquet, write_csv, write_parquet
from gatehouse.sources.local import create_local_dataframe
from gatehouse.sources.sorted_files import read_sorted, write_sorted
from gatehouse.warehouse.defaults import REPORTING_START

WRITE_REPORT_SCHEMA = "step_no int, outcome string, row_count bigint, units_sum bigint"


@job
def export_parquet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Export the fact table to Parquet."""
    facts = load(spark, data_dir, "daily_facts")
    return write_parquet(
        facts, resolve_output_dir(spark, "export_parquet", output), mode
    )


@job
def export_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Export the fact table to CSV, preserving line breaks, quotes, whitespace and nulls."""
    facts = load(spark, data_dir, "daily_facts")
    path = resolve_output_dir(spark, "export_csv", output)
    write_csv(facts, path, mode)
    return read_csv(spark, path, schema=facts.schema, multi_line=True)


@job
def sort_whole_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export facts sorted by group and descending measure, and number the rows in that order."""
    facts = load(spark, data_dir, "daily_facts")
    path = resolve_output_dir(spark, "sort_whole_table", output)
    write_sorted(facts, path, "group_key", desc("measure"), "fact_id", "revision")
    numbered = read_sorted(spark, path, "sort_no", facts.schema)
    return numbered.select("sort_no", "group_key", "measure", "fact_id", "revision")


def try_export(df: DataFrame, path: str, mode: str | None = None) -> bool:
    """Write Parquet; return False without writing if the path exists and no save mode is set."""
    try:
        write_parquet(df, path, mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return False
    return True


@job
def export_write_modes(
    spark: SparkSession, data_dir: str, cutoff: str = REPORTING_START
) -> DataFrame:
    """Export old and new facts to one path in each save mode, reporting totals after each write."""
    facts = load(spark, data_dir, "daily_facts")
    old_facts = before(facts, "loaded_at", cutoff)
    new_facts = since(facts, "loaded_at", cutoff)
    path = resolve_output_dir(spark, "export_write_modes")
    writes = (
        (old_facts, None),
        (new_facts, None),
        (new_facts, "overwrite"),
        (old_facts, "append"),
    )
    report = []
    for step_no, (df, mode) in enumerate(writes, start=1):
        outcome = "written" if try_export(df, path, mode) else "refused"
        totals = read_parquet(spark, path, schema=facts.schema).agg(
            count("*"), F.sum("units")
        )
        report.append((step_no, outcome, *totals.first()))
    return create_local_dataframe(spark, report, WRITE_REPORT_SCHEMA)
