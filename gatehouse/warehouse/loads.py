"""Persisted tables maintained through incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, xxhash64, year

from gatehouse.operators.verbs import before, last_per_key, since, summarize
from gatehouse.plans.workspace import resolve_output_dir, new_scratch_dir
from gatehouse.registry import job
from gatehouse.sources.dataset import SCHEMAS, list_data_files, load, load_files
from gatehouse.sources.files import read_parquet
from gatehouse.sources.local import collect
from gatehouse.sources.stored import LoadId, StoredTable, UpsertTable

# Additive partial aggregates for computing a count and a mean.
TALLY_SCHEMA = "total bigint, measured bigint, measure_sum double"


def current_facts(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that keeps the latest revision of each fact, regardless of load order."""

    def get_latest_revisions(rows: DataFrame) -> DataFrame:
        return last_per_key(rows, "fact_id", "revision")

    return UpsertTable(
        spark, path, SCHEMAS["daily_facts"], "fact_id", get_latest_revisions
    )


def iter_monthly_loads(
    facts: DataFrame, merged_ids: set[LoadId]
) -> Iterator[tuple[LoadId, DataFrame]]:
    """Yield one batch of facts per load month, oldest first, skipping those in ``merged_ids``.

    Each load ID includes a checksum of its fact revisions, so a batch is skipped only if the same
    revisions were already merged. A single pass partitions the facts into all pending batches.
    """
    with_month = facts.withColumn(
        "month", year("loaded_at") * 100 + F.month("loaded_at")
    )
    checksum = F.sum(xxhash64("fact_id", "revision").cast("decimal(28)"))
    checksums = sorted(collect(with_month.groupBy("month").agg(checksum)))
    load_ids = {
        month: LoadId(f"month {month} with checksum {total}")
        for month, total in checksums
    }
    pending = {
        month: load_id
        for month, load_id in load_ids.items()
        if load_id not in merged_ids
    }
    if not pending:
        return
    staging_dir = new_scratch_dir(facts.sparkSession)
    pending_facts = with_month.filter(col("month").isin(*pending)).hint(
        "rebalance", "month"
    )
    pending_facts.write.partitionBy("month").parquet(staging_dir)
    for month, load_id in pending.items():
        path = f"{staging_dir}/month={month}"
        yield load_id, read_parquet(facts.sparkSession, path, schema=facts.schema)


@job
def facts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each monthly load into the current facts table.

    A rerun with the same ``output`` merges only the loads that are new or changed. Its
    ``data_dir`` may contain either the full fact table or only new facts.
    """
    table = current_facts(spark, resolve_output_dir(spark, "current_facts", output))
    for load_id, batch in iter_monthly_loads(
        load(spark, data_dir, "daily_facts"), table.loads()
    ):
        table.merge(batch, load_id)
    return table.read()


def row_tally_columns() -> list[Column]:
    """Return the partial aggregate columns for a single fact row."""
    return [
        lit(1).alias("total"),
        col("measure").isNotNull().cast("int").alias("measured"),
        col("measure").alias("measure_sum"),
    ]


def tally_aggregates() -> dict[str, Column]:
    """Return the sum expressions that merge partial aggregates."""
    return {name: F.sum(name) for name in ("total", "measured", "measure_sum")}


def tally_mean() -> Column:
    """Compute the mean measure from partial aggregates; null if no measures were counted."""
    return try_divide("measure_sum", "measured").alias("mean_value")


class DailySummary:
    """A persisted count and mean per day and group, refreshed incrementally.

    It stores sums and counts instead of means, so late-arriving rows are merged exactly without
    rescanning that day's facts. Days that do not appear in a load are unchanged.
    """

    SCHEMA = f"fact_date date, group_key string, {TALLY_SCHEMA}, last_loaded_at timestamp_ntz"
    KEYS = ("fact_date", "group_key")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = StoredTable(spark, path, self.SCHEMA, self.KEYS, self._add_up)

    def catch_up(
        self, data_dir: str, phases: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> None:
        """Aggregate unprocessed fact files into the summary, with one refresh per phase.

        ``phases`` maps names to filters, and every fact must match exactly one. Progress is
        tracked by the files each phase has processed, not by row timestamps. If a processed file
        was modified or deleted, its contribution cannot be retracted, so the summary is rebuilt.
        """
        files = list_data_files(self.spark, data_dir, "daily_facts")
        loads_by_phase = {
            phase: {
                LoadId(f"{phase} in {f.path} {f.size} {f.modified_ms}"): f
                for f in files
            }
            for phase in phases
        }
        processed = self.table.loads()
        if processed.difference(*loads_by_phase.values()):
            processed = set()
        for phase, phase_filter in phases.items():
            pending = {
                key: file
                for key, file in loads_by_phase[phase].items()
                if key not in processed
            }
            facts = phase_filter(
                load_files(self.spark, data_dir, "daily_facts", list(pending.values()))
            )
            last_loaded_at = col("loaded_at").alias("last_loaded_at")
            refresh = self.table.merge if processed else self.table.start_over
            refresh(
                facts.select(*self.KEYS, *row_tally_columns(), last_loaded_at), *pending
            )
            processed.update(pending)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.KEYS, "total", tally_mean(), "last_loaded_at"
        )

    def _add_up(self, rows: DataFrame) -> DataFrame:
        return summarize(
            rows,
            self.KEYS,
            **tally_aggregates(),
            last_loaded_at=F.max("last_loaded_at"),
        )


@job
def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-02-01",
    output: str | None = None,
) -> DataFrame:
    """Build a daily summary of the facts loaded before the cutoff, then merge in the rest.

    A rerun with the same ``output`` reads only newly added files. The result always reflects
    the current contents of the whole fact table.
    """
    phases = {
        f"loaded before {cutoff}": partial(before, column="loaded_at", cutoff=cutoff),
        f"loaded since {cutoff}": partial(since, column="loaded_at", cutoff=cutoff),
    }
    summary = DailySummary(spark, resolve_output_dir(spark, "daily_summary", output))
    summary.catch_up(data_dir, phases)
    return summary.read()
