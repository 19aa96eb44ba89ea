"""Shared components for streaming tables: query execution and deduplication across batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatehouse.operators.joins import balanced_join
from gatehouse.plans.workspace import cached
from gatehouse.sources.stored import LoadId, StoredTable
from gatehouse.streaming.feeds import BATCH_BYTES, replay_table


class StreamingTable(ABC):
    """A stored table fed by a single stream, with its data and checkpoint under ``folder``.

    Reopening the same folder resumes from the checkpoint. Spark may then replay the last batch,
    which the stored tables detect by its batch ID and skip.
    """

    SOURCE: str
    SCHEMA: str
    KEY: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.table = StoredTable(
            spark, f"{folder}/table", self.SCHEMA, self.KEY, self.combine
        )

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations in the streaming plan, allowing predicate pushdown."""

    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce stored and new rows to one per key. The result must not depend on row order."""
        return df

    def absorb(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Merge one prepared micro-batch into the stored table."""
        self.table.merge(batch_df, load_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.absorb(df, LoadId("stream", batch_id))
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.follow(stream_df).awaitTermination()
        return self.read()

    def backfill(self, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Backfill from the full ``SOURCE`` table in ``data_dir``."""
        work_dir = f"{self.folder}/replay"
        return self.catch_up(
            replay_table(self.spark, data_dir, self.SOURCE, work_dir, batch_bytes)
        )


class DeduplicationStore(StoredTable):
    """A store of previously seen rows, used to deduplicate batches without a full scan.

    Duplicates must share the same key, and the key should generally increase over time. A lookup
    then reads only the files whose key ranges overlap the batch's keys.
    """

    def lookup(self, batch_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return stored rows that match the batch on ``join_keys``, pruning files by key range.

        Spark knows the size of a cached batch, so it broadcasts a small one and avoids shuffling
        the stored rows.
        """
        keys_df = batch_df.select(*join_keys).distinct()
        return balanced_join(
            self.read_around(batch_df), keys_df, join_keys, "left_semi"
        )

    @contextmanager
    def admit(
        self, batch_df: DataFrame, dedup_keys: list[str], load_id: LoadId
    ) -> Iterator[DataFrame]:
        """Yield the batch's new, deduplicated rows, and record them after the ``with`` block.

        Rows are recorded last so that a batch replayed after a failure yields the same new rows.
        """
        with cached(batch_df.dropDuplicates(dedup_keys)) as deduped_df:
            duplicates_df = self.lookup(deduped_df, dedup_keys)
            with cached(duplicates_df.select(*dedup_keys)) as seen_keys_df:
                new_df = deduped_df.join(seen_keys_df, dedup_keys, "left_anti")
                yield new_df
                self.merge(new_df, load_id)
