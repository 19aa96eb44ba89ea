"""A Parquet table that applies incremental loads sequentially, with exactly-once semantics."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, struct
from pyspark.sql.types import ArrayType, IntegralType, StructType

from gatehouse.functions import as_names
from gatehouse.operators.statistics import has_few_duplicates
from gatehouse.operators.windows import bisect
from gatehouse.plans.inspection import estimate_size_bytes
from gatehouse.plans.storage import Location
from gatehouse.plans.workspace import materialize
from gatehouse.sources.local import create_local_dataframe

SMALL_FILE_SETTING = "spark.gatehouse.storedTable.smallFileBytes"
SMALL_FILE_BYTES = 8 * 2**20


class LoadId(NamedTuple):
    """Idempotency key for a load. A feed uses a fixed ``name`` and increments ``step`` per load."""

    name: str
    step: int = 0


@dataclass
class _Commit:
    """Commit metadata: the applied loads, each file's min and max key, and the small files.

    ``spared`` files are also small, but have a recorded key range, so a load can skip them.
    """

    version: int = 0
    last_steps: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, list[list]] = field(default_factory=dict)
    small: list[str] = field(default_factory=list)
    spared: list[str] = field(default_factory=list)


class StoredTable:
    """A persistent single-writer table, stored as immutable Parquet files sorted by ``key``.

    ``combine`` reduces rows to one per key, for example by keeping the highest revision or by
    summing counts. It must be associative and preserve the schema. Without it, loads are appended.

    A load rewrites only the files whose key range contains one of its keys, and compacts small
    files so they do not accumulate. Reads are always a plain scan.

    A load is committed once a commit file records it along with the new file list. A run that
    fails before then leaves the table unchanged. Files are never overwritten or deleted, so a
    running query sees a consistent snapshot; a retention job may delete old files that are not
    listed by :meth:`files`.
    """

    _SPARES_SMALL_FILES = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str | Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema)
        self._key_names = as_names(key)
        self._key = [self._comparable(name) for name in self._key_names]
        self._combine = combine

    def files(self) -> list[str]:
        """Return the data file paths in the current snapshot."""
        commit = self._latest()
        return self._paths([*commit.ranges, *commit.small])

    def loads(self) -> set[LoadId]:
        """Return the last committed ``LoadId`` for each load name."""
        return set(map(LoadId._make, self._latest().last_steps.items()))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        commit = self._latest()
        return self._scan([*commit.ranges, *commit.small])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read all rows from the files that may contain a key in ``df``."""
        commit = self._latest()
        return self._scan([*self._touched(commit, df), *commit.small])

    def merge(self, df: DataFrame, *load_ids: LoadId) -> bool:
        """Merge loads in one commit. Do nothing and return False if all are already committed."""
        commit = self._latest()
        if all(
            commit.last_steps.get(load_id.name, -1) >= load_id.step
            for load_id in load_ids
        ):
            return False
        df, files_to_rewrite = self._conform(df), []
        if self._combine and commit.ranges:
            df = self._staged(df)
            files_to_rewrite = self._to_rewrite(commit, df)
        for name in files_to_rewrite:
            del commit.ranges[name]
        self._publish(commit, df, [*files_to_rewrite, *commit.small], load_ids)
        return True

    def start_over(self, df: DataFrame, *load_ids: LoadId) -> None:
        """Replace the table's contents and load history with the given loads."""
        self._publish(_Commit(self._latest().version), self._conform(df), [], load_ids)

    def _staged(self, df: DataFrame) -> DataFrame:
        """Reduce and materialize a load so that it is cheap to read repeatedly."""
        return materialize(self._reduce(df))

    def _to_rewrite(self, commit: _Commit, df: DataFrame) -> list[str]:
        """Select the files in ``commit.ranges`` to merge with a load."""
        return self._touched(commit, df)

    def _in_key_order(self, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Combine a load with stored rows, range-partitioned and sorted by key."""
        return self._reduce(df.union(stored_df)).orderBy(*self._key)

    def _publish(
        self,
        base_commit: _Commit,
        df: DataFrame,
        replaced_files: list[str],
        load_ids: Iterable[LoadId],
    ) -> None:
        """Merge ``df`` with ``replaced_files`` and commit, retaining ``base_commit.ranges``."""
        version = base_commit.version + 1
        part_dir = f"part-{version:010d}-{uuid4().hex[:12]}"
        size_threshold = self._small_file_bytes()
        stored_df = self._scan(replaced_files)
        union_df = df.union(stored_df)
        # Skip the range shuffle if it would only produce small files; the next load rewrites them.
        if use_range_shuffle := estimate_size_bytes(union_df) > size_threshold:
            merged_df = self._in_key_order(df, stored_df)
        else:
            merged_df = self._reduce(union_df).sortWithinPartitions(*self._key)
        merged_df.write.parquet(f"{self._root}/{part_dir}")
        sizes = {
            f"{part_dir}/{name}": size
            for name, size in (self._root / part_dir).file_sizes().items()
        }
        defer_compaction = use_range_shuffle and self._SPARES_SMALL_FILES
        files_to_index = [
            name
            for name, size in sizes.items()
            if defer_compaction or size > size_threshold
        ]
        key_ranges = base_commit.ranges | self._ranges(part_dir, files_to_index)
        small_files = [name for name, size in sizes.items() if size <= size_threshold]
        files_to_compact = [name for name in small_files if name not in key_ranges]
        deferred_files = [
            name for name in [*base_commit.spared, *small_files] if name in key_ranges
        ]
        commit = _Commit(
            version,
            base_commit.last_steps | dict(load_ids),
            key_ranges,
            files_to_compact,
            deferred_files,
        )
        self._commit_file(version).publish_text(json.dumps(asdict(commit)))

    def _small_file_bytes(self) -> int:
        return int(self._spark.conf.get(SMALL_FILE_SETTING, str(SMALL_FILE_BYTES)))

    def _ranges(self, part_dir: str, files: list[str]) -> dict[str, list[list]]:
        if not files:
            return {}
        by_file = self._scan(files).groupBy("_metadata.file_name")
        bounds_df = by_file.agg(self._extreme_key(F.min), self._extreme_key(F.max))
        return {
            f"{part_dir}/{name}": [list(low), list(high)]
            for name, low, high in bounds_df.collect()
        }

    def _touched(self, commit: _Commit, df: DataFrame) -> list[str]:
        """Return the files whose key range contains a key in ``df``.

        Keys are bucketed by the files' range boundaries. Only the minimum of each bucket is
        needed, so at most two keys per file are collected to the driver.
        """
        if not commit.ranges:
            return []
        key = struct(*self._key)
        key_type = df.select(key).schema[0].dataType
        bounds = sorted(
            bound for key_range in commit.ranges.values() for bound in key_range
        )
        bounds_json = lit(
            json.dumps([dict(zip(key_type.names, bound)) for bound in bounds])
        )
        bucket_index = bisect(
            from_json(bounds_json, ArrayType(key_type)), len(bounds), key
        )
        min_keys_df = df.groupBy(bucket_index).agg(self._extreme_key(F.min))
        min_keys = sorted(list(min_key) for _, min_key in min_keys_df.collect())
        return [
            name
            for name, (low, high) in commit.ranges.items()
            if bisect_left(min_keys, low) < bisect_right(min_keys, high)
        ]

    def _extreme_key(self, agg_func: Callable[[Column], Column]) -> Column:
        """Return a group's min or max key as a struct.

        Spark uses sort-based aggregation for structs, so a single-column key is aggregated first
        and wrapped afterwards.
        """
        return (
            struct(agg_func(*self._key))
            if len(self._key) == 1
            else agg_func(struct(*self._key))
        )

    def _comparable(self, name: str) -> Column:
        """Normalize a key column to a non-null integer or string that Spark and Python sort alike."""
        if isinstance(self._columns[name].dataType, IntegralType):
            return coalesce(name, lit(0)).alias(name)
        return coalesce(col(name).cast("string"), lit("")).alias(name)

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self._conform(self._combine(df)) if self._combine else df

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self._columns.names).to(self._columns)

    def _paths(self, files: list[str]) -> list[str]:
        root = str(self._root)
        return [f"{root}/{name}" for name in files]

    def _scan(self, files: list[str]) -> DataFrame:
        if not files:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._columns).parquet(*self._paths(files))

    def _commit_file(self, version: int) -> Location:
        return self._root / f"_commits/{version:010d}.json"

    def _latest(self) -> _Commit:
        """Find the latest commit by binary search: versions are contiguous and listing is slow."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            _Commit(**json.loads(self._commit_file(latest).read_text()))
            if latest
            else _Commit()
        )


class UpsertTable(StoredTable):
    """A stored table optimized for file-based loads with mostly unique keys.

    Pre-aggregating such a load would add a full shuffle for little benefit, so rows are
    range-partitioned once and combined within each partition. A load with many duplicate keys is
    still pre-aggregated to avoid skew.

    A range shuffle writes up to one file per shuffle partition, so rewriting its small files
    mostly produces small files again. Compaction of small files that a load does not affect is
    therefore deferred until there is enough data to fill a file in every partition.

    A load is read several times, so it must be deterministic.
    """

    _SPARES_SMALL_FILES = True

    def _staged(self, df: DataFrame) -> DataFrame:
        return df

    def _to_rewrite(self, commit: _Commit, df: DataFrame) -> list[str]:
        touched_files = self._touched(commit, df)
        candidate_files = sorted({*touched_files, *commit.spared})
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        bytes_per_file = (
            estimate_size_bytes(df.union(self._scan(candidate_files))) / num_partitions
        )
        return (
            candidate_files
            if bytes_per_file > self._small_file_bytes()
            else touched_files
        )

    def _in_key_order(self, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        if not has_few_duplicates(df, self._key_names):
            df = materialize(self._reduce(df))
        partitioned_df = df.union(stored_df).repartitionByRange(*self._key_names)
        return self._reduce(partitioned_df).sortWithinPartitions(*self._key_names)
