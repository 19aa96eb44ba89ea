"""Read the dataset's tables as streaming sources."""

from __future__ import annotations

import hashlib
import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans.storage import Location
from gatehouse.sources.dataset import (
    SCHEMAS,
    DataFile,
    list_data_files,
    load_files,
    table_path,
)

# Maximum input size per micro-batch, which also bounds the work repeated after a failure.
BATCH_BYTES = 32 * 2**30
MIN_BATCHES = 3

_MIN_PIECE_BYTES = 256 * 2**10


def read_feed(
    spark: SparkSession, source_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``.

    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores late files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(str(source_dir))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a table as a stream of several micro-batches, each up to roughly ``batch_bytes``.

    The table is streamed in place unless its files are too few or too large, in which case each
    file is split once under ``work_dir``. A resumed stream uses the same mode, and picks up newly
    added files in either case.
    """
    files = list_data_files(spark, data_dir, table)
    work_root = Location(spark, work_dir)
    splits_dir = work_root / "pieces"
    in_place_marker = work_root / "in_place"
    if not work_root.exists():
        can_stream_in_place = len(files) >= MIN_BATCHES and all(
            file.size <= batch_bytes for file in files
        )
        (in_place_marker if can_stream_in_place else splits_dir).make_folder()
    if in_place_marker.exists():
        source = table_path(data_dir, table)
        total_bytes = sum(file.size for file in files)
    else:
        for file in files:
            target_dir = splits_dir / hashlib.sha256(file.path.encode()).hexdigest()
            if not target_dir.exists():
                df = load_files(spark, data_dir, table, [file])
                staging_dir = work_root / uuid4().hex
                df.repartition(
                    _compute_split_count(spark, file, batch_bytes)
                ).write.parquet(str(staging_dir))
                staging_dir.move_to(target_dir)
        source = splits_dir / "*"
        total_bytes = splits_dir.size()
    max_bytes_per_trigger = min(batch_bytes, int(total_bytes / (MIN_BATCHES - 0.5)) + 1)
    return read_feed(spark, source, table, max_bytes_per_trigger)


def _compute_split_count(spark: SparkSession, file: DataFile, batch_bytes: int) -> int:
    """Return the number of splits needed for several batches that each use the available cores."""
    num_batches = max(MIN_BATCHES, math.ceil(file.size / batch_bytes))
    splits_per_batch = file.size // (num_batches * _MIN_PIECE_BYTES)
    return num_batches * max(
        1, min(splits_per_batch, spark.sparkContext.defaultParallelism)
    )
