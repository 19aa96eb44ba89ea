"""Read and write globally sorted Parquet tables, where file name order matches row order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from gatehouse.operators.verbs import arrange
from gatehouse.sources.files import read_parquet
from gatehouse.sources.local import collect, create_local_dataframe

# Spark pads part file numbers to five digits; beyond that, names no longer sort in partition order.
MAX_FILES = 100_000


def write_sorted(df: DataFrame, path: str, *sort_cols: Column | str) -> None:
    """Sort globally with a single range shuffle and write one Parquet file per partition."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = MAX_FILES if shuffle_partitions > MAX_FILES else None
    sorted_df = arrange(df, *sort_cols, partitions=num_partitions, split_ties=True)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(str(path))


def read_sorted(
    spark: SparkSession,
    path: str,
    row_number_col: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read :func:`write_sorted` output, adding a 1-based row number as ``row_number_col``.

    The row number is derived from the row's index in its file and the row counts of the preceding
    files, which avoids reshuffling the data. The broadcast table has one row per file, at most
    ``MAX_FILES``.
    """
    stored_df = read_parquet(spark, path, schema=schema)
    indexed_df = stored_df.withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    row_counts = dict(sorted(collect(indexed_df.groupBy("_file").count(), MAX_FILES)))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    offsets_df = create_local_dataframe(spark, offsets, "_file string, _start bigint")
    joined_df = indexed_df.join(broadcast(offsets_df), "_file")
    row_number = col("_start") + col("_index")
    return joined_df.select(row_number.alias(row_number_col), "*").drop(
        "_file", "_index", "_start"
    )
