"""Move data between the driver and the cluster, with a row limit on collected results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_MAX_ROWS = 1_000_000
SEQUENCE_ROWS_PER_TASK = 50_000_000


class TooManyRows(RuntimeError):
    """Raised when a result collected to the driver exceeds ``max_rows``."""

    def __init__(self, max_rows: int):
        super().__init__(
            f"more than {max_rows:,} rows: raise max_rows or write them to a folder"
        )


def sequence(spark: SparkSession, n: int) -> DataFrame:
    """Return a DataFrame with an ``id`` column from 1 to ``n``, generated on the executors."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, n // SEQUENCE_ROWS_PER_TASK
    )
    return spark.range(1, n + 1, numPartitions=num_partitions)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect(rows: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> list[Row]:
    """Collect all rows in order. Raise ``TooManyRows`` above ``max_rows`` instead of truncating."""
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        raise TooManyRows(max_rows)
    return collected_rows


def collect_frame(rows: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> pd.DataFrame:
    """Like :func:`collect`, but return a pandas DataFrame."""
    pandas_df = rows.limit(max_rows + 1).toPandas()
    if len(pandas_df) > max_rows:
        raise TooManyRows(max_rows)
    return pandas_df
