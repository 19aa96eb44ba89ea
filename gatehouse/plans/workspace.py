"""Storage for intermediate results and for outputs with no explicit path.

Both are written under ``spark.checkpoint.dir``, which is accessible to all executors and survives
executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans.storage import Location
from gatehouse.session import configured


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatehouse-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, prefix: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared directory."""
    return str(
        output_dir
        or f"{get_shared_dir(spark)}/gatehouse/outputs/{prefix}-{uuid4().hex}"
    )


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    scratch_root = Location(spark, f"{get_shared_dir(spark)}/gatehouse/scratch")
    return f"{scratch_root.temporary_folder()}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Later passes benefit from column
    pruning, and Spark plans their joins using the actual data size.
    """
    path = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage.

    A cached plan normally keeps all its shuffle partitions, however small, and each becomes a task
    in every later pass and a file in every write. Here Spark is allowed to coalesce them.
    """
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with configured(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
