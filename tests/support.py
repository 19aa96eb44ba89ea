"""Helpers for building test DataFrames and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from gatehouse.plans.inspection import PlanReport
from gatehouse.registry import get_spec_sql
from gatehouse.sources.dataset import SCHEMAS
from gatehouse.sources.local import create_local_dataframe

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(seconds=0.0, days=0):
    """Return a timestamp at the given offset from midnight on 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=days, seconds=seconds)


def table(spark, table_name, records):
    """Build a DataFrame from dicts using a dataset table's schema; omitted columns are null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    assert all(set(record) <= set(columns) for record in records)
    rows = [[record.get(column) for column in columns] for record in records]
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that two DataFrames or tuple lists match, ignoring order but counting duplicates."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if hasattr(data, "collect") else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_meets_specification(spark, job, data_dir):
    """Assert that a job's schema and rows match its SQL specification, and return the result.

    The query plan must not contain Python execution or a Cartesian product.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_spec_sql(job))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        result = job(spark, str(data_dir))
        plan = PlanReport.of(result)
        assert not plan.runs_python and not plan.pairs_all_rows
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(result, expected.fetchall())
    return result


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
