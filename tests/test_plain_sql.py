"""Check that each job with a reference Spark SQL query returns the same rows as that query."""

import pytest

from gatehouse.registry import get_jobs, get_spec_sql
from gatehouse.sources.dataset import query_tables
from tests.support import assert_rows_equal

SPARK_SQL_SPECS = {
    name: text
    for name, job in get_jobs().items()
    if (text := get_spec_sql(job, "spark.sql"))
}


@pytest.mark.parametrize("name", SPARK_SQL_SPECS)
def test_job_matches_spark_sql_spec(spark, data_dir, name):
    expected_df = query_tables(spark, data_dir, SPARK_SQL_SPECS[name])
    actual_df = get_jobs()[name](spark, data_dir)
    assert actual_df.columns == expected_df.columns
    assert_rows_equal(actual_df, expected_df)
