"""Tests for warehouse job behavior beyond row contents: files, tables, ordering and options."""

import csv
import math
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import gatehouse as gh
from gatehouse.sources.catalog import create_unique_database, using_database
from gatehouse.sources.dataset import (
    register_dataset_table,
    ensure_dataset_database,
    load,
)
from gatehouse.warehouse import (
    derivations,
    exploration,
    exports,
    imports,
    recipes,
    reports,
    sql_work,
)
from tests.awkward_data import write_tables
from tests.support import (
    assert_meets_specification,
    assert_rows_equal,
    at,
    connect_duckdb,
)


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (reports.dated_group_summary, "total", True),
        (reports.bucket_statistics, "category", False),
        (recipes.sort_ascending, "score", False),
        (recipes.sort_descending, "total", True),
    ],
)
def test_collected_results_preserve_sort_order(
    spark, data_dir, job, column, descending
):
    sort_keys = [
        (row[column] is not None, row[column])
        for row in gh.collect(job(spark, data_dir))
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.parametrize(
    "job",
    [
        exploration.top_rows,
        exploration.far_from_group_mean,
        exports.sort_whole_table,
        exports.export_csv,
        derivations.compare_values,
        reports.team_month_report,
    ],
)
def test_nan_compares_greater_than_all_numbers(spark, tmp_path, job):
    measures = [math.nan, math.inf, -math.inf, None, 0.0, 5000.0]
    facts = [
        (n, 1, at().date(), "g", m, 1, None, 1, at()) for n, m in enumerate(measures)
    ]
    assert_meets_specification(
        spark, job, write_tables(tmp_path, {"daily_facts": facts})
    )


def test_fetch_group_summary_returns_sorted_rows(spark, awkward_dir):
    table_name = register_dataset_table(spark, awkward_dir, "daily_facts")
    rows = reports.fetch_group_summary(spark, table_name, "2024-02-01")
    assert [row.total for row in rows] == sorted(
        (row.total for row in rows), reverse=True
    )
    assert_rows_equal(
        rows, reports.dated_group_summary(spark, awkward_dir, "2024-02-01")
    )


def test_unqualified_and_qualified_names_resolve_to_same_table(spark, awkward_dir):
    qualified_name = register_dataset_table(spark, awkward_dir, "daily_facts")
    with using_database(spark, ensure_dataset_database(spark, awkward_dir)):
        unqualified_df = exploration.extract_since(
            spark, "daily_facts", "loaded_at", "2024-02-01"
        )
    assert_rows_equal(
        unqualified_df,
        exploration.extract_since(spark, qualified_name, "loaded_at", "2024-02-01"),
    )


def test_preview_returns_ten_source_rows(spark, awkward_dir):
    preview_rows = exploration.table_preview(spark, awkward_dir).collect()
    assert len(preview_rows) == 10
    assert not Counter(preview_rows) - Counter(
        load(spark, awkward_dir, "daily_facts").collect()
    )


def test_scalar_columns(spark, data_dir):
    sql = "SELECT fact_id, revision, fact_id::VARCHAR, abs(units::BIGINT - 50) FROM daily_facts"
    result_df = derivations.scalar_function_columns(spark, data_dir)
    assert_rows_equal(
        result_df.drop("random_val", "queried_at"),
        connect_duckdb(data_dir).execute(sql).fetchall(),
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (derivations.scalar_function_columns, "random_val"),
        (recipes.math_random, "draw"),
    ],
)
def test_random_values_are_distinct_and_uniformly_distributed(
    spark, data_dir, job, column
):
    samples = sorted(row[column] for row in job(spark, data_dir, seed=4).collect())
    assert 0 <= samples[0] and samples[-1] < 1 and len(set(samples)) == len(samples)
    assert (
        max(abs(value - rank / len(samples)) for rank, value in enumerate(samples))
        < 0.05
    )


@pytest.mark.parametrize("job", [derivations.scalar_function_columns, recipes.time_now])
def test_query_timestamp_is_constant_across_rows(spark, data_dir, job):
    (timestamp,) = {row.queried_at for row in job(spark, data_dir).collect()}
    assert timestamp is not None


def test_creating_existing_table_fails_and_preserves_data(
    spark, awkward_dir, empty_dir
):
    table_name = f"{create_unique_database(spark, 'trial')}.months"
    original_rows = sql_work.create_table_as_select(
        spark, awkward_dir, table_name
    ).collect()
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        sql_work.create_table_as_select(spark, empty_dir, table_name)
    assert_rows_equal(gh.open_table(spark, table_name), original_rows)


def test_sql_script_preserves_tables_created_before_error(spark, awkward_dir, tmp_path):
    score_count, user_count, high_scorer_count = (
        connect_duckdb(awkward_dir)
        .execute("""SELECT sum(n), count(*), count(*) FILTER (best > 50)
               FROM (SELECT count(*) AS n, max(score) AS best
                     FROM scores WHERE score IS NOT NULL GROUP BY user_id)""")
        .fetchone()
    )
    report_df = sql_work.run_sql_script(spark, awkward_dir, tmp_path)
    succeeded = [
        (1, "ok", score_count),
        (2, "ok", user_count),
        (3, "ok", high_scorer_count),
    ]
    assert_rows_equal(
        report_df.drop("message"),
        [*succeeded, (4, "error", None), (5, "skipped", None)],
    )
    assert {table_dir.name for table_dir in tmp_path.iterdir()} == {"kept", "best"}
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("job", [exports.export_parquet, exports.export_csv])
def test_exports_fail_by_default_if_output_path_exists(
    spark, awkward_dir, tmp_path, job
):
    initial_count = job(spark, awkward_dir, tmp_path / "out").count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        job(spark, awkward_dir, tmp_path / "out")
    assert (
        job(spark, awkward_dir, tmp_path / "out", "append").count() == 2 * initial_count
    )


def test_team_report_is_written_as_parquet_and_csv(spark, data_dir, tmp_path):
    report_df = reports.team_month_report(spark, data_dir, output=tmp_path)
    assert_rows_equal(gh.read_parquet(spark, tmp_path / "parquet"), report_df)
    csv_counts = [
        int(record["fact_count"])
        for part_file in sorted(tmp_path.glob("csv/*.csv"))
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert csv_counts == sorted(
        (row.fact_count for row in report_df.collect()), reverse=True
    )


def test_csv_import_populates_target_and_quarantine_tables(spark, awkward_dir):
    table_name = f"{create_unique_database(spark, 'trial')}.facts"
    imported_df = imports.import_csv_validated(spark, awkward_dir, table_name)
    assert_rows_equal(
        spark.table(table_name),
        imported_df.filter("status = 'ok'").drop("rejected_text"),
    )
    rejection_reasons = {
        row.status for row in spark.table(f"{table_name}_quarantine").collect()
    }
    assert rejection_reasons == {"bad_shape", "bad_id", "bad_date", "bad_measure"}


def test_csv_import_parses_quoted_text_and_rejects_malformed_lines(spark, tmp_path):
    # Fuzz input: correctly quoted random text, text with malformed quoting, and very long lines.
    rng = random.Random(6)
    notes = [
        "".join(rng.choices('",\\\r\t #a\0', k=rng.randrange(1, 7)))
        for _ in range(1500)
    ]
    notes.append("x" * 200_000)
    valid_lines = [
        f'{n},,,,"' + note.replace('"', '""') + '"' for n, note in enumerate(notes)
    ]
    invalid_lines = [f"x{note}" for note in notes] + ['"x,,,,', "," * 50_000]
    lines = [
        (file_id, n, text)
        for file_id in (0, 1)
        for n, text in enumerate((valid_lines, invalid_lines)[file_id])
    ]
    imported_df = imports.import_csv_validated(
        spark, write_tables(tmp_path, {"csv_lines": lines})
    )
    assert_rows_equal(
        imported_df.filter("file_id = 0").select("fact_id", "extra"), enumerate(notes)
    )
    assert_rows_equal(
        imported_df.filter("file_id = 1").select("rejected_text"), zip(invalid_lines)
    )


def test_write_delivery_files_limits_file_count_and_preserves_leading_bom(
    spark, tmp_path
):
    lines_df = spark.range(0, 3200, numPartitions=16).selectExpr(
        "id % 10 AS file_id", "int(id div 10) AS line_no", "'\ufeff1,,,,' AS line_text"
    )
    imports.write_delivery_files(lines_df, tmp_path / "whole")
    assert len(list(tmp_path.glob("whole/*/part-*"))) == 10
    imports.write_delivery_files(lines_df, tmp_path / "split", lines_per_part=7)
    for subdir in ("whole", "split"):
        status_counts_df = (
            imports.read_deliveries(spark, tmp_path / subdir).groupBy("status").count()
        )
        assert_rows_equal(status_counts_df, [("bad_id", 3200)])
