import csv
import math
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, desc, lit

import gatehouse as gh
from gatehouse.sources.catalog import create_unique_database
from gatehouse.sources.local import create_local_dataframe
from gatehouse.sources.quarantine import save_with_quarantine
from gatehouse.sources.sorted_files import read_sorted, write_sorted
from tests.awkward_data import TEXTS
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("write", "read"),
    [(gh.write_parquet, gh.read_parquet), (gh.write_csv, gh.read_csv)],
)
def test_write_to_existing_path_requires_save_mode(spark, tmp_path, write, read):
    path = tmp_path / "out"
    write(gh.sequence(spark, 3), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(gh.sequence(spark, 2), path)
    assert read(spark, path).count() == 3
    write(gh.sequence(spark, 2), path, "overwrite")
    write(gh.sequence(spark, 2), path, "append")
    read(spark, path, name="written")
    assert_rows_equal(gh.query(spark, "SELECT id FROM written"), [(1,), (2,)] * 2)


def test_csv_round_trips_arbitrary_strings(spark, tmp_path):
    # Generate random strings from characters that have special meaning in CSV.
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices('",\\\n\r #a\0', k=rng.randrange(7))) for _ in range(3000)
    ]
    texts = [*TEXTS, *random_texts, "x" * 100_000]
    data = list(zip(texts, range(len(texts)), reversed(texts)))
    df = create_local_dataframe(spark, data, "a string, n int, b string")
    gh.write_csv(df, tmp_path / "out")
    assert_rows_equal(
        gh.read_csv(spark, tmp_path / "out", schema=df.schema, multi_line=True), data
    )

    records = []
    for part_file in (tmp_path / "out").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ["a", "n", "b"]
        records += data_rows
    assert_rows_equal(records, [(a or "", str(n), b or "") for a, n, b in data])


def test_single_column_csv_preserves_row_count(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(None,), ("",), (" ",), ("v",), ("a",)], "v string"
    ).coalesce(1)
    gh.write_csv(df, tmp_path / "out")
    assert (
        gh.read_csv(spark, tmp_path / "out", schema=df.schema, multi_line=True).count()
        == 5
    )


def test_csv_round_trips_numeric_and_temporal_types(spark, tmp_path, configure):
    data = [
        (0.1 + 0.2, 2**63 - 1, date(1, 1, 1), datetime(2024, 3, 10, 2, 30, 0, 1), True),
        (
            math.nan,
            -(2**63),
            date(1582, 10, 10),
            datetime(9999, 12, 31, 23, 59, 59, 999999),
            False,
        ),
        (-math.inf, 0, None, None, None),
        (5e-324, None, None, None, None),
        (None,) * 5,
    ]
    df = create_local_dataframe(
        spark, data, "x double, n bigint, d date, t timestamp_ntz, b boolean"
    )
    configure({"spark.sql.session.timeZone": "America/New_York"})
    gh.write_csv(df, tmp_path / "out", delimiter=";")
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert_rows_equal(
        gh.read_csv(spark, tmp_path / "out", schema=df.schema, delimiter=";"), data
    )


@pytest.mark.parametrize(
    ("record", "error"),
    [
        ("x,1", "n is not a valid int: x"),
        ("1,2,3", "MALFORMED_RECORD|FAILED_READ_FILE"),
    ],
)
def test_read_csv_fails_on_schema_violation(spark, tmp_path, record, error):
    (tmp_path / "in.csv").write_text(f"n,m\n1,2\n{record}\n")
    with pytest.raises(Exception, match=error):
        gh.read_csv(spark, tmp_path / "in.csv", schema="n int, m int").collect()


@pytest.mark.parametrize("schema", [None, "a int, b int"])
@pytest.mark.parametrize("columns", [["a"], ["a", "b"]])
def test_read_csv_fails_on_reordered_headers(spark, tmp_path, schema, columns):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        gh.read_csv(spark, tmp_path, schema=schema).select(*columns).collect()


def test_read_csv_handles_fully_quoted_files(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'"n","t"\r\n"1","a"\r\n"",""\r\n')
    assert_rows_equal(
        gh.read_csv(spark, tmp_path, schema="n int, t string"), [(1, "a"), (None, "")]
    )


def test_schema_inference_uses_all_files(spark, tmp_path):
    column_cases = {
        "whole": ("1", '""', "bigint"),
        "wide": ("1", "9" * 20, "decimal(38,0)"),
        "mixed": ("1", "2.5E3", "double"),
        "day": ("2024-02-29", "", "date"),
        "no_day": ("2024-02-29", "2023-02-29", "string"),
        "moment": (
            "2024-01-01 10:00:00",
            "2024-01-01T10:00:00.000001",
            "timestamp_ntz",
        ),
        "flag": ("true", "FALSE", "boolean"),
        "code": ("1", "12d", "string"),
        "padded": ("1", " 7", "string"),
        "blank": ("", "", "string"),
    }
    for file_index in (0, 1):
        line = ",".join(case[file_index] for case in column_cases.values())
        (tmp_path / f"{file_index}.csv").write_text(
            f"{','.join(column_cases)}\n{line}\n"
        )
    df = gh.read_csv(spark, tmp_path)
    assert df.dtypes == [(name, case[2]) for name, case in column_cases.items()]
    assert_rows_equal(
        df.select("whole", "mixed", "padded"), [(1, 1.0, "1"), (None, 2500.0, " 7")]
    )


def test_schema_inference_includes_last_row(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c,d\n" + "1,1,,x\n" * 5000 + "1.5,x,7,2\n")
    types = [dtype for _, dtype in gh.read_csv(spark, tmp_path).dtypes]
    assert types == ["double", "string", "bigint", "string"]


@pytest.mark.parametrize(("text", "columns"), [("", []), ("a.b,c\n", ["a.b", "c"])])
def test_csv_without_records_returns_empty_dataframe(spark, tmp_path, text, columns):
    (tmp_path / "in.csv").write_text(text)
    df = gh.read_csv(spark, tmp_path / "in.csv")
    assert (df.columns, df.count()) == (columns, 0)


def test_sorted_output_is_globally_ordered_by_file_name(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 5, hash(id) % 40) AS v"
    )
    write_sorted(df, tmp_path / "out", desc("v"))
    parts = [
        pq.read_table(part)["v"].to_pylist()
        for part in sorted(tmp_path.glob("out/part*"))
    ]
    expected = sorted((row.v for row in df.collect()), reverse=True)
    assert [value for part in parts for value in part] == expected
    assert max(map(len, parts)) < 1000
    assert_rows_equal(
        read_sorted(spark, tmp_path / "out", "place"), enumerate(expected, start=1)
    )


def test_quarantine_stores_rejected_rows_with_diagnostic_columns(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(1, None), (-1, "raw"), (None, None)], "v int, why string"
    )
    table_name = f"{create_unique_database(spark, 'checked')}.rows"
    assert_rows_equal(
        save_with_quarantine(df, col("v") < 0, table_name, tmp_path / "a", ["why"]), df
    )
    assert_rows_equal(spark.table(table_name), [(1,), (None,)])
    assert_rows_equal(spark.table(f"{table_name}_quarantine"), [(-1, "raw")])
    with pytest.raises(ValueError, match="already exists"):
        save_with_quarantine(df, lit(False), table_name, tmp_path / "b")
