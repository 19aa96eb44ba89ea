import random
import shutil

import pytest
from pyspark.sql.functions import format_string, lit

from gatehouse.registry import get_spec_sql
from gatehouse.sources.dataset import load
from gatehouse.sources.stored import SMALL_FILE_SETTING, LoadId
from gatehouse.streaming import app_logs, facts, sessions, statements, traffic
from gatehouse.streaming.feeds import read_feed, replay_table
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import assert_rows_equal, at, connect_duckdb, table

RESPONSES = "gateway_responses"
STREAMING_TABLES = {
    facts.GroupSummary: facts.stream_group_summary,
    traffic.ResponseArchive: traffic.stream_response_ingest,
    traffic.HourlyHealth: traffic.stream_gateway_health,
    sessions.SessionStates: sessions.stream_session_state,
    sessions.FailureAlerts: sessions.stream_failure_alerts,
    statements.StatementCompletions: statements.stream_statement_completion,
    app_logs.AppErrors: app_logs.stream_app_log_errors,
}


@pytest.mark.parametrize(("live_table", "job"), STREAMING_TABLES.items())
def test_table_is_up_to_date_after_each_run_and_recovers_from_failure(
    spark, tmp_path, stop_at_commit, live_table, job
):
    source = live_table.SOURCE
    rows = generate_edge_case_tables(seed=2)[source]
    random.Random(0).shuffle(rows)
    landing_dir = tmp_path / "landing"
    staging_dir = tmp_path / "staging"
    landed_rows = []
    landing_dir.mkdir()
    staging_dir.mkdir()

    def write_landing_file(part):
        write_tables(staging_dir, {source: rows[part::3]})
        shutil.copy(staging_dir / f"{source}.parquet", landing_dir / f"{part}.parquet")
        landed_rows.extend(rows[part::3])

    def run_stream():
        stream_df = read_feed(spark, landing_dir, source, batch_bytes=1)
        return live_table(spark, tmp_path / "live").catch_up(stream_df)

    def get_expected_rows():
        connection = connect_duckdb(write_tables(staging_dir, {source: landed_rows}))
        return connection.execute(get_spec_sql(job)).fetchall()

    write_landing_file(0)
    assert_rows_equal(run_stream(), get_expected_rows())
    write_landing_file(1)
    write_landing_file(2)
    # If a batch writes to two stored tables, this simulates a failure between their commits.
    with stop_at_commit(2):
        run_stream()
    assert_rows_equal(run_stream(), get_expected_rows())
    assert_rows_equal(run_stream(), get_expected_rows())


@pytest.mark.parametrize(("live_table", "job"), STREAMING_TABLES.items())
def test_retried_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, live_table, job
):
    sink = live_table(spark, tmp_path)
    batch_df = sink.prepare(load(spark, awkward_dir, sink.SOURCE))
    for _ in range(2):
        sink.absorb(batch_df, LoadId("stream", 0))
    assert_rows_equal(
        sink.read(), connect_duckdb(awkward_dir).execute(get_spec_sql(job)).fetchall()
    )


def collect_batch_sizes(spark, data_dir, base_dir, **replay_options):
    stream_df = replay_table(
        spark, data_dir, "daily_facts", base_dir / "work", **replay_options
    )
    sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: sizes.append(batch_df.count())
    )
    checkpoint_dir = str(base_dir / "checkpoint")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    return sizes


def test_replay_produces_multiple_batches(spark, data_dir, tmp_path):
    assert len(collect_batch_sizes(spark, data_dir, tmp_path)) == 3


def test_replay_splits_single_file_into_batches_and_reads_appended_files(
    spark, awkward_dir, tmp_path
):
    df = load(spark, awkward_dir, "daily_facts")
    for _ in range(2):
        df.coalesce(1).write.parquet(str(tmp_path / "daily_facts.parquet"), "append")
        sizes = collect_batch_sizes(spark, tmp_path, tmp_path)
        assert len(sizes) > 1 and sum(sizes) == df.count()


@pytest.mark.parametrize("files", [6, 12])
def test_batch_size_is_independent_of_table_size(spark, awkward_dir, tmp_path, files):
    table_dir = tmp_path / "daily_facts.parquet"
    table_dir.mkdir()
    for index in range(files):
        shutil.copy(
            f"{awkward_dir}/daily_facts.parquet", table_dir / f"{index}.parquet"
        )
    max_bytes = 2 * (table_dir / "0.parquet").stat().st_size + 1
    rows_per_batch = 2 * load(spark, awkward_dir, "daily_facts").count()
    assert collect_batch_sizes(spark, tmp_path, tmp_path, batch_bytes=max_bytes) == [
        rows_per_batch
    ] * (files // 2)


def test_replay_reads_multi_file_table_in_place(spark, awkward_dir, tmp_path):
    path = tmp_path / "daily_facts.parquet"
    load(spark, awkward_dir, "daily_facts").repartition(8).write.parquet(str(path))
    summary = facts.GroupSummary(spark, tmp_path / "live")
    stream_df = replay_table(spark, tmp_path, "daily_facts", tmp_path / "work")
    query = summary.follow(stream_df, every="10 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert str(path) in query.lastProgress.sources[0].description
    assert_rows_equal(summary.read(), facts.stream_group_summary(spark, awkward_dir))


def test_streaming_job_resumes_from_output_directory(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    expected = facts.stream_group_summary(spark, awkward_dir).collect()
    with stop_at_commit(3):
        facts.stream_group_summary(spark, awkward_dir, output=tmp_path)
    for _ in range(2):
        assert_rows_equal(
            facts.stream_group_summary(spark, awkward_dir, output=tmp_path), expected
        )


def test_malformed_bodies_are_quarantined_once(spark, awkward_dir, tmp_path):
    archive = traffic.ResponseArchive(spark, tmp_path)
    malformed_df = archive.backfill(awkward_dir).filter("decode_status = 'malformed'")
    bodies_df = load(spark, awkward_dir, RESPONSES).join(
        malformed_df, "response_id", "left_semi"
    )
    assert not bodies_df.isEmpty()
    assert_rows_equal(
        archive.quarantine.read(),
        bodies_df.select("response_id", "received_at", "body").distinct(),
    )


def test_earlier_submission_shifts_window_across_midnight(spark, tmp_path, configure):
    configure({SMALL_FILE_SETTING: "0"})
    completions = statements.StatementCompletions(spark, tmp_path)

    def ingest_response(batch_id, offset_seconds, method, state):
        response = {
            "response_id": batch_id,
            "received_at": at(offset_seconds),
            "http_method": method,
            "url_path": "/sessions/1/statements" + ("/0" if method == "GET" else ""),
            "body": f'{{"id":0,"state":"{state}"}}',
        }
        batch_df = completions.prepare(table(spark, RESPONSES, [response]))
        completions.absorb(batch_df, LoadId("stream", batch_id))
        return completions.read().select("submitted_at", "final_state").collect()

    assert ingest_response(0, 900, "GET", "cancelled") == []
    assert ingest_response(1, -900, "POST", "waiting") == [(at(-900), "cancelled")]
    assert ingest_response(2, -950, "GET", "error") == [(at(-900), "cancelled")]
    assert ingest_response(3, -901, "POST", "waiting") == [(at(-901), None)]
    assert ingest_response(4, -950, "POST", "waiting") == [(at(-950), "error")]


def test_batch_of_new_app_ids_skips_existing_dedup_state_files(
    spark, tmp_path, configure
):
    configure({SMALL_FILE_SETTING: "0", "spark.sql.files.maxRecordsPerFile": "1000"})

    def make_line_keys(start, end):
        app_id = format_string("application_%06d", "id").alias("app_id")
        position_cols = lit(1).alias("container_no"), lit(1).alias("line_no")
        return spark.range(start, end).select(app_id, *position_cols)

    dedup_state = app_logs.AppErrors(spark, tmp_path).seen
    dedup_state.merge(make_line_keys(0, 20_000), LoadId("history"))
    assert len(dedup_state.files()) == 20
    assert dedup_state.read_around(make_line_keys(20_000, 40_000)).inputFiles() == []
    with_duplicate_df = make_line_keys(20_000, 40_000).union(make_line_keys(77, 78))
    assert len(dedup_state.read_around(with_duplicate_df).inputFiles()) == 1
    assert_rows_equal(
        dedup_state.lookup(with_duplicate_df, with_duplicate_df.columns),
        make_line_keys(77, 78),
    )
