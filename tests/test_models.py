"""Evaluate the models on a month of data held out from training."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

import gatehouse as gh
from gatehouse.models import session_failure, statement_runtime
from gatehouse.sources.dataset import load
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import assert_rows_equal, at, connect_duckdb, table

CUTOFF = "2024-02-01"


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.65), ("sf0.1", 0.8)])
def test_failure_model_meets_minimum_holdout_auc(
    spark, data_root, tmp_path, scale, least_area
):
    dataset_dir = data_root / scale
    result_df = session_failure.predict_session_failure(
        spark, dataset_dir, output=tmp_path / "model"
    )
    labeled_pdf = result_df.where("did_fail IS NOT NULL").toPandas()
    failed = labeled_pdf.did_fail.astype(bool)
    u_statistic = (
        labeled_pdf.failure_risk.rank()[failed].sum()
        - failed.sum() * (failed.sum() + 1) / 2
    )
    assert u_statistic / (failed.sum() * (~failed).sum()) >= least_area
    assert labeled_pdf.failure_risk.mean() == pytest.approx(failed.mean(), abs=0.07)

    holdout_df = gh.since(
        load(spark, dataset_dir, "connect_attempts"), "started_at", CUTOFF
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    rescored_df = session_failure.score(
        model, holdout_df, load(spark, dataset_dir, "cluster_queues")
    )
    assert_rows_equal(rescored_df, result_df.drop("did_fail"))


def test_holdout_labels_do_not_leak_into_failure_risk(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    train_ids = {
        row[0] for row in tables["connect_attempts"] if row[2].isoformat() < CUTOFF
    }
    tables["session_records"] = [
        row for row in tables["session_records"] if row[1] in train_ids
    ]
    with_labels, without_labels = (
        session_failure.predict_session_failure(spark, dataset_dir)
        .drop("did_fail")
        .collect()
        for dataset_dir in (awkward_dir, write_tables(tmp_path, tables))
    )
    assert_rows_equal(with_labels, without_labels)
    assert all(0 <= row.failure_risk <= 1 for row in with_labels)


@pytest.mark.parametrize(
    ("states", "risk"), [([], 0.5), (["idle"] * 3, 0), (["dead"], 1)]
)
def test_failure_model_handles_empty_or_single_class_training_data(spark, states, risk):
    attempts_df = table(
        spark, "connect_attempts", [{"attempt_id": n} for n in range(4)]
    )
    sessions = [
        {"session_id": n, "attempt_id": n, "state": state}
        for n, state in enumerate(states)
    ]
    queues_df = table(spark, "cluster_queues", [])
    model = session_failure.train(
        attempts_df, table(spark, "session_records", sessions), queues_df
    )
    risks = [
        row.failure_risk
        for row in session_failure.score(model, attempts_df, queues_df).collect()
    ]
    assert risks == pytest.approx([risk] * 4, abs=0.4)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_runtime_error_is_at_most_half_of_constant_baseline(
    spark, data_root, tmp_path, scale
):
    dataset_dir = data_root / scale
    baseline_sql = f"""
        SELECT avg(ln(1 + epoch(completed_at - submitted_at)))
        FROM (SELECT DISTINCT ON (record_id) * FROM statement_records)
        WHERE code_text IS NOT NULL AND submitted_at < '{CUTOFF}'
          AND completed_at >= submitted_at"""
    (baseline,) = connect_duckdb(dataset_dir).execute(baseline_sql).fetchone()
    result_df = statement_runtime.predict_statement_runtime(
        spark, dataset_dir, output=tmp_path / "model"
    )
    labeled_pdf = result_df.where("actual_seconds IS NOT NULL").toPandas()
    actual = np.log1p(labeled_pdf.actual_seconds)
    predicted = np.log1p(labeled_pdf.predicted_seconds)
    assert abs(actual - predicted).mean() <= 0.5 * abs(actual - baseline).mean()

    rescored_df = statement_runtime.score(
        PipelineModel.load(str(tmp_path / "model")),
        gh.since(load(spark, dataset_dir, "statement_records"), "submitted_at", CUTOFF),
        load(spark, dataset_dir, "session_records"),
        load(spark, dataset_dir, "connect_attempts"),
    )
    assert_rows_equal(rescored_df, result_df)


def test_every_holdout_statement_has_finite_non_negative_prediction(spark, awkward_dir):
    holdout_sql = f"""
        SELECT DISTINCT record_id,
               CASE WHEN completed_at >= submitted_at THEN epoch(completed_at - submitted_at) END
        FROM statement_records WHERE code_text IS NOT NULL AND submitted_at >= '{CUTOFF}'"""
    result = statement_runtime.predict_statement_runtime(spark, awkward_dir).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        connect_duckdb(awkward_dir).execute(holdout_sql).fetchall(),
    )
    assert all(0 <= row.predicted_seconds < float("inf") for row in result)


@pytest.mark.parametrize("seconds", [3.0, 20 * 86_400.0])
def test_runtime_model_trains_on_single_statement(spark, seconds):
    record = {
        "record_id": 1,
        "code_text": "",
        "submitted_at": at(),
        "completed_at": at(seconds),
    }
    statements_df = table(spark, "statement_records", [record])
    lookup_dfs = table(spark, "session_records", []), table(
        spark, "connect_attempts", []
    )
    model = statement_runtime.train(statements_df, *lookup_dfs)
    assert_rows_equal(
        statement_runtime.score(model, statements_df, *lookup_dfs),
        [(1, seconds, seconds)],
    )
