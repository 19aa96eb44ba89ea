import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from gatehouse.llm import chain, jobs
from gatehouse.llm.chain import (
    SparseMatrix,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from gatehouse.llm.toxicity import (
    drop_toxic,
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.dataset import load
from gatehouse.sources.local import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

# Made-up words stand in for toxic ones.
CATEGORIES = ("insult", "threat", "toxic")
SLURS = ["grobnak grobnak", "zapzorch zapzorch", "", "", ""]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{generate_text(n, 40)} {SLURS[n % 5]}", n % 5 == 0, n % 5 == 1, n % 5 < 2)
        for n in range(200)
    ]
    schema = "text string, insult boolean, threat boolean, toxic boolean"
    return train_toxicity_model(create_local_dataframe(spark, rows, schema), CATEGORIES)


def test_job_has_high_recall_and_low_false_positive_rate_on_holdout(
    spark, data_root, tmp_path
):
    labels = load(spark, data_root / "sf0.1", "labels")
    is_holdout = pmod(xxhash64("doc_id"), lit(4)) == 0
    labels.filter(~is_holdout).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    holdout_df = labels.filter(is_holdout).select("doc_id", col("toxic").alias("truth"))
    scores = jobs.toxicity_scores(spark, str(tmp_path)).join(holdout_df, "doc_id")
    positive_rates = dict(
        scores.groupBy("truth").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rates[1] >= 0.95 and positive_rates[0] <= 0.005


def test_distinguishes_categories_at_any_text_position(spark, model):
    texts = [
        "GROBNAK, grobnak!",
        generate_text(777, 2000) + " zapzorch" * 30,
        generate_text(778, 40),
    ]
    scores = score_toxicity(documents(spark, enumerate(texts)), model)
    assert_rows_equal(
        scores.selectExpr("doc_id", "toxic", "p_insult > 0.5", "p_threat > 0.5"),
        [(0, True, True, False), (1, True, False, True), (2, False, False, False)],
    )
    assert PlanReport.of(scores).shuffles == 0


def test_chained_classifiers_use_earlier_probabilities():
    labels = np.arange(200) % 4 == 0
    row_indices = np.flatnonzero(labels)
    matrix = SparseMatrix.of(
        row_indices, row_indices % 20, np.ones(len(row_indices)), (200, 20)
    )
    first, second = fit_chain(matrix, [labels, labels], np.arange(200) // 50)
    assert second.chain_weights[0] > 1
    assert np.array_equal(predict_chain([first, second], matrix)[:, 1] > 0.5, labels)


def test_chained_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    # Each row has a unique feature, so only a model trained on that row can predict its label.
    labels = np.arange(80) % 2 == 0
    folds = np.arange(80) // 20
    matrix = SparseMatrix.of(range(80), range(80), np.full(80, 3.0), (80, 80))
    oof_probabilities = predict_out_of_fold(matrix, np.empty((80, 0)), labels, folds)
    assert oof_probabilities[labels].mean() == pytest.approx(
        oof_probabilities[~labels].mean()
    )

    chain_inputs, original_fit = [], chain._fit_link
    monkeypatch.setattr(
        chain,
        "_fit_link",
        lambda *args: chain_inputs.append(args[1]) or original_fit(*args),
    )
    classifiers = fit_chain(matrix, [labels, labels], folds)
    assert np.array_equal(chain_inputs[-1][:, 0], oof_probabilities)
    assert np.array_equal(predict_chain(classifiers, matrix)[:, 0] > 0.5, labels)


def test_training_sample_size_is_bounded(spark):
    docs = documents(spark, [(n % 100, f"text {n % 100}") for n in range(300)])
    labels = create_local_dataframe(
        spark, [(n, int(n < 5)) for n in range(100)], "doc_id long, toxic int"
    )
    examples = sample_labelled_examples(docs, labels, max_examples_per_class=20)
    assert_rows_equal(examples.groupBy("toxic").count(), [(True, 5), (False, 20)])
    with pytest.raises(ValueError, match="max_examples"):
        train_toxicity_model(examples, ["toxic"], max_examples=10)


def test_edge_case_rows(spark, model):
    toxic_rows = [(None, SLURS[0], None, None)] * 2
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS + toxic_rows))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df, docs.collect()[:-2])

    labels = [(1, 1), (1, 0), (2, None), (3, 1), (None, 1), (7, 0), (99, 1)]
    examples = sample_labelled_examples(
        docs, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert_rows_equal(examples.groupBy("toxic").count(), [(True, 2), (False, 1)])
    scores = score_toxicity(docs, train_toxicity_model(examples, ["toxic"])).collect()
    assert [row.toxic for row in scores] == [False] * 14


def test_empty_table(spark):
    docs = documents(spark, [])
    model = train_toxicity_model(docs.withColumn("toxic", lit(True)), ["toxic"])
    assert score_toxicity(docs, model).collect() == []
    assert drop_toxic(documents(spark, [(1, SLURS[0])]), model).count() == 1
