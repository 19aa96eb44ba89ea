import hashlib
import random
from collections import Counter

from pyspark.sql.functions import col, when

from gatehouse.llm import jobs
from gatehouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.local import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from tests.support import assert_meets_specification, assert_rows_equal


def test_job_meets_specification(spark, data_dir):
    assert_meets_specification(spark, jobs.exact_duplicate_groups, data_dir)


def test_misra_gries_finds_all_heavy_hitters_within_error_bound(spark):
    rng = random.Random(1)
    keys = [int(rng.paretovariate(0.4)) % 10**9 for _ in range(5000)]
    df = create_local_dataframe(spark, zip(keys), "key long").repartition(3)
    estimates = dict(misra_gries(df, "key", 15).collect())
    true_counts = Counter(keys)
    max_error = 5000 / 16
    assert len(estimates) <= 15
    assert {
        key for key, count in true_counts.items() if count > max_error
    } <= estimates.keys()
    assert all(
        true_counts[key] - max_error <= count <= true_counts[key]
        for key, count in estimates.items()
    )
    assert any(count < true_counts[key] for key, count in estimates.items())


def test_deduplicates_frequent_and_infrequent_digests_consistently(spark):
    group_key = when(col("id") % 3 == 1, -1).otherwise(col("id") % 500)
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), group_key.cast("string").alias("text")
    )
    ids_by_text = {}
    for doc_id, text in sorted(docs.collect()):
        ids_by_text.setdefault(text, []).append(doc_id)
    assert_rows_equal(
        find_exact_duplicates(docs, counters=4).drop("text_sha256"),
        [
            (member_id, ids[0], len(ids), member_id == ids[0])
            for ids in ids_by_text.values()
            for member_id in ids
        ],
    )
    deduped = drop_exact_duplicates(docs, counters=4)
    assert_rows_equal(deduped, [(ids[0], text) for text, ids in ids_by_text.items()])
    plan = PlanReport.of(deduped)
    assert plan.shuffles == 1 and not plan.runs_python
    assert plan.tree.index(" Exchange") < plan.tree.index("BroadcastHashJoin")


def test_collapses_only_ascii_whitespace_without_trimming(spark):
    texts = ["a b", "a \x0b\x0c b", " a b", "\n\na b", "a\u00a0b", "A b"]
    actual = sorted(find_exact_duplicates(documents(spark, enumerate(texts))).collect())
    assert [row.keep_id for row in actual] == [0, 0, 2, 2, 4, 5]
    assert actual[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    assert_rows_equal(
        find_exact_duplicates(docs).drop("text_sha256"),
        [
            *[(1, 1, 3, True), (1, 1, 3, False), (2, 1, 3, False)],
            *[(3, 3, 3, True), (4, 3, 3, False), (None, 3, 3, False)],
            *[(doc_id, doc_id, 1, True) for doc_id in (5, None, None, 6, 6, 7)],
        ],
    )
    deduped = drop_exact_duplicates(docs)
    rows = docs.collect()
    assert deduped.dtypes == docs.dtypes
    assert_rows_equal(deduped, [rows[n] for n in (0, 3, 5, 6, 7, 8, 9, 10)])


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )
