import hashlib
from statistics import mean

import pytest
from pyspark.sql.functions import col, collect_list, lit

from gatehouse.llm import fingerprints as fp
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.dataset import load
from gatehouse.sources.local import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from tests.support import assert_rows_equal


def reference_fingerprint(text, lanes=64):
    lane_sums = [0] * lanes
    for paragraph in filter(None, (text or "").split("\n")):
        salted_inputs = (f"{n}:{paragraph}".encode() for n in range(lanes // 64))
        digest = b"".join(hashlib.sha512(data).digest() for data in salted_inputs)
        lane_sums = [lane + 2 * byte - 255 for lane, byte in zip(lane_sums, digest)]
    return "".join(f"{lane % 2**32:08x}" for lane in lane_sums)


def compute_similarities(spark, pairs):
    df = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprints = df.select(*(fp.fingerprint(name).alias(name) for name in df.columns))
    return [
        row[0]
        for row in fingerprints.select(fp.fingerprint_similarity("a", "b")).collect()
    ]


@pytest.mark.parametrize("lanes", [64, 128])
def test_edge_case_rows_match_reference(spark, lanes):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    fingerprints = fp.fingerprint_documents(docs, lanes=lanes)
    assert_rows_equal(
        fingerprints,
        [(doc[0], reference_fingerprint(doc[1], lanes)) for doc in EDGE_CASE_DOCUMENTS],
    )
    assert not PlanReport.of(fingerprints).runs_python


def test_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a b\nb"]
    rows = sorted(
        fp.fingerprint_documents(documents(spark, enumerate(texts))).collect()
    )
    assert [row.fingerprint == rows[0].fingerprint for row in rows] == [
        True,
        True,
        False,
        False,
    ]


def test_stored_fingerprint_can_be_updated_incrementally(spark):
    stored = fp.from_hex(lit(reference_fingerprint("one\ntwo\nthree\ntwo")))
    updated = fp.insert(fp.remove_paragraphs(stored, lit("two\none")), lit("four"))
    actual = spark.range(1).select(fp.to_hex(updated)).first()[0]
    assert actual == reference_fingerprint("four\nthree\ntwo")


def test_replace_suffix_matches_full_recompute(spark):
    text = "ab\n\nç\U0001f600\nef"
    edits = [
        (text, n, suffix)
        for n in range(len(text) + 1)
        for suffix in ("", "\nx", "y\nz", None)
    ]
    df = create_local_dataframe(spark, edits, "text string, kept int, ending string")
    updated = fp.replace_suffix(fp.fingerprint("text"), *map(col, df.columns))
    actual = [row[0] for row in df.select(fp.to_hex(updated)).collect()]
    assert actual == [
        reference_fingerprint(text[:n] + (suffix or "")) for _, n, suffix in edits
    ]


def test_similarity_estimates_paragraph_overlap(spark):
    def build_text(trial, start):
        return "\n".join(f"{trial} {n}" for n in range(start, start + 20))

    shifts = [0, 5, 10, 20]
    scores = compute_similarities(
        spark, [(build_text(t, 0), build_text(t, s)) for s in shifts for t in range(30)]
    )
    means = [mean(scores[offset : offset + 30]) for offset in range(0, len(scores), 30)]
    assert means == pytest.approx([1, 0.75, 0.5, 0], abs=0.08)
    assert all(0 <= score <= 1 for score in scores)
    assert compute_similarities(spark, [("", None), ("", "a")]) == [1.0, 0.0]


def test_group_fingerprint_matches_concatenated_texts(spark, data_root):
    docs = load(spark, data_root / "sf0.001", "documents")
    texts_by_source = docs.groupBy("source").agg(collect_list("text"))
    expected = [
        (source, reference_fingerprint("\n".join(texts)))
        for source, texts in texts_by_source.collect()
    ]
    assert_rows_equal(fp.fingerprint_groups(docs, "source"), expected)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert fp.fingerprint_documents(docs).collect() == []
    assert fp.fingerprint_groups(docs, "source").collect() == []
