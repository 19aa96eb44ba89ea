import re
import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from gatehouse.llm import jobs, slices
from gatehouse.llm.language import (
    _count_ngrams,
    identify_languages,
    sample_per_language,
    train_language_model,
)
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.dataset import load
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages; the first is written in two scripts.
SCRIPTS = [("two", "aeikmnt"), ("two", "абвгдежз"), ("one", "oulrsdw")]
# Synthetic text fragments, including deliberately invalid UTF-8.
FRAGMENTS = [
    *map(
        str.encode,
        [" ", ", ", "\r\n", "\0", "42", "a", "Word", "ΟΣ", "İ", "\u00a0", "½", "😀"],
    ),
    *(b"\xc3", b"\xe2\x82", b"\xed\xa0\x80"),
]


def examples(spark):
    rows = [
        (n, generate_text(n, 60, SCRIPTS[n % 3][1]), SCRIPTS[n % 3][0])
        for n in range(300)
    ]
    return documents(spark, rows)


def reference_counts(text):
    normalized = (
        b" ".join(re.findall(rb"[A-Za-z\x80-\xff]+", text))
        .decode(errors="replace")
        .lower()
    )
    padded = f" {normalized} " if any(map(str.isalpha, normalized)) else ""
    counts = Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for character in padded[start : start + 3]:
            ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 17] += 1
    return sorted(counts.items())


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(examples(spark))


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = load(spark, data_dir, "documents").select("doc_id", "lang")
    rows = jobs.language_predictions(spark, data_dir).join(labels, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels.count() and 0.25 < len(held_out) / len(rows) < 0.42
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_model_learns_unit_centroid_per_script(model):
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    script_centroids = model.centroids[:, np.array(model.languages) == "two"]
    assert (script_centroids.T @ script_centroids).min() < 0.1
    for language, alphabet in SCRIPTS:
        nearest, score, rejected = model.nearest(
            generate_text(999, 80, alphabet).encode()
        )
        assert (nearest, rejected) == (language, False) and score > 0.7


def test_rejects_unknown_script(spark, model):
    result = identify_languages(
        documents(spark, [(1, generate_text(1, 80, "αβγδεζηθ"))]), model
    )
    row = result.first()
    assert (row.language, row.rejected) == ("und", True) and row.nearest in (
        "one",
        "two",
    )
    assert PlanReport.of(result).shuffles == 0


def test_long_text_is_not_truncated(model):
    text = "1234 " * 50_000 + generate_text(5, 40, SCRIPTS[2][1])
    assert model.nearest(text.encode())[0] == "one"


@given(
    st.lists(st.sampled_from(FRAGMENTS)).map(b"".join), st.sampled_from([1, 5, 1000])
)
@example(b"", 1000)
@example(b" 1, 2 ", 1000)
@example(b"  a  b,  c -- d  ", 5)
def test_ngram_counts_match_reference(text, slice_bytes):
    with patch.object(slices, "SLICE_BYTES", slice_bytes):
        assert list(zip(*_count_ngrams(text))) == reference_counts(text)


def test_ngram_counting_avoids_per_word_allocations():
    text = b"ab, cd ef " * 5000
    _count_ngrams(text)
    tracemalloc.start()
    try:
        _count_ngrams(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Each character needs 4 bytes for its code point, 12 for three hashes and 12 for three features.
    assert peak_bytes < 32 * len(text)


def test_model_is_independent_of_partitioning(spark):
    first, second = (
        train_language_model(examples(spark).repartition(n), examples_per_language=50)
        for n in (1, 5)
    )
    assert (
        np.array_equal(first.centroids, second.centroids)
        and first.radii == second.radii
    )


def test_duplicate_rows_do_not_inflate_sample(spark):
    df = spark.range(3000).selectExpr(
        "'en' AS language", "IF(id < 2000, id / 2000, 0) AS draw"
    )
    assert sample_per_language(df, {"en": 3000}, wanted=100).count() == 67


def test_edge_case_rows(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (8, "12 + ½ → 3!", "fr")])
    )
    model = train_language_model(docs)
    assert model.languages == ["de", "en"]
    rows = identify_languages(docs, model).collect()
    assert [row.doc_id for row in rows] == [doc.doc_id for doc in docs.collect()]
    assert [
        row.nearest for row in rows
    ] == "en en en und und und en en de en en und und".split()
    assert all((row.score == 0) == (row.nearest == "und") for row in rows)


def test_empty_table(spark):
    model = train_language_model(documents(spark, []))
    assert model.nearest(b"some text") == ("und", 0.0, True)
    assert identify_languages(documents(spark, []), model).collect() == []
