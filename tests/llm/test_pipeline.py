import re
from collections import Counter

import corpus_pipeline
from gatehouse.plans.workspace import materialize
from gatehouse.sources.dataset import load
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_connected_components,
    documents,
    with_clashing_columns,
)
from tests.llm.test_packing import count_sequences
from tests.llm.test_simhash import find_near_duplicate_pairs, reference_simhash


def run_stages(spark, docs, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        assert name == corpus_pipeline.STAGES[-1][0] or result.dtypes == docs.dtypes
        results.append((docs := result).collect())
    return results


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    filtered, exact_deduped, near_deduped, mixed, chunks = run_stages(
        spark, docs, data_dir
    )
    assert (
        set(mixed)
        <= set(near_deduped)
        < set(exact_deduped)
        < set(filtered)
        < set(docs.collect())
    )

    labels = load(spark, data_dir, "labels").collect()
    retained_ids = {doc.doc_id for doc in filtered}
    misclassified = [
        label for label in labels if (label.doc_id in retained_ids) == bool(label.toxic)
    ]
    assert len(misclassified) <= 0.02 * len(labels)

    first_doc_by_text = {
        re.sub(r"[ \t-\r]+", " ", doc.text): doc
        for doc in sorted(filtered, reverse=True)
    }
    assert sorted(exact_deduped) == sorted(first_doc_by_text.values())

    simhashes = {doc.doc_id: reference_simhash(doc.text) for doc in exact_deduped}
    canonical_ids = set(
        reference_connected_components(
            simhashes, find_near_duplicate_pairs(simhashes, 4)
        ).values()
    )
    assert sorted(doc.doc_id for doc in near_deduped) == sorted(canonical_ids)

    words_before, words_after = (
        sum(len(doc.text.split()) for doc in stage) for stage in (near_deduped, mixed)
    )
    assert (
        abs(words_after / words_before - 1.5) < 0.01
        and max(Counter(mixed).values()) == 2
    )

    assert Counter(c.doc_id for c in chunks if c.piece == 0) == Counter(
        d.doc_id for d in mixed
    )
    assert count_sequences(chunks, 2048) <= 1.02 * sum(c.length for c in chunks) / 2048
    rerun = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(chunk[:5] for chunk in rerun) == sorted(chunk[:5] for chunk in chunks)


def test_edge_case_rows(spark, data_dir):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    filtered, exact_deduped, near_deduped, mixed, chunks = run_stages(
        spark, docs, data_dir
    )
    assert (len(filtered), len(exact_deduped), len(near_deduped)) == (12, 8, 7)
    assert mixed and sum(chunk.piece == 0 for chunk in chunks) == len(mixed)


def test_empty_table(spark, data_root):
    assert (
        run_stages(spark, documents(spark, []), str(data_root / "sf0.001")) == [[]] * 5
    )
