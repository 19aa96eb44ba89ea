import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from gatehouse.llm import jobs
from gatehouse.llm.hamming import find_component_roots
from gatehouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    simhash,
    build_table_masks,
)
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.dataset import load
from gatehouse.sources.local import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_connected_components,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, radius):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def generate_mutated_fingerprints(seed, count, max_flips):
    """Generate fingerprints by flipping bits in earlier ones, with occasional random values."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 20])
def test_bit_sliced_comparison_matches_popcount_reference(radius):
    fingerprints = generate_mutated_fingerprints(radius, 500, radius + 2)
    buckets = np.repeat(np.arange(7), [1, 63, 64, 2, 130, 239, 1])
    edges = find_near_duplicate_pairs(dict(enumerate(fingerprints.tolist())), radius)
    expected = reference_connected_components(
        range(500), [(a, b) for a, b in edges if buckets[a] == buckets[b]]
    )
    assert find_component_roots(buckets, fingerprints, radius).tolist() == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**6, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_at_least_one_table_mask_excludes_four_flipped_bits(count, tables):
    masks = build_table_masks(count, 4)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize("slice_rows", [16, 8192])
def test_large_buckets_preserve_connected_components(spark, configure, slice_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    fingerprints = {
        value: value for value in generate_mutated_fingerprints(3, 900, 6).tolist()
    }
    df = create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(df, slice_rows=slice_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )


def test_dense_cluster_is_connected_with_linear_edge_count(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(63), 2)]
    edges = link_fingerprints(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert len(edges) < 5 * len(fingerprints)
    assert set(reference_connected_components(fingerprints, edges).values()) == {3}


def test_job_matches_brute_force_reference(spark, data_dir):
    docs = load(spark, data_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    groups = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, data_dir),
        [
            (doc_id, f"{value:016x}", groups[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    df = spark.range(1).select(simhash(lit(" Two\tWÖRDS ")), xxhash64(lit("two wÖrds")))
    actual, expected = df.first()
    assert actual == expected


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    group_ids = [1, 1, 1, 3, 3, 3, None, None, 6, 6, 7, 3]
    assert_rows_equal(
        find_near_duplicates(docs),
        [
            (doc[0], f"{reference_simhash(doc[1]):016x}", n)
            for doc, n in zip(EDGE_CASE_DOCUMENTS, group_ids)
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = docs.collect()
    assert deduplicated_df.dtypes == docs.dtypes
    # One shuffle selects each group's representative; the other moves the document text.
    assert PlanReport.of(deduplicated_df).shuffles == 2
    assert_rows_equal(deduplicated_df, [rows[n] for n in (0, 3, 6, 7, 8, 9, 10)])


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
