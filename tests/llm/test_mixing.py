import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, xxhash64

from gatehouse.llm import jobs
from gatehouse.llm.mixing import (
    MixConfig,
    allocate_copies,
    cyclic_weights,
    mix_sources,
    compute_source_targets,
)
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.local import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    run_spec_sql,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            s: 2 * sizes[s] if s in capped else budget_per_weight * weights[s]
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_job_meets_all_source_targets(spark, data_dir):
    rows = jobs.source_mix(spark, data_dir).collect()
    assert_rows_equal([row[:3] for row in rows], run_spec_sql(data_dir, "source_sizes"))
    sizes = {row.source: row.source_size for row in rows}
    targets = reference_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(sizes))}
    )
    sampled_sizes = Counter()
    for row in rows:
        sampling_rate = targets[row.source] / row.source_size
        assert row.target == pytest.approx(targets[row.source])
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2
        assert row.taken == row.copies * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_samples_lowest_pareto_ranks_regardless_of_partitioning(spark):
    docs = spark.range(6000).select(
        col("id").alias("doc_id"),
        repeat(lit("w "), (64 + col("id") % 40).cast("int")).alias("text"),
        lit("hot").alias("source"),
    )
    config = MixConfig({"hot": 1}, share=0.3, seed=5)
    rows = allocate_copies(docs, config).collect()
    assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.01)

    hashes = dict(docs.select("doc_id", xxhash64(lit(5), "doc_id", "text")).collect())
    strata = defaultdict(list)
    for row in rows:
        strata[math.floor(4 * math.log2(row.size))].append(row)
    for members in strata.values():
        sample_size = sum(m.copies for m in members)
        total_words = sum(m.size for m in members)
        ranks = {}
        for member in members:
            uniform = hashes[member.doc_id] % 2**64 / 2**64
            inclusion_prob = sample_size * member.size / total_words
            ranks[member] = (
                uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))
            )
        assert sample_size == pytest.approx(0.3 * len(members), abs=2)
        assert set(sorted(members, key=ranks.get)[:sample_size]) == {
            m for m in members if m.copies
        }

    mixed = mix_sources(docs.repartition(5), config)
    assert_rows_equal(
        mixed.select("doc_id"), [(row.doc_id,) for row in rows if row.copies]
    )


def test_duplicates_tied_at_cutoff_fill_only_remaining_quota(spark):
    unique_rows = [(n, "a b c d", None, "hot") for n in range(20)]
    duplicate_rows = [(None, "w x y z", None, "hot")] * 280 + [
        (7, "w x", None, None)
    ] * 600
    docs = with_clashing_columns(
        documents(spark, unique_rows + duplicate_rows)
    ).repartition(3)
    config = MixConfig({"hot": 1, None: 1}, share=1.25)
    source_totals = (
        allocate_copies(docs, config)
        .groupBy("source", "target")
        .agg(F.sum("taken"), count("*"))
    )
    assert_rows_equal(
        source_totals, [("hot", 1500.0, 1500, 300), (None, 1500.0, 1500, 600)]
    )
    mixed = mix_sources(docs, config)
    assert mixed.dtypes == docs.dtypes
    assert_rows_equal(mixed.groupBy("source").count(), [("hot", 375), (None, 750)])


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [(10, 3.0), (110, 2.0), (300, 1.0), (0, 5.0), (80, 0.0)]
    sources = create_local_dataframe(spark, rows, "source_size long, weight double")
    for share, expected in [(1.0, [20, 220, 260, 0, 0]), (9.0, [20, 220, 600, 0, 0])]:
        targets = compute_source_targets(sources, share, max_repeats=2)
        assert_rows_equal(
            targets, [(*row, float(target)) for row, target in zip(rows, expected)]
        )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "\uffee", "\U0001f600", None]
    docs = documents(
        spark, [(n, "x", None, source) for n, source in enumerate(sorted_sources * 2)]
    )
    assert_rows_equal(
        cyclic_weights(docs, (3, 1, 2)), zip(sorted_sources, [3.0, 1.0, 2.0] * 2)
    )


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    mixed = mix_sources(docs, MixConfig({"a": 1, "b": 1, None: 1}, share=2))
    eligible_rows = [
        row for row in docs.collect() if (row.text or "").strip() and row.source != "é"
    ]
    assert mixed.dtypes == docs.dtypes
    assert_rows_equal(mixed, eligible_rows * 2)
    assert PlanReport.of(mixed).shuffles == 0


def test_empty_table(spark):
    docs = documents(spark, [])
    assert allocate_copies(docs, jobs.build_default_mix(docs)).collect() == []
