"""Corpus preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return unmodified rows of ``docs``.
``sf_dir`` is the data directory, which contains the labelled training data for the toxicity model.
See each operator's module for how it handles nulls, ties, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm import jobs
from gatehouse.llm.exact_dedup import drop_exact_duplicates
from gatehouse.llm.mixing import mix_sources
from gatehouse.llm.packing import pack_documents
from gatehouse.llm.simhash import drop_near_duplicates
from gatehouse.llm.toxicity import drop_toxic
from gatehouse.plans.workspace import materialize
from gatehouse.sources.dataset import load


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Null and empty texts are kept."""
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster of SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears up to twice and keeps its id."""
    return mix_sources(docs, jobs.build_default_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates.

    Returns one row per chunk, with its position and token ids.
    """
    return jobs.with_checksums(pack_documents(docs, jobs.read_tokenizer()), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results in the shared workspace."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
