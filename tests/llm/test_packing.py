import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from gatehouse.llm import jobs
from gatehouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from gatehouse.llm.tokens import Encoder
from gatehouse.sources.dataset import load
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from tests.support import assert_rows_equal

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x01",
    "\u00a0",
    "\u0301",
    "'s",
    "Σİ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def definition():
    return jobs.read_tokenizer()


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoder_and_tokenizer(request):
    filename, by_word = request.param
    tokenizer_json = jobs.read_tokenizer(Path(os.environ["TOKENIZER_DIR"], filename))
    encoder = Encoder(tokenizer_json, cached_words=40)
    assert encoder.by_word == by_word
    return encoder, Tokenizer.from_str(tokenizer_json)


def reference_chunks(docs, tokenizer_json, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text, *_ in docs:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(chunks, capacity):
    """Count the sequences, asserting that each is contiguous and fits within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(texts=st.lists(TEXTS, max_size=5))
def test_encoder_ids_match_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    actual = encoder.encode(pa.array(["not this one", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in actual] == expected


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bins, offsets, is_open = best_fit_decreasing(
        np.array([1, 4, 5, 7, 9]), PackingConfig(capacity=10)
    )
    assert bins.tolist() == [2, 2, 2, 3, 4] and offsets.tolist() == [9, 5, 0, 0, 0]
    assert is_open.tolist() == [False, False, False, True, True]


def test_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, data_dir, definition
):
    chunks = jobs.packed_pieces(spark, data_dir).collect()
    expected = reference_chunks(
        load(spark, data_dir, "documents").collect(), definition, 2048
    )
    assert_rows_equal(
        [c[:5] for c in chunks], [(*e[:4], zlib.crc32(e[4])) for e in expected]
    )
    assert count_sequences(chunks, 2048) <= 1.005 * math.ceil(
        sum(c.length for c in chunks) / 2048
    )


def test_tree_merge_combines_underfull_bins_across_partitions(spark, definition):
    docs = spark.range(16, numPartitions=16).select(col("id").alias("doc_id"))
    config = PackingConfig(capacity=16, fan_in=3, open_bins=2)
    chunks = pack_documents(
        docs.withColumn("text", lit("a")), definition, config
    ).collect()
    assert count_sequences(chunks, 16) == 3


def test_merges_windows_within_single_partition(spark, definition):
    docs = documents(spark, [(n, "a") for n in range(16)]).coalesce(1)
    config = PackingConfig(capacity=16, window_ids=1)
    assert count_sequences(pack_documents(docs, definition, config).collect(), 16) == 2


def test_preserves_bins_that_cannot_be_merged(spark, definition):
    docs = documents(spark, [(n, "a b c d e") for n in range(60)]).repartition(4)
    config = PackingConfig(capacity=10, window_ids=256, open_bins=1)
    assert count_sequences(pack_documents(docs, definition, config).collect(), 10) == 60


def test_edge_case_rows(spark, definition):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    packed = pack_documents(docs, definition)
    chunks = packed.collect()
    assert_rows_equal(
        [chunk[:5] for chunk in chunks],
        reference_chunks(EDGE_CASE_DOCUMENTS, definition, 2048),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == count_sequences(chunks, 2048)
    assert all(sequences[c.sequence_id].startswith(c.ids, 4 * c.offset) for c in chunks)


def test_empty_table(spark, definition):
    assert pack_documents(documents(spark, []), definition).collect() == []
