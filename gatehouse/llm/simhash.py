"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Documents are linked if their 64-bit fingerprints are within Hamming distance ``max_distance``, and
each connected component forms a duplicate group. The search is exact:

1. Fingerprints are deduplicated, so exact copies add no further cost.
2. The bits are split into blocks. Two linked fingerprints differ in at most ``max_distance``
   blocks, so they share a bucket in at least one of the tables keyed by the remaining blocks.
3. Each bucket uses bit-sliced comparison (see ``hamming``) and emits a spanning forest, not all
   pairs. Skewed buckets are split into slices, and each pair of slices is compared separately.
4. The forests are merged into connected components on the cluster.

A null or blank text has fingerprint zero and is linked like any other. A text shorter than one
shingle is treated as a single shingle, and long texts are not truncated. Ids are only used to label
groups: null ids sort last, and duplicate ids do not link rows. Empty input produces an empty
result, and other columns do not affect matching.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from gatehouse.llm.columns import wrap_rows, nulls_last_key, unwrap_rows, to_utf8_bytes
from gatehouse.llm.hamming import BITS, pack_bits, find_component_roots, unpack_bits
from gatehouse.llm.slices import iter_text_slices
from gatehouse.operators.graphs import connected_components
from gatehouse.operators.joins import balanced_join
from gatehouse.plans.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SLICE_ROWS = 8192

_MEAN_BUCKET_ROWS = 2048


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a long: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every shingle occurrence counts.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprints(to_utf8_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row.

    ``fingerprint`` is 16 hex digits, and ``component_id`` is the smallest id in the row's group.
    """
    members = _members(docs, id_column, text_column, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("place.value").alias("component_id")
    )
    return balanced_join(members, component_ids, "root").select(
        col("place.value").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per duplicate group, choosing the smallest id."""
    members = _members(docs, id_column, text_column, shingle_words, max_distance)
    representatives = members.groupBy("root").agg(F.min("place").alias("place"))
    # A single aggregation both joins and deduplicates, so texts are shuffled only once.
    rows_by_key = (
        wrap_rows(docs, place=_row_sort_key(id_column, text_column))
        .unionByName(representatives, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            count("root").alias("groups_led"),
        )
    )
    return unwrap_rows(rows_by_key.filter("groups_led > 0"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``(source, target)`` edges spanning each group of linked ``fingerprint`` values.

    There are fewer edges than bucket entries, regardless of the number of near-duplicate pairs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, got {max_distance}"
        )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in build_table_masks(distinct.count(), max_distance)
    )
    entries = distinct.select(
        explode(array(*bucket_keys)).alias("bucket"), "fingerprint"
    )
    return (
        _split_skewed_buckets(entries, slice_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_build_spanning_forests, radius=max_distance),
            "source long, target long",
        )
    )


def build_table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the key bitmask for each table. Larger inputs use more tables with longer keys."""
    for num_blocks in range(max_distance + 1, BITS + 1):
        key_bits = BITS * (num_blocks - max_distance) // num_blocks
        if num_fingerprints >> key_bits <= _MEAN_BUCKET_ROWS:
            break
    bit_to_block = np.arange(BITS) % num_blocks
    block_combinations = combinations(range(num_blocks), num_blocks - max_distance)
    return [
        pack_bits(np.isin(bit_to_block, blocks)).item() for blocks in block_combinations
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(
            axis=0, dtype=np.min_scalar_type(len(hashes))
        )
        num_shingles += len(hashes)
    return pack_bits(2 * bit_counts > num_shingles).item()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles that end in each slice of the text."""
    words, total_words = [], 0
    for text_slice in iter_text_slices(text):
        new_words = text_slice.lower().split()
        words = words[max(0, len(words) + 1 - shingle_words) :] + new_words
        total_words += len(new_words)
        yield map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if 0 < total_words < shingle_words:
        yield [b" ".join(words)]


def _row_sort_key(id_column: str, text_column: str) -> Column:
    """Build a sort key on id, using the text hash as a tiebreaker."""
    return nulls_last_key(id_column, xxhash64(text_column).alias("content"))


def _members(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's sort key (``place``), ``fingerprint`` and group ``root`` fingerprint."""
    fingerprints = materialize(
        docs.select(
            _row_sort_key(id_column, text_column).alias("place"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    members = balanced_join(fingerprints, components, {"fingerprint": "node"}, "left")
    return materialize(members.withColumn("root", coalesce("root", "fingerprint")))


def _split_skewed_buckets(entries: DataFrame, slice_rows: int) -> DataFrame:
    """Replace each skewed bucket with one bucket per pair of its slices."""
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    skewed_buckets = materialize(slice_counts.filter("slices > 2"))
    slice_id = pmod(xxhash64("fingerprint"), col("slices"))
    other_slices = array_remove(sequence(lit(0), col("slices") - 1), slice_id)
    pair_buckets = transform(
        other_slices,
        lambda other: xxhash64(
            "bucket", least(slice_id, other), greatest(slice_id, other)
        ),
    )
    return balanced_join(entries, skewed_buckets, "bucket", "left").select(
        explode(coalesce(pair_buckets, array("bucket"))).alias("bucket"), "fingerprint"
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        roots = fingerprints[find_component_roots(buckets, fingerprints, radius)]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {"source": fingerprints[is_non_root], "target": roots[is_non_root]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input on bucket boundaries as 2 x n arrays of buckets and fingerprints."""
    remainder = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        entries = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        complete, remainder = np.hsplit(
            entries, [np.searchsorted(entries[0], entries[0, -1])]
        )
        if complete.size:
            yield complete
    if remainder.size:
        yield remainder
