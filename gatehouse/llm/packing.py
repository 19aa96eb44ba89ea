"""Hierarchical best-fit packing of documents into training sequences (Ding et al., 2024).

1. Each task tokenizes its documents, splits only those longer than a sequence, and packs the pieces
   by best-fit decreasing. Nearly full bins are final, and their tokens are never shuffled.
2. Underfull bins are repacked as items in a tree reduction: first across neighbouring tasks, then
   across neighbouring groups. The reduction shuffles only bin ids and lengths.

Best fit leaves at most one bin at or below half capacity, and only such bins can be merged into
others. Few of a node's bins can therefore be improved, so only the emptiest move to the next level,
which bounds the group size. The rest are final. Each level is materialized to shared storage.

Bins are never split once packed, so input that is sorted by length should be shuffled first.

A null or empty text produces one piece containing only the end token. Every row is packed, so
duplicate rows and null ids produce their own pieces. Ties in length preserve input order. Empty
input produces no pieces, and other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
)

from gatehouse.llm.columns import null_to_empty
from gatehouse.llm.tokens import TOKEN_ID_DTYPE, Encoder
from gatehouse.plans.workspace import materialize

# Each partition's bin ids start at ``partition << _BIN_BITS``.
_BIN_BITS = 33
_TOKENIZE_BATCH_BYTES = 6 << 20
_PIECE_SCHEMA = """
    doc_id long, piece int, start long, length long, ids binary,
    sequence_id long, offset long, is_open boolean"""
_BIN_SCHEMA = (
    "leaf long, length long, node long, sequence_id long, offset long, is_open boolean"
)

Piece = tuple[int | None, int, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Sequences hold up to ``capacity`` tokens, and every document ends with ``end_id``. A bin is
    final once its fill ratio reaches ``nearly_full``. Each task packs about ``window_ids`` tokens
    at a time to bound memory use. Each tree level merges ``fan_in`` nodes, and each window or node
    passes its ``open_bins`` emptiest bins to the next level.
    """

    capacity: int = 2048
    end_id: int = 0
    nearly_full: float = 0.99
    window_ids: int = 1 << 22
    fan_in: int = 16
    open_bins: int = 256

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be positive, and fan_in at least 2")


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into ``(doc_id, piece, start, length, ids, sequence_id, offset)`` pieces.

    ``tokenizer_json`` is the content of a ``tokenizers`` file, and document ids must be integers.
    ``ids`` holds little-endian 32-bit token ids. ``start`` is the piece's token offset within its
    document, and ``offset`` is its token offset within its sequence. Sequences have no gaps.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    texts = docs.select(
        col(id_column).cast("long"), make_valid_utf8(null_to_empty(text_column))
    )
    pieces = materialize(
        texts.mapInArrow(
            partial(_pack_partition, shared=tokenizer_broadcast, packing=packing),
            _PIECE_SCHEMA,
        )
    )
    pending = pieces.filter("is_open").withColumnsRenamed(
        {"sequence_id": "leaf", "offset": "inner"}
    )
    assignments = _merge_underfull_bins(
        pending.groupBy("leaf").agg(F.sum("length").alias("length")), packing
    )
    repacked = pending.join(assignments, "leaf").withColumn(
        "offset", col("offset") + col("inner")
    )
    finalized = pieces.filter("NOT is_open").drop("is_open")
    return finalized.unionByName(repacked.select(*finalized.columns))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, doc_ids, offsets)`` training sequences.

    ``ids`` holds the token ids, and ``offsets`` holds the start position of each piece.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item), its offset within the bin, and
    whether that bin is open to further merging.
    """
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    free_list: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_fit = bisect_left(free_list, (length, 0))
        remaining, bin_id = (
            free_list.pop(best_fit)
            if best_fit < len(free_list)
            else (packing.capacity, item)
        )
        bins[item], offsets[item] = bin_id, packing.capacity - remaining
        if remaining > length:
            insort(free_list, (remaining - length, bin_id))
    max_slack = packing.capacity * (1 - packing.nearly_full)
    underfull = [
        bin_id for remaining, bin_id in reversed(free_list) if remaining > max_slack
    ]
    return bins, offsets, np.isin(bins, underfull[: packing.open_bins])


def _pack_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    # Workers cache broadcast values, so each worker reuses one encoder for all of this job's tasks.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    base_bin_id = TaskContext.get().partitionId() << _BIN_BITS
    for window in _iter_windows(
        _iter_pieces(batches, shared.value["encoder"], packing), packing.window_ids
    ):
        doc_ids, starts, ids = zip(*window)
        starts = np.array(starts)
        lengths = np.array(list(map(len, ids)))
        bins, offsets, is_open = best_fit_decreasing(lengths, packing)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "piece": pa.array(starts // packing.capacity, pa.int32()),
                "start": starts,
                "length": lengths,
                "ids": pa.array(
                    (tokens.tobytes() for tokens in ids), pa.binary(), size=len(ids)
                ),
                "sequence_id": base_bin_id + bins,
                "offset": offsets,
                "is_open": is_open,
            }
        )
        base_bin_id += len(window)


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, packing: PackingConfig
) -> Iterator[Piece]:
    """Yield ``(doc_id, start, ids)`` for each piece, tokenizing a few megabytes at a time."""
    end_token = np.array([packing.end_id], TOKEN_ID_DTYPE)
    for batch in batches:
        doc_ids, texts = batch.columns
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy()) // _TOKENIZE_BATCH_BYTES
        )
        for first_row, num_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            encoded = encoder.encode(texts.slice(first_row, num_rows))
            for doc_id, text_ids in zip(
                doc_ids.slice(first_row, num_rows).to_pylist(), encoded
            ):
                ids = np.concatenate([text_ids, end_token])
                for start in range(0, len(ids), packing.capacity):
                    yield doc_id, start, ids[start : start + packing.capacity]


def _iter_windows(pieces: Iterable[Piece], window_tokens: int) -> Iterator[list[Piece]]:
    # Each piece has a memory overhead of roughly 64 token ids.
    window, buffered_tokens = [], 0
    for piece in pieces:
        window.append(piece)
        buffered_tokens += max(len(piece[2]), 64)
        if buffered_tokens >= window_tokens:
            yield window
            window, buffered_tokens = [], 0
    if window:
        yield window


def _merge_underfull_bins(leaves: DataFrame, packing: PackingConfig) -> DataFrame:
    """Merge underfull ``leaf`` bins and return the final ``sequence_id`` and ``offset`` of each."""
    open_bins = materialize(
        leaves.withColumns(
            {
                "node": shiftright("leaf", _BIN_BITS),
                "sequence_id": col("leaf"),
                "offset": lit(0).cast("long"),
                "is_open": lit(True),
            }
        )
    )
    max_node = open_bins.agg(F.max("node")).first()[0] or 0
    finalized_levels = []
    # Even a single partition needs one level to merge bins across its windows.
    while max_node or not finalized_levels:
        max_node //= packing.fan_in
        siblings = open_bins.withColumn(
            "node", expr(f"node DIV {packing.fan_in}")
        ).groupBy("node")
        level = materialize(
            siblings.applyInArrow(
                lambda bins: _merge_node_bins(bins, packing), _BIN_SCHEMA
            )
        )
        finalized_levels.append(level.filter("NOT is_open"))
        open_bins = level.filter("is_open")
    return reduce(DataFrame.unionByName, finalized_levels, open_bins).select(
        "leaf", "sequence_id", "offset"
    )


def _merge_node_bins(leaves: pa.Table, packing: PackingConfig) -> pa.Table:
    """Repack one node's bins as items, updating the sequence id and offset of their leaves."""
    sequence_ids, item_indices = np.unique(
        leaves["sequence_id"].to_numpy(), return_inverse=True
    )
    lengths = np.bincount(item_indices, leaves["length"].to_numpy()).astype(np.int64)
    bins, offsets, is_open = best_fit_decreasing(lengths, packing)
    return pa.table(
        {
            **{name: leaves[name] for name in ("leaf", "length", "node")},
            "sequence_id": sequence_ids[bins[item_indices]],
            "offset": leaves["offset"].to_numpy() + offsets[item_indices],
            "is_open": is_open[item_indices],
        }
    )
