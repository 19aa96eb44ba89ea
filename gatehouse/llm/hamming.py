"""Bit-sliced Hamming distance comparison of the 64-bit fingerprints in one task's buckets.

Fingerprints are transposed in blocks of 64: word ``planes[bit, block]`` holds that bit for every
fingerprint in the block, one per lane. Each bitwise operation therefore updates 64 distances.
"""

from __future__ import annotations

import numpy as np

BITS = LANES = 64

_EARLY_EXIT_CHECK_BITS = 8
_QUERY_BATCH_SIZE = 2048
_LOW_LANE_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64).view(
    np.int64
)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each run of 64 bits along the last axis into one signed word."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        np.int64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed as ``planes[bit, block]``."""
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by ``masks``.

    Returns the indices of comparisons with a match, and bitmasks of their lanes within ``radius``.
    The distance counters are also bit-sliced. They are initialized to overflow exactly when a
    distance exceeds the radius, which deactivates that lane. Blocks with no active lane are pruned.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(queries), -(initial_count >> i & 1)) for i in range(counter_bits)
    ]
    indices = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ -(queries >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once and propagates a single carry.
        parity = diff_a ^ diff_b
        counters[0], carry = counters[0] ^ parity, (diff_a & diff_b) | (
            counters[0] & parity
        )
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        masks = masks & ~carry
        if (bit + 2) % _EARLY_EXIT_CHECK_BITS == 0:
            active = np.flatnonzero(masks)
            indices, queries, blocks, masks = (
                a[active] for a in (indices, queries, blocks, masks)
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return indices, masks


def find_component_roots(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its bucket.

    ``buckets`` must be sorted. Matches are linked transitively using union-find, without
    enumerating pairs: each match merges two trees and resolves all lanes of the block in that tree.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(planes.shape[1] * LANES)
    bucket_starts = np.searchsorted(buckets, buckets)
    query_positions = np.flatnonzero(bucket_starts < np.arange(len(bucket_starts)))
    for offset in range(0, len(query_positions), _QUERY_BATCH_SIZE):
        queries, blocks, masks = _preceding_lanes(
            query_positions[offset : offset + _QUERY_BATCH_SIZE], bucket_starts
        )
        matches, masks = find_lanes_within_radius(
            planes, fingerprints[queries], blocks, masks, radius
        )
        while len(matches):
            queries = queries[matches]
            blocks = blocks[matches]
            _union_roots(
                roots, queries, blocks * LANES + np.bitwise_count(~masks & (masks - 1))
            )
            resolved = pack_bits(
                roots.reshape(-1, LANES)[blocks] == roots[queries, None]
            ).ravel()
            masks = masks & ~resolved
            matches = np.flatnonzero(masks)
            masks = masks[matches]
    return roots[: len(fingerprints)]


def _preceding_lanes(
    positions: np.ndarray, bucket_starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``(position, block, mask)`` arrays covering each position's bucket predecessors."""
    first_blocks = bucket_starts[positions] // LANES
    counts = (positions - 1) // LANES - first_blocks + 1
    queries = np.repeat(positions, counts)
    blocks = np.arange(counts.sum()) + np.repeat(
        first_blocks - (counts.cumsum() - counts), counts
    )
    low, high = (
        np.clip(bound - blocks * LANES, 0, LANES)
        for bound in (bucket_starts[queries], queries)
    )
    return queries, blocks, _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's trees in place under the smaller root, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
