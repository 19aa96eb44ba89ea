"""Document fingerprints based on a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (non-empty line) is hashed with SHA-512 to a wide vector. A fingerprint is the sum of
these vectors, with each lane taken modulo 2**32. It is therefore independent of paragraph order but
sensitive to duplicates, and paragraphs can be inserted or deleted without reading the others.
Summing the fingerprints of several documents gives the fingerprint of all their paragraphs.

Vector entries are small and zero-centred, so the sum is also a random projection of the paragraph
counts: the cosine similarity of two fingerprints estimates their paragraph overlap, with an error
of about ``1 / sqrt(lanes)``. Accidental collisions are negligible; adversarial ones are not ruled
out.

Null or empty text has the zero fingerprint, and long texts are not truncated. Rows are hashed
independently, so duplicate rows and null ids pass through. Empty input produces an empty result,
and other columns are ignored. All functions use built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    col,
    concat,
    conv,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    shiftright,
    split,
    sqrt,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from gatehouse.functions import as_column
from gatehouse.llm.columns import null_to_empty

NUM_LANES = 64
MODULUS = 1 << 32

_DIGEST_BYTES = 64
_LANE_DIGITS = 8


def split_paragraphs(text: Column | str) -> Column:
    """Split text into its non-empty lines."""
    return array_remove(split(null_to_empty(text), "\n"), "")


def fingerprint(text: Column | str, lanes: int = NUM_LANES) -> Column:
    """Compute a text's fingerprint as an array of length ``lanes``, a multiple of 64."""
    if lanes < 1 or lanes % _DIGEST_BYTES:
        raise ValueError(
            f"lanes must be a positive multiple of {_DIGEST_BYTES}, got {lanes}"
        )
    return aggregate(
        split_paragraphs(text),
        array_repeat(lit(0).cast("long"), lanes),
        lambda acc, paragraph: combine(acc, _paragraph_vector(paragraph, lanes)),
    )


def combine(left: Column | str, right: Column | str) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: (a + b).bitwiseAND(MODULUS - 1))


def insert(current: Column | str, text: Column | str, lanes: int = NUM_LANES) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint, regardless of where they are inserted."""
    return combine(current, fingerprint(text, lanes))


def remove_paragraphs(
    current: Column | str, text: Column | str, lanes: int = NUM_LANES
) -> Column:
    """Subtract the paragraphs of ``text`` from a fingerprint."""
    return combine(current, transform(fingerprint(text, lanes), lambda lane: -lane))


def replace_suffix(
    current: Column | str,
    text: Column,
    prefix_length: Column,
    new_suffix: Column,
    lanes: int = NUM_LANES,
) -> Column:
    """Update a fingerprint, replacing text past ``prefix_length`` characters with ``new_suffix``.

    Only the old and new paragraphs from the edit position onwards are hashed.
    """
    partial_paragraph = substring_index(
        F.left(null_to_empty(text), prefix_length), "\n", -1
    )
    old_tail = concat(partial_paragraph, substr(null_to_empty(text), prefix_length + 1))
    return insert(
        remove_paragraphs(current, old_tail, lanes),
        concat(partial_paragraph, null_to_empty(new_suffix)),
        lanes,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity, from 0 (no shared paragraphs) to 1 (identical fingerprints)."""
    left, right = as_column(left), as_column(right)
    cosine = try_divide(_dot(left, right), sqrt(_dot(left, left) * _dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = transform(lanes, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return lower(array_join(digits, ""))


def from_hex(text: Column | str) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""

    def parse_lanes(digits: Column) -> Column:
        starts = sequence(lit(1), length(digits), lit(_LANE_DIGITS))
        return transform(
            starts,
            lambda pos: conv(digits.substr(pos, lit(_LANE_DIGITS)), 16, 10).cast(
                "long"
            ),
        )

    return _evaluate_once(as_column(text), parse_lanes)


def fingerprint_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lanes: int = NUM_LANES,
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row, with the fingerprint hex-encoded."""
    return docs.select(
        col(id_column).alias("doc_id"),
        to_hex(fingerprint(text_column, lanes)).alias("fingerprint"),
    )


def fingerprint_groups(
    docs: DataFrame,
    group_column: str,
    text_column: str = "text",
    lanes: int = NUM_LANES,
) -> DataFrame:
    """Return ``(group, fingerprint)``, aggregating all texts in each group (e.g. per source).

    Matching fingerprints show that two copies of a corpus contain the same paragraphs, however they
    are sorted or split. Partial aggregation runs before the shuffle, so large groups cause no skew.
    """
    fingerprints = docs.select(
        col(group_column).alias("group"), fingerprint(text_column, lanes).alias("lanes")
    )
    sums = (
        F.sum(col("lanes")[lane].cast("decimal(20)")) % MODULUS for lane in range(lanes)
    )
    group_fingerprint = array(*(lane.cast("long") for lane in sums))
    return fingerprints.groupBy("group").agg(
        to_hex(group_fingerprint).alias("fingerprint")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _paragraph_vector(paragraph: Column, lanes: int) -> Column:
    """Map each byte of the paragraph's digests to an odd integer in [-255, 255]."""
    salted = (concat(lit(f"{n}:"), paragraph) for n in range(lanes // _DIGEST_BYTES))
    words = from_hex(concat(*(sha2(text, 512) for text in salted)))

    def unpack_word(word: Column) -> Column:
        return array(
            *(shiftright(word, s).bitwiseAND(255) * 2 - 255 for s in (24, 16, 8, 0))
        )

    return flatten(transform(words, unpack_word))


def _dot(left: Column, right: Column) -> Column:
    def to_signed(lane: Column) -> Column:
        return (lane.bitwiseXOR(MODULUS // 2) - MODULUS // 2).cast("double")

    products = zip_with(left, right, lambda a, b: to_signed(a) * to_signed(b))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
