"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector over hashed character n-grams. Spherical k-means
fits several centroids per language to capture different scripts, genres and lengths. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected as an
outlier if it is farther away than nearly all of that language's training examples.

Null text and text with no letters are classified as ``und`` with score 0, as is every text if the
model is empty. Rows with a null language are excluded from training. Long texts are not truncated.
Ties are broken by language name. Rows are classified independently, so duplicate rows and null ids
pass through. Empty input produces an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, when, xxhash64

from gatehouse.llm.columns import to_utf8_bytes
from gatehouse.llm.slices import iter_text_slices
from gatehouse.sources.local import collect, create_local_dataframe

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 512

# Maps ASCII digits, punctuation and control characters to spaces.
_SEPARATORS = bytes(b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256))
# The 32-bit golden ratio, a multiplier that mixes well into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
_EXAMPLES_PER_CENTROID = 20

SparseVector = tuple[np.ndarray, np.ndarray]
_EMPTY_VECTOR: SparseVector = (np.empty(0, int), np.empty(0, int))


@dataclass(frozen=True)
class LanguageModel:
    """Model with one ``centroids`` column and one ``languages``/``radii`` entry per centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def nearest(self, text: bytes) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine score and whether its radius is exceeded."""
        features, weights = _normalized_tfidf(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = weights @ self.centroids.take(features, axis=0)
        best = int(similarities.argmax())
        score = min(1.0, float(similarities[best]))
        return self.languages[best], score, 1 - score > self.radii[best]


def train_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_centroids: int = 4,
    examples_per_language: int = 1000,
    coverage: float = 0.99,
    margin: float = 0.2,
) -> LanguageModel:
    """Train a language identification model on the rows with a non-null language.

    Document frequencies are computed over all labelled rows. Each language is fitted in one task,
    with up to ``max_centroids`` centroids, on a random sample of at most ``examples_per_language``
    distinct texts; ids only seed the sample. A language's radius contains the ``coverage`` fraction
    of its sample and is then widened by ``margin`` times the cosine similarity at that boundary.
    To bound the model size, more than ``MAX_LANGUAGES`` languages raises an error.
    """
    examples = docs.filter(col(language_column).isNotNull()).select(
        col(language_column).cast("string").alias("language"),
        to_utf8_bytes(text_column).alias("text"),
        (xxhash64(id_column, text_column) / 2.0**64 + 0.5).alias("draw"),
    )
    counts = dict(collect(examples.groupBy("language").count(), MAX_LANGUAGES))
    idf = _compute_idf(examples, sum(counts.values()))
    sample = sample_per_language(examples, counts, examples_per_language)

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"].unique()[:examples_per_language]
        vectors = [
            v for text in texts if len((v := _normalized_tfidf(text.as_py(), idf))[0])
        ]
        centroids, similarities = (
            _spherical_kmeans(vectors, max_centroids) if vectors else ([], [0.0])
        )
        radius = 1 - np.quantile(similarities, 1 - coverage) * (1 - margin)
        return pa.table(
            {
                "language": pa.repeat(group["language"][0], len(centroids)),
                "radius": pa.repeat(float(radius), len(centroids)),
                "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
            }
        )

    schema = "language string, radius double, centroid array<float>"
    fitted = (
        sample.groupBy("language")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("language")
    )
    matrix = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return LanguageModel(
        idf,
        matrix.T.copy(),
        fitted["language"].to_pylist(),
        fitted["radius"].to_pylist(),
    )


def sample_per_language(
    examples: DataFrame, counts: Mapping[str, int], wanted: int
) -> DataFrame:
    """Sample about ``wanted`` rows per ``language``, using its row count and the uniform ``draw``.

    Duplicate rows share a ``draw`` value and are deduplicated, so they cannot inflate the sample.
    """
    rates = [(language, wanted / count) for language, count in counts.items()]
    rates = create_local_dataframe(
        examples.sparkSession, rates, "language string, rate double"
    )
    return examples.join(broadcast(rates), "language").filter("draw <= rate").distinct()


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the ``nearest`` language, its cosine ``score`` and a ``rejected`` flag."""

    @arrow_udf("struct<nearest string, score double, rejected boolean>")
    def classify(texts: pa.Array) -> pa.Array:
        fields = {"nearest": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        return pa.array(
            [model.nearest(value.as_py()) for value in texts], pa.struct(fields)
        )

    return classify(to_utf8_bytes(text))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(doc_id, language, nearest, score, rejected)``; language is ``und`` if rejected."""
    predictions = docs.select(
        col(id_column).alias("doc_id"),
        predict_language(text_column, model).alias("guess"),
    )
    language = when(col("guess.rejected"), UNDETERMINED).otherwise(col("guess.nearest"))
    return predictions.select("doc_id", language.alias("language"), "guess.*")


def _count_ngrams(text: bytes) -> SparseVector:
    """Return hashed n-gram counts as a sparse vector, which is empty if the text has no letters."""
    counts = _EMPTY_VECTOR
    overlap = ""
    has_letter = False
    for chunk in iter_text_slices(text):
        if (
            words := chunk.translate(_SEPARATORS)
            .strip()
            .decode(errors="replace")
            .lower()
        ):
            code_points = _collapse_spaces(f"{overlap or ' '}{words} ")
            counts = _add_sparse_vectors(
                counts, _count_unique(_hash_ngrams(code_points, len(overlap)))
            )
            overlap = "".join(map(chr, code_points[1 - MAX_NGRAM_SIZE :].tolist()))
            has_letter = has_letter or any(map(str.isalpha, words))
    return counts if has_letter else _EMPTY_VECTOR


def _collapse_spaces(text: str) -> np.ndarray:
    """Return the text's code points with consecutive spaces collapsed to one."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    return code_points[np.concatenate(([True], in_word[1:] | in_word[:-1]))]


def _hash_ngrams(code_points: np.ndarray, overlap_length: int) -> np.ndarray:
    """Return feature indices for n-grams ending after the first ``overlap_length`` code points."""
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_SIZE):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER)
    features = np.concatenate(
        [h[max(0, overlap_length - offset) :] for offset, h in enumerate(hashes)]
    )
    features >>= 32 - FEATURE_BITS
    return features


def _count_unique(features: np.ndarray) -> SparseVector:
    """Count distinct values like ``np.unique``, but sort ``features`` in place to avoid copies."""
    features.sort()
    (boundaries,) = np.concatenate(
        ([True], features[1:] != features[:-1], [True])
    ).nonzero()
    return features[boundaries[:-1]].astype(np.intp), boundaries[1:] - boundaries[:-1]


def _add_sparse_vectors(left: SparseVector, right: SparseVector) -> SparseVector:
    if not len(left[0]):
        return right
    sums = np.bincount(*map(np.concatenate, zip(left, right)))
    return np.flatnonzero(sums), sums[sums > 0]


def _normalized_tfidf(text: bytes, idf: np.ndarray) -> SparseVector:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _compute_idf(examples: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[_count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _spherical_kmeans(
    vectors: list[SparseVector], max_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids (one per row) and each vector's cosine similarity to the nearest one.

    The vectors arrive in random order, so the first few are used as initial centroids. Members of
    clusters too small to be representative, such as a few mislabelled texts, are reassigned.
    """
    features, weights = map(np.concatenate, zip(*vectors))
    vector_ids = np.repeat(
        np.arange(len(vectors)), [len(indices) for indices, _ in vectors]
    )
    sum_by_feature = partial(np.bincount, features, minlength=NUM_FEATURES)
    num_clusters = max(1, min(max_centroids, len(vectors) // _EXAMPLES_PER_CENTROID))
    assignments, active_clusters = np.arange(len(vectors)), range(num_clusters)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.array(
            [
                sum_by_feature(weights * (assignments == cluster)[vector_ids])
                for cluster in active_clusters
            ]
        )
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = np.array(
            [
                np.bincount(vector_ids, weights * centroid[features])
                for centroid in centroids
            ]
        )
        assignments = similarities.argmax(axis=0)
        sizes = np.bincount(assignments)
        active_clusters = np.flatnonzero(
            sizes >= min(sizes.max(), _EXAMPLES_PER_CENTROID // 2)
        )
    return centroids, similarities.max(axis=0)
