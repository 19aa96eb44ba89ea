"""Toxicity scoring with a classifier chain (Read et al., 2011).

The chain has one logistic model per category. Each model's features are the text's terms and the
probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so later models learn how reliable the earlier ones are on unseen text. The last
category determines whether a document is rejected.

Terms are the lowercased words of the full text, plus the stems of longer words. Term counts are
length-normalized, so a few slurs flag a short text but incidental matches do not flag a long one.

Texts with no vocabulary terms, including null and empty texts, are never rejected. Label rows with
a null id or null last category are ignored, other null labels count as false, and conflicting
labels resolve to true. Without training data, nothing is rejected. Rows are scored independently,
so duplicate rows and null ids pass through. Empty input produces an empty result, and other
columns do not affect scoring.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    broadcast,
    col,
    count_if,
    element_at,
    explode,
    first,
    log,
    map_keys,
    xxhash64,
)

from gatehouse.llm.chain import LogisticModel, SparseMatrix, fit_chain, predict_chain
from gatehouse.llm.columns import null_to_empty, to_utf8_bytes
from gatehouse.llm.slices import iter_text_slices
from gatehouse.plans.workspace import materialize
from gatehouse.sources.local import create_local_dataframe

MAX_EXAMPLES_PER_CLASS = 15_000
VOCABULARY_SIZE = 8192
# Assumes a false negative (keeping a toxic document) costs three times as much as a false positive.
THRESHOLD = 0.25

# English keywords that identify the category of a toxic text, from least to most severe.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "garbage",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_STEM_LENGTH = 5
_SHORT_TEXT_WORDS = 100
_LENGTH_DAMPING = 0.75
_EXAMPLE_SCHEMA = "content long, labels array<boolean>, terms map<string, float>"
_TEXT_BATCH_SIZE = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain over ``vocabulary``, with one model per category in chain order."""

    categories: tuple[str, ...]
    vocabulary: Mapping[str, int]
    links: Sequence[LogisticModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-category probability matrix. Texts with no vocabulary terms score 0."""
        rows, features, weights = [], [], []
        for row, text in enumerate(texts):
            for term, weight in _compute_term_weights(
                text.as_py(), self.vocabulary.__contains__
            ).items():
                rows.append(row)
                features.append(self.vocabulary[term])
                weights.append(weight)
        term_matrix = SparseMatrix.of(
            rows, features, weights, (len(texts), len(self.vocabulary))
        )
        has_terms = np.bincount(term_matrix.rows, minlength=len(texts)) > 0
        return predict_chain(self.links, term_matrix) * has_terms[:, None]


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Return a sample of texts joined with the ``categories`` columns of ``labels``.

    The sample has at most ``max_examples_per_class`` documents from each of the last category's
    positive and negative classes. Rows are selected by id hash, so sampling is deterministic.
    """
    flags = (F.max(col(name).cast("boolean")).alias(name) for name in categories)
    resolved_labels = (
        labels.groupBy(col(id_column).alias("_id"))
        .agg(*flags)
        .filter("_id IS NOT NULL")
    )
    toxic, clean = (
        resolved_labels.filter(col(categories[-1]) == is_toxic)
        .orderBy(xxhash64("_id"), "_id")
        .limit(max_examples_per_class)
        for is_toxic in (True, False)
    )
    texts = docs.select(
        col(id_column).alias("_id"), null_to_empty(text_column).alias("text")
    )
    sampled = texts.join(broadcast(toxic.union(clean)), "_id")
    return (
        sampled.groupBy("_id", *categories).agg(F.max("text").alias("text")).drop("_id")
    )


def with_keyword_categories(
    examples: DataFrame,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    label: str = "toxic",
) -> DataFrame:
    """Derive category columns from a binary label: true if toxic and a category keyword matches."""

    def matches_category(words: Sequence[str]) -> Column:
        return col(label) & col("text").rlike(
            rf"(?i)\b({'|'.join(map(re.escape, words))})\b"
        )

    return examples.withColumns(
        {name: matches_category(words) for name, words in keywords.items()}
    )


def train_toxicity_model(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    vocabulary_size: int = VOCABULARY_SIZE,
    max_examples: int = 2 * MAX_EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Fit a classifier chain on ``text`` and one Boolean column per category, in the given order.

    Spark counts all terms and selects the ``vocabulary_size`` most associated with toxic examples.
    Only those terms' weights are collected to the driver. Texts are deduplicated to prevent leakage
    across folds. Raises ``ValueError`` if there are more than ``max_examples`` distinct texts.
    """
    flags = array(*(count_if(col(name).cast("boolean")) > 0 for name in categories))
    texts = examples.groupBy(xxhash64("text").alias("content")).agg(
        flags.alias("labels"), first(to_utf8_bytes("text")).alias("text")
    )
    featurized = materialize(texts.mapInArrow(_featurize_batches, _EXAMPLE_SCHEMA))
    total, num_toxic = featurized.agg(
        F.count("*"), count_if(array_contains("labels", True))
    ).first()
    if total > max_examples:
        raise ValueError(
            f"{total:,} examples are more than max_examples: sample them first"
        )
    vocabulary = {
        term: i
        for i, term in enumerate(
            _select_toxic_terms(featurized, total, num_toxic, vocabulary_size)
        )
    }

    labelled = featurized.select(
        "content", *(col("labels")[i] for i in range(len(categories)))
    )
    content_hashes, *labels = map(
        np.asarray, labelled.toArrow().sort_by("content").columns
    )
    models = fit_chain(
        _build_term_matrix(featurized, content_hashes, vocabulary),
        labels,
        content_hashes % folds,
    )
    return ToxicityModel(tuple(categories), vocabulary, models)


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return an array column with the probability of each of the model's categories."""

    @arrow_udf("array<double>")
    def probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.probabilities(texts)), pa.list_(pa.float64()))

    return probabilities(to_utf8_bytes(text))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, toxic, score)`` for the last category and ``p_<category>`` for the rest."""
    scored = docs.select(id_column, predict_toxicity(text_column, model)).toDF(
        "doc_id", "p"
    )
    score = element_at("p", -1).alias("score")
    category_scores = (
        col("p")[i].alias(f"p_{name}") for i, name in enumerate(model.categories[:-1])
    )
    return scored.select(
        "doc_id", (score > threshold).alias("toxic"), score, *category_scores
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows whose toxicity score exceeds ``threshold``, leaving the others unchanged."""
    return docs.filter(
        element_at(predict_toxicity(text_column, model), -1) <= threshold
    )


def _compute_term_weights(
    text: bytes, is_wanted: Callable[[str], bool] | None = None
) -> dict[str, float]:
    """Return a text's length-normalized term counts, optionally filtered by ``is_wanted``."""
    counts, num_words = Counter(), 0
    for text_slice in iter_text_slices(text):
        words = _WORD_PATTERN.findall(text_slice.decode(errors="replace").lower())
        stems = [
            word[:_STEM_LENGTH] + "-" for word in words if len(word) > _STEM_LENGTH
        ]
        counts.update(filter(is_wanted, words + stems))
        num_words += len(words)
    scale = (1 + num_words / _SHORT_TEXT_WORDS) ** -_LENGTH_DAMPING
    return {term: count * scale for term, count in counts.items()}


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with term weights, in small batches because they use much more memory."""
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            chunk = batch.slice(start, _TEXT_BATCH_SIZE)
            term_weights = list(map(_compute_term_weights, chunk["text"].to_pylist()))
            column = pa.array(term_weights, pa.map_(pa.string(), pa.float32()))
            yield chunk.drop_columns("text").append_column("terms", column)


def _select_toxic_terms(
    featurized: DataFrame, total: int, num_toxic: int, max_terms: int
) -> list[str]:
    """Return terms at least twice as common in toxic as in clean texts, most informative first."""
    is_toxic = array_contains("labels", True)
    counts = (
        featurized.select(
            is_toxic.alias("is_toxic"), explode(map_keys("terms")).alias("term")
        )
        .groupBy("term")
        .agg(
            count_if("is_toxic").alias("toxic"),
            count_if(~col("is_toxic")).alias("clean"),
        )
    )
    smoothed_toxic = col("toxic") + 1.0
    smoothed_clean = col("clean") + 1.0
    log_ratio = log(
        smoothed_toxic / (num_toxic + 1) * (total - num_toxic + 1) / smoothed_clean
    )
    candidates = counts.filter((col("toxic") >= 2) & (log_ratio >= math.log(2)))
    term_score = col("toxic") * log_ratio
    return [
        row.term
        for row in candidates.orderBy(term_score.desc(), "term").take(max_terms)
    ]


def _build_term_matrix(
    featurized: DataFrame, content_hashes: np.ndarray, vocabulary: dict[str, int]
) -> SparseMatrix:
    """Build a sparse document-term matrix with one row per hash in sorted ``content_hashes``."""
    vocabulary_df = create_local_dataframe(
        featurized.sparkSession, vocabulary.items(), "term string, feature int"
    )
    entries = featurized.select("content", explode("terms").alias("term", "value"))
    matched = entries.join(broadcast(vocabulary_df), "term").select(
        "content", "feature", "value"
    )
    collected = matched.toArrow().sort_by(
        [("content", "ascending"), ("feature", "ascending")]
    )
    row_indices = np.searchsorted(content_hashes, collected["content"].to_numpy())
    shape = (len(content_hashes), len(vocabulary))
    return SparseMatrix.of(row_indices, collected["feature"], collected["value"], shape)
