"""Rule-based URL filtering, with a fallback classifier on the words in the host and path.

Strings like ``freecasinobets`` are segmented into words by Viterbi search under a unigram model.
A multinomial naive Bayes model then scores the words. Both models are trained on all rows on the
cluster; their sizes are bounded by ``lexicon_size`` and ``NUM_FEATURES``. Classification requires
no shuffle.

Percent escapes and punycode labels are decoded before segmentation, so that neither can obfuscate
a word. Rules are matched against the undecoded URL.

A null URL, or one without ``://``, has an empty host and path, matches no rule and is allowed. The
model also allows any URL with no known words. Processing time is linear in the URL length. Rows
are classified independently, so duplicate rows and null ids pass through. Empty input produces an
empty result, and other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    crc32,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from gatehouse.llm.columns import null_to_empty

ALLOW, BLOCK = "allow", "block"
NUM_FEATURES = 1 << 18
LEXICON_SIZE = 200_000
MAX_WORD_LENGTH = 24

# Gambling, adult, pharmacy, tracking and spam keywords, used to label URLs when no labels are given.
BLOCKLIST_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

_LETTERS_PATTERN = r"\p{L}+"
# A DNS label has at most 63 characters.
_PUNYCODE_LABEL_PATTERN = regex.compile(
    r"(?<![^.])xn--([a-z0-9-]{1,59})(?![^.:/])", regex.IGNORECASE
)
_UNKNOWN_LETTER_COST = math.log(10)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return translate(
        regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1), _UPPER, _UPPER.lower()
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class Lexicon:
    """A unigram model that stores each word's cost as its negative log probability."""

    costs: Mapping[str, float]
    unknown_cost: float

    @classmethod
    def of(cls, counts: Mapping[str, int]) -> Lexicon:
        total = sum(counts.values()) + 2
        return cls(
            {word: math.log(total / count) for word, count in counts.items()},
            math.log(total),
        )

    def segment(self, name: str) -> list[str]:
        """Split a string of letters into its most likely words, penalizing unknown ones by length."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(min((best[s][0] + self._cost(name[s:end]), s) for s in starts))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]

    def _cost(self, word: str) -> float:
        return self.costs.get(word) or self.unknown_cost + _UNKNOWN_LETTER_COST * len(
            word
        )


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes over hashed words: the log odds of blocking are ``prior`` plus the word weights."""

    lexicon: Lexicon
    prior: float
    weights: np.ndarray

    def probability(self, words: Iterable[str]) -> float:
        """Return the block probability for a URL's words, or 0 if none of them is known."""
        weights = self.weights[
            [zlib.crc32(word.encode()) % NUM_FEATURES for word in words]
        ]
        return (
            (1 + math.tanh((self.prior + weights.sum()) / 2)) / 2
            if weights.any()
            else 0.0
        )


def learn_lexicon(
    texts_df: DataFrame,
    text_column: str = "text",
    known_words: Iterable[str] = BLOCKLIST_WORDS,
    min_count: int = 3,
    lexicon_size: int = LEXICON_SIZE,
) -> Lexicon:
    """Build a unigram model from the ``lexicon_size`` most frequent words plus ``known_words``."""
    word = explode(
        regexp_extract_all(lower(text_column), lit(_LETTERS_PATTERN), 0)
    ).alias("word")
    counts_df = (
        texts_df.select(word)
        .filter(length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .count()
    )
    frequent_df = counts_df.filter(col("count") >= min_count).orderBy(
        desc("count"), "word"
    )
    return Lexicon.of(
        dict.fromkeys(known_words, min_count) | dict(frequent_df.take(lexicon_size))
    )


def url_words(url: Column | str, lexicon: Lexicon) -> Column:
    """Tokenize a URL's host and path, in that order, into lowercase words."""

    @arrow_udf("array<string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_letter_runs = regex.compile(_LETTERS_PATTERN).findall
        segment = lru_cache(1 << 16)(lexicon.segment)
        for batch in batches:
            decoded_urls = map(_decode_url, batch.to_pylist())
            words = [
                [word for run in find_letter_runs(text) for word in segment(run)]
                for text in decoded_urls
            ]
            yield pa.array(words, pa.list_(pa.string()))

    return tokenize(concat(url_host(url), url_path(url)).cast("binary"))


def train_url_model(
    pages_df: DataFrame,
    lexicon: Lexicon,
    url_column: str = "url",
    blocked: Column | None = None,
    blocklist_words: Iterable[str] = BLOCKLIST_WORDS,
    smoothing: float = 0.1,
) -> UrlModel:
    """Train a naive Bayes model on the word counts of all blocked and allowed URLs.

    ``blocked`` is the label column; rows with a null label are excluded. If it is omitted, URLs
    containing any of ``blocklist_words`` are labeled as blocked, and the model learns the words
    that co-occur with them. A model trained on only one class blocks nothing.
    """
    words = url_words(url_column, lexicon)
    if blocked is None:
        blocked = arrays_overlap(
            words, lit(list(blocklist_words)).cast("array<string>")
        )
    features = transform(words, lambda word: crc32(word.cast("binary")) % NUM_FEATURES)
    # Append a sentinel feature to every row to get the class counts in the same pass.
    features = array_append(features, lit(NUM_FEATURES).cast("long"))
    training_df = pages_df.select(
        blocked.cast("int").alias("blocked"), features.alias("features")
    )
    exploded_df = training_df.select(
        "blocked", explode_outer("features").alias("feature")
    )
    counts = exploded_df.groupBy("blocked", "feature").count().toArrow().drop_null()

    count_matrix = np.zeros((2, NUM_FEATURES + 1))
    count_matrix[counts["blocked"].to_numpy(), counts["feature"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    feature_counts = count_matrix[:, :-1]
    class_counts = count_matrix[:, -1]
    weights = np.zeros(NUM_FEATURES, np.float32)
    if not class_counts.all():
        return UrlModel(lexicon, 0.0, weights)
    observed_mask = feature_counts.any(axis=0)
    smoothed = feature_counts[:, observed_mask] + smoothing
    allowed_likelihoods, blocked_likelihoods = smoothed / smoothed.sum(
        axis=1, keepdims=True
    )
    weights[observed_mask] = np.log(blocked_likelihoods / allowed_likelihoods)
    return UrlModel(lexicon, math.log(class_counts[1] / class_counts[0]), weights)


def classify_urls(
    pages_df: DataFrame,
    rules: Iterable[Rule],
    model: UrlModel,
    id_column: str = "page_id",
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_probability, words)`` for every row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when the model's probability exceeds ``threshold``.
    """

    @arrow_udf("double")
    def predict_probability(words: pa.Array) -> pa.Array:
        return pa.array(map(model.probability, words.to_pylist()), pa.float64())

    parsed_df = pages_df.select(
        col(id_column).alias("page_id"),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
        url_words(url_column, model.lexicon).alias("words"),
    )
    scored_df = parsed_df.withColumns(
        {
            "fit": _match_longest_rule(rules, "host", "path"),
            "block_probability": predict_probability("words"),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_probability", "words"
    )


def _decode_url(name: bytes) -> str:
    """Percent-decode, punycode-decode and lowercase a host and path. Invalid punycode stays encoded."""

    def decode_label(match: regex.Match) -> str:
        try:
            return match[1].encode().decode("punycode")
        except UnicodeError:
            return match[0]

    return _PUNYCODE_LABEL_PATTERN.sub(decode_label, unquote(name)).lower()


def _match_longest_rule(
    rules: Iterable[Rule], host_column: str, path_column: str
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, using one lookup per host suffix."""
    rules_by_host = defaultdict(list)
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
            raise ValueError(f"a rule must allow or block a host, got {rule}")
        rule_name = rule.host.lower() + rule.path
        priority = (len(rule_name), rule.verdict == BLOCK, rule_name, rule.verdict)
        rules_by_host[rule.host.lower().encode()].append((rule.path.encode(), priority))
    max_labels = max(
        (rule_host.count(b".") + 1 for rule_host in rules_by_host), default=0
    )

    def match_url(host: bytes, path: bytes) -> tuple[str, str] | None:
        labels = host.rsplit(b".", max_labels)
        candidates = (
            rules_by_host.get(b".".join(labels[i:]), ()) for i in range(len(labels))
        )
        matches = [
            rule
            for host_rules in candidates
            for prefix, rule in host_rules
            if path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else None

    @arrow_udf("struct<rule string, verdict string>")
    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matched_rules = list(map(match_url, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            matched_rules, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return match_batch(col(host_column).cast("binary"), col(path_column).cast("binary"))
