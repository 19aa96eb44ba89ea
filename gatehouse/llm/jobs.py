"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    regexp_extract,
    sha2,
    when,
)

from gatehouse.llm import language, toxicity, urls, warc
from gatehouse.llm.chat import build_training_examples
from gatehouse.llm.exact_dedup import find_exact_duplicates
from gatehouse.llm.fingerprints import fingerprint_documents
from gatehouse.llm.mixing import MixConfig, allocate_copies, cyclic_weights
from gatehouse.llm.packing import pack_documents
from gatehouse.llm.simhash import find_near_duplicates
from gatehouse.plans.workspace import materialize, resolve_output_dir
from gatehouse.sources.dataset import load, load_for_parsing

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return find_near_duplicates(load_for_parsing(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id of the document to retain."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


def build_default_mix(
    docs: DataFrame, cycle: Sequence[float] = SOURCE_WEIGHT_CYCLE
) -> MixConfig:
    """Build a mix of 1.5x the corpus word count, with round-robin source weights from ``cycle``."""
    return MixConfig(cyclic_weights(docs, cycle), share=1.5, max_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    docs = load(spark, data_dir, "documents")
    return allocate_copies(docs, build_default_mix(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the words in the URL.

    The lexicon is learned from page titles, URL paths and distinct hosts.
    """
    pages = load_for_parsing(spark, data_dir, "pages")
    title = regexp_extract("html", r"(?i)<title[^<>]*>([^<]*)", 1)
    titles_and_paths = pages.select(
        concat_ws(" ", title, urls.url_path("url")).alias("text")
    )
    lexicon = urls.learn_lexicon(
        titles_and_paths.union(pages.select(urls.url_host("url")).distinct())
    )
    return urls.classify_urls(pages, URL_RULES, urls.train_url_model(pages, lexicon))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = load_for_parsing(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = language.train_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model).withColumnRenamed(
        "nearest", "lang_pred"
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(
        "utf-8"
    )


def with_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's position and token id CRC-32, followed by ``extra_columns``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        *extra_columns,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position."""
    docs = load(spark, data_dir, "documents")
    return with_checksums(pack_documents(docs, read_tokenizer(tokenizer)))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata.

    Corruption appears as rows of type ``gap`` and as revisit records without a payload.
    """
    output_dir = resolve_output_dir(spark, "archives", output)
    warc.write_warc(load_for_parsing(spark, data_dir, "pages"), output_dir)
    index = warc.read_warc(spark, output_dir).select(
        col("fields")[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ("payload_bytes", "payload_digest")
    is_revisit = col("record_type") == "revisit"
    original = col("original")
    return warc.resolve_revisits(
        materialize(index), ["page_id", *payload_columns]
    ).select(
        "page_id",
        *(
            when(is_revisit, original[n]).otherwise(col(n)).alias(n)
            for n in payload_columns
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier chain on labelled documents: toxicity categories, then ``toxic``."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    examples = toxicity.with_keyword_categories(
        toxicity.sample_labelled_examples(docs, labels)
    )
    return toxicity.train_toxicity_model(
        examples, [*toxicity.CATEGORY_KEYWORDS, "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-category toxicity scores for each document."""
    docs = load_for_parsing(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, build_toxicity_model(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return fingerprint_documents(load(spark, data_dir, "documents"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example from each assistant reply in the conversations table."""
    return build_training_examples(load(spark, data_dir, "conversations"))


JOBS = (
    archived_pages,
    chat_examples,
    document_fingerprints,
    exact_duplicate_groups,
    language_predictions,
    near_duplicate_groups,
    packed_pieces,
    source_mix,
    toxicity_scores,
    url_verdicts,
)
