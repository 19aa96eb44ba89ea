"""Log template mining and detection of frequent log messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode,
    regexp_replace,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from gatehouse.functions import mask_digits, widen
from gatehouse.logs.format import PROBLEM_PREFIX_PATTERN
from gatehouse.logs.session_logs import explode_log_lines
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.statistics import find_frequent_values
from gatehouse.operators.verbs import derive, summarize
from gatehouse.plans.workspace import materialize
from gatehouse.registry import job
from gatehouse.sources.dataset import load

WILDCARD = "<*>"

# Matches obvious parameters: tokens that are quoted or contain a digit or a slash. The character
# classes are spelled out because Java matches them several times faster than ranges and \s.
_PARAMETER_PATTERN = (
    r"(?<![^ \t\r\n])"
    r"""(?:'[^']*+'|"[^"]*+"|[^ \t\r\n0123456789/]*+[0123456789/])"""
    r"[^ \t\r\n]*+"
)

# A token can be learned as a parameter only if at least this many other fixed tokens remain.
_MIN_FIXED_WORDS = 2


def mask_parameters(text: Column | str) -> Column:
    """Replace the IDs, numbers, times, paths and quoted values in a log line with wildcards."""
    return regexp_replace(text, _PARAMETER_PATTERN, WILDCARD)


def learn_templates(shapes: DataFrame, min_variants: int = 4) -> DataFrame:
    """Add a ``template`` column to a materialized DataFrame with one row per ``shape``.

    User, queue and table names cannot be recognised by pattern alone. A position is treated as
    a parameter when at least ``min_variants`` templates differ only at that position, or when
    two do and one already has a wildcard there. Masking it can leave more templates that differ
    at a single position, so the process repeats until convergence.
    """
    labelled = shapes.withColumn("template", trim(regexp_replace("shape", r"\s+", " ")))
    while True:
        updates = materialize(
            _generalize_templates(labelled.select("template").distinct(), min_variants)
        )
        if updates.isEmpty():
            return labelled
        joined = balanced_join(labelled, updates, "template", "left")
        labelled = joined.withColumn("template", coalesce("general", "template")).drop(
            "general"
        )


def _find_parameter_candidates(templates: DataFrame) -> DataFrame:
    """Return one row per candidate parameter token, with a ``context`` hash of the other tokens.

    A line's hash is the XOR of its token hashes, so one more XOR excludes a token and the cost
    stays linear in the line length.
    """
    tokens = split("template", " ")
    token_hashes = transform(tokens, lambda token, position: xxhash64(token, position))
    tokenized = templates.select(
        "id",
        tokens.alias("words"),
        array_size(array_remove(tokens, WILDCARD)).alias("fixed"),
        aggregate(token_hashes, widen(lit(0)), lambda acc, x: acc.bitwiseXOR(x)).alias(
            "line_hash"
        ),
    )
    is_wildcard = col("word") == WILDCARD
    return (
        tokenized.select(
            "id", "fixed", "line_hash", posexplode("words").alias("position", "word")
        )
        .filter(col("fixed") - (~is_wildcard).cast("int") >= _MIN_FIXED_WORDS)
        .select(
            "id",
            "position",
            is_wildcard.alias("is_wild"),
            col("line_hash").bitwiseXOR(xxhash64("word", "position")).alias("context"),
        )
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return ``(template, general)`` for each template with a newly detected parameter.

    Templates that differ at one position are found by grouping, avoiding pairwise comparison.
    """
    keyed_templates = templates.withColumn("id", xxhash64("template"))
    candidates = _find_parameter_candidates(keyed_templates)
    group_keys = ["context", "position"]
    variant_counts = summarize(
        candidates, group_keys, variants=count("*"), any_wild=bool_or("is_wild")
    )
    threshold = when(col("any_wild"), 2).otherwise(min_variants)
    parameters = variant_counts.filter(col("variants") >= threshold)
    new_parameters = balanced_join(
        candidates.filter(~col("is_wild")), parameters, group_keys, "left_semi"
    )

    def mask_token(token: Column, position: Column) -> Column:
        return when(array_contains("positions", position), WILDCARD).otherwise(token)

    generalized = array_join(transform(split("template", " "), mask_token), " ")
    positions = summarize(new_parameters, "id", positions=collect_set("position"))
    return keyed_templates.join(positions, "id").select(
        "template", generalized.alias("general")
    )


def count_templates(
    sessions: DataFrame, app_logs: DataFrame, rare_share: float
) -> DataFrame:
    """Count non-blank session and application log lines per template, with an example of each.

    ``is_rare`` flags templates below ``rare_share`` of all lines, and ``worth_reading`` flags rare
    ones that report a problem. Lines are pre-aggregated by ``shape`` (the line with its parameters
    masked), so template learning only processes distinct shapes.
    """
    session_lines = explode_log_lines(
        sessions.select("session_id", "log_lines").distinct()
    )
    lines = session_lines.select("line_text", lit(True).alias("in_session")).union(
        app_logs.distinct().select("line_text", lit(False))
    )
    shape_counts = materialize(
        summarize(
            lines.withColumn("shape", mask_parameters("line_text")),
            "shape",
            line_count=count("*"),
            session_line_count=count_if("in_session"),
            example=F.min("line_text"),
        )
    ).filter(col("shape").rlike(r"\S"))
    template_counts = summarize(
        learn_templates(shape_counts),
        "template",
        line_count=F.sum("line_count"),
        session_line_count=F.sum("session_line_count"),
        app_line_count=F.sum(col("line_count") - col("session_line_count")),
        example=F.min("example"),
    )
    return derive(
        template_counts.select(xxhash64("template").alias("template_id"), "*"),
        line_share=col("line_count") / shape_counts.agg(F.sum("line_count")).scalar(),
        is_rare=col("line_share") < rare_share,
        worth_reading=col("is_rare") & col("example").rlike(PROBLEM_PREFIX_PATTERN),
    )


@job
def mine_log_templates(
    spark: SparkSession, data_dir: str, rare_share: float = 0.001
) -> DataFrame:
    """Mine templates from session and application log lines, and flag the rare ones."""
    sessions = load(spark, data_dir, "session_records")
    return count_templates(sessions, load(spark, data_dir, "app_logs"), rare_share)


@job
def approx_frequent_log_messages(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find digit-masked messages that make up at least a given share of application log lines."""
    lines = load(spark, data_dir, "app_logs")
    patterns = lines.select(mask_digits("line_text").alias("line_pattern"))
    return find_frequent_values(patterns, "line_pattern", share, error=share / 5)
