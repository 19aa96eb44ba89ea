"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count. Every document is repeated once for each full copy of
its source that fits in the target. The remainder is filled by sampling without replacement:

1. Each source's documents are stratified by length, and each stratum's sample size is fixed up
   front. Rounding error is carried over to the strata of shorter documents, so the sampled word
   count stays close to the target even for a small source.
2. A document's inclusion probability is proportional to its length within its stratum.
3. Documents are ranked by random odds divided by inclusion odds, and the lowest ranks are selected.

Only each stratum's cutoff rank is computed, using two passes over aggregated counts. No stratum is
sorted in a single task, and texts are shuffled only if there are too many strata to broadcast.
Random draws are hashes of the seed, id and text, so they are stable across reruns and task retries.

Documents with no words, including null texts, are never selected. A null source is treated like
any other, and sources without a positive weight are not sampled. Rows with the same id and text
tie; ties at the cutoff are broken in read order to reach the exact sample size. Empty input
produces an empty result, and other columns do not affect sampling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gatehouse.llm.columns import wrap_rows, nulls_last_key, unwrap_rows, word_count
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.windows import SplitWindow, row_number
from gatehouse.plans.workspace import materialize
from gatehouse.sources.local import create_local_dataframe

_STRATA_PER_DOUBLING = 4
_DRAW_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is a mapping from source to weight, or a ``(source, weight)`` DataFrame. The output
    targets ``share`` times the corpus word count, with at most ``max_repeats`` copies of any
    document. Any shortfall caused by this cap is redistributed to the other sources by weight.
    """

    weights: DataFrame | Mapping[str | None, float]
    share: float = 1.5
    max_repeats: int = 2
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "share must not be negative, and max_repeats must be at least 1"
            )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for each input row.

    Sizes are measured in words.
    """
    units = _build_sampling_units(docs, config)
    return _with_copy_counts(units, _build_sampling_plan(units, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "stratum.source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged according to its copy count."""
    rows = _with_copy_counts(
        wrap_rows(docs, **_sampling_columns(config)),
        _build_sampling_plan(_build_sampling_units(docs, config), config),
    )
    return unwrap_rows(rows.select("row", explode(array_repeat(lit(1), col("copies")))))


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights from ``cycle`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sort_keys = docs.select(
        lit(0).alias("corpus"), nulls_last_key(source_column).alias("place")
    )
    sources = materialize(sort_keys.distinct())
    numbered = SplitWindow.fit(sources, "corpus", "place").apply(
        sources, number=row_number()
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        col("place.value").alias("source"), weights[cycle_index].alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column to ``(source_size, weight)`` rows using weighted water-filling.

    Each iteration fixes saturated sources at their cap and redistributes the remainder, until no
    more sources saturate. Only three aggregates are collected to the driver per iteration.
    """
    sources = materialize(sources)
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    row_hash = xxhash64(lit(config.seed), config.id_column, config.text_column)
    return {
        "source": col(config.source_column),
        "size": word_count(config.text_column),
        "draw": (shiftrightunsigned(row_hash, 64 - _DRAW_BITS) + 0.5) / 2.0**_DRAW_BITS,
    }


def _build_sampling_units(docs: DataFrame, config: MixConfig) -> DataFrame:
    columns = (column.alias(name) for name, column in _sampling_columns(config).items())
    return materialize(docs.select(col(config.id_column).alias("doc_id"), *columns))


def _with_stratum(units: DataFrame) -> DataFrame:
    """Move ``source`` into a ``stratum`` struct with the length class (null for zero words)."""
    length_class = floor(log2("size") * _STRATA_PER_DOUBLING).alias("length_class")
    return units.withColumn("stratum", struct("source", length_class)).drop("source")


def _build_sampling_plan(units: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each stratum's full copies (``whole``), sample size (``picks``) and cutoff rank."""
    totals = (
        _with_stratum(units)
        .groupBy("stratum")
        .agg(count("*").alias("docs"), F.sum("size").alias("words"))
    )
    # Sizes are below 2**31, so a source has at most 125 strata.
    sources = totals.groupBy("stratum.source").agg(
        F.sum("words").alias("source_size"),
        sort_array(collect_list(struct(*totals.columns)), asc=False).alias("strata"),
    )
    weighted = balanced_join(
        sources,
        _resolve_source_weights(units, config),
        "source",
        "left",
        match_nulls=True,
    )
    targets = compute_source_targets(
        weighted.fillna({"weight": 0.0}), config.share, config.max_repeats
    )
    strata = materialize(_compute_sample_sizes(targets))
    return materialize(
        strata.join(_find_rank_cutoffs(units, strata), "stratum", "left")
    )


def _resolve_source_weights(units: DataFrame, config: MixConfig) -> DataFrame:
    weights = config.weights
    if isinstance(weights, Mapping):
        weights = create_local_dataframe(
            units.sparkSession, weights.items(), "source string, weight double"
        )
    positive_weights = weights.filter("weight > 0")
    return positive_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _compute_sample_sizes(targets: DataFrame) -> DataFrame:
    """Allocate sample sizes, longest documents first, and explode to one row per stratum."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_budget = acc["carried"] + (rate % 1) * stratum["words"]
        mean_size = stratum["words"] / stratum["docs"]
        target_docs = greatest(
            F.round(try_divide(word_budget, mean_size)).cast("long"), lit(0)
        )
        sample_size = least(target_docs, stratum["docs"])
        return struct(
            (word_budget - sample_size * mean_size).alias("carried"),
            array_append(acc["picks"], sample_size).alias("picks"),
        )

    initial = struct(
        lit(0.0).alias("carried"), array().cast("array<long>").alias("picks")
    )
    sample_sizes = aggregate("strata", initial, allocate_stratum)["picks"]
    strata = zip_with(
        "strata", sample_sizes, lambda stratum, size: stratum.withField("picks", size)
    )
    return targets.select(
        "source_size", "target", floor(rate).alias("whole"), inline(strata)
    )


def _pareto_rank() -> Column:
    """Return random odds / inclusion odds: 0 if inclusion is certain, null if ``picks`` is 0."""
    inclusion_prob = least(try_divide(col("picks") * col("size"), "words"), lit(1.0))
    odds = col("draw") / (1 - col("draw"))
    return when(
        col("picks") > 0, try_divide(odds * (1 - inclusion_prob), inclusion_prob)
    )


def _find_rank_cutoffs(units: DataFrame, strata: DataFrame) -> DataFrame:
    """Find each stratum's ``picks``-th lowest rank by locating its band, then searching that band.

    A stratum of n documents has sqrt(n) rank bands, with about sqrt(n) documents in the cutoff
    band. If more rows tie at ``cutoff`` than fit in the sample, ``places_left`` is how many fit.
    """
    rank = col("rank")
    ranked = (
        balanced_join(_with_stratum(units), strata.filter("picks > 0"), "stratum")
        .withColumn("rank", _pareto_rank())
        .withColumn("band", floor(sqrt("docs") * rank / (1 + rank)))
    )
    cutoff_bands = materialize(_find_cumulative_cutoff(ranked, "band").drop("count"))
    in_band = balanced_join(ranked.drop("picks"), cutoff_bands, ["stratum", "band"])
    remaining_slots = nullif(col("picks"), col("count")).alias("places_left")
    return _find_cumulative_cutoff(in_band, "rank").select(
        "stratum", rank.alias("cutoff"), remaining_slots
    )


def _find_cumulative_cutoff(ranked: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value at which each stratum's cumulative count reaches ``picks``.

    In the result, ``picks`` is the number of rows still to be selected at that value.
    """
    counts = ranked.groupBy("stratum", "picks", order_column).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(order_column)
    ) - col("count")
    remaining = counts.withColumn("picks", col("picks") - preceding_count)
    return remaining.filter(col("picks").between(1, col("count")))


def _with_copy_counts(units: DataFrame, plan: DataFrame) -> DataFrame:
    joined = balanced_join(_with_stratum(units), plan, "stratum", "left")
    flagged = joined.withColumn("is_picked", _pareto_rank() <= col("cutoff"))
    if not plan.filter("places_left IS NOT NULL").isEmpty():
        flagged = _break_ties(flagged)
    extra_copy = when(col("is_picked"), 1).otherwise(0)
    copies = when(col("size") > 0, col("whole") + extra_copy).otherwise(0)
    return flagged.withColumn("copies", copies.cast("int"))


def _break_ties(flagged: DataFrame) -> DataFrame:
    """Select the first ``places_left`` rows tied at each cutoff. Scales to any number of ties."""
    is_tied = col("places_left").isNotNull() & _pareto_rank().eqNullSafe(col("cutoff"))
    tied = materialize(
        flagged.filter(is_tied).withColumn("row_no", monotonically_increasing_id())
    )
    numbered = SplitWindow.fit(tied, "stratum", "row_no").apply(
        tied, number=row_number()
    )
    resolved = numbered.withColumn("is_picked", col("number") <= col("places_left"))
    return flagged.filter(~is_tied).unionByName(resolved.drop("row_no", "number"))
