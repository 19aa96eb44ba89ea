"""Chat formatting by prefix-target expansion, using built-in Spark expressions.

Each assistant turn becomes one training example: all preceding turns form the context, and the
loss mask covers only the reply.

An example is stored as ordered segments of at most ``segment_turns`` turns. Typical conversations
fit in one segment. Longer ones are numbered, rendered and expanded across many tasks and are never
collected into a single task. Output size is still quadratic in conversation length, which is
inherent to the expansion.

Turns are ordered by turn number, nulls last, with ties broken by role and then by text hash.
Duplicate rows count as separate turns. A null text or role is treated as empty, and null is a valid
conversation id. Long texts are not truncated. Empty input produces no examples, and other columns
are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from gatehouse.llm.columns import nulls_last_key, null_to_empty
from gatehouse.operators.joins import balanced_join
from gatehouse.operators.windows import SplitWindow, row_number, running_count
from gatehouse.plans.workspace import materialize

SEGMENT_TURNS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``role_start role role_end text turn_end``.

    ``control_strings`` lists every string a model may interpret as structure, and each marker must
    contain one. Roles and texts are escaped by doubling backslashes and inserting a backslash after
    the first character of each control string. This is reversible and prevents turn injection.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for marker in (self.role_start, self.role_end, self.turn_end):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(f"the marker {marker!r} holds no control string")
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"the marker {marker!r} could overlap with the end of a text"
                )

    def escape(self, text: Column | str) -> Column:
        patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        return regexp_replace(
            null_to_empty(text), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column | str) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of unescaped ``(role, text)`` turns."""

        def parse_turn(rendered: Column) -> Column:
            body = substr(rendered, lit(len(self.role_start) + 1))
            parts = transform(split(body, re.escape(self.role_end), 2), self.unescape)
            return struct(get(parts, 0).alias("role"), get(parts, 1).alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def build_training_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_on_turn_end: bool = False,
    keep_unanswered: bool = False,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into training example segments.

    Returns ``(conv_id, example_no, segment_no, text, loss_start, loss_end, is_last_example)``.
    Indices are zero-based. The loss mask spans code points ``[loss_start, loss_end)``. In an
    example's last segment it covers the reply, plus the end marker if ``train_on_turn_end``; in
    other segments it is empty. Turns after the last reply carry no training signal and are dropped,
    unless ``keep_unanswered`` adds the full conversation as a final example with an empty mask.
    """
    if segment_turns < 1:
        raise ValueError(f"segment_turns must be positive, got {segment_turns}")
    keyed_turns = turns.select(
        "conv_id",
        nulls_last_key("turn", col("role")).alias("place"),
        xxhash64("text").alias("content"),
        col("role").eqNullSafe(target_role).alias("is_reply"),
        "text",
    )
    segments = _build_segments(keyed_turns, template, segment_turns)
    segments = balanced_join(
        segments,
        _summarize_long_conversations(keyed_turns, segment_turns),
        "conv_id",
        "left",
        match_nulls=True,
    )
    ends_in_reply = coalesce("ends_in_reply", element_at("turns", -1)["is_reply"])
    unanswered_count = (lit(keep_unanswered) & ~ends_in_reply).cast("int")
    example_count_expr = coalesce("all_replies", size("replies")) + unanswered_count

    # A segment is truncated in the examples for its own replies and appears in full in later ones.
    first_example = col("replies_before")
    example_count = col("examples")
    expanded = segments.withColumn("examples", example_count_expr).withColumn(
        "example_no",
        explode(
            when(
                first_example < example_count,
                sequence(first_example, example_count - 1),
            )
        ),
    )
    reply = get("replies", (col("example_no") - first_example).cast("int"))
    included_turns = F.slice(
        "turns.written", 1, coalesce(reply["turns"], size("turns"))
    )
    truncated = expanded.withColumns(
        {"reply": reply, "text": array_join(included_turns, "")}
    )

    text_length = length("text")
    marker_length = len(template.turn_end)
    loss_end = text_length if train_on_turn_end else text_length - marker_length
    span = {
        "loss_start": text_length - marker_length - col("reply.chars"),
        "loss_end": loss_end,
    }
    has_loss = col("reply").isNotNull()
    return truncated.select(
        "conv_id",
        "example_no",
        "segment_no",
        "text",
        *(
            when(has_loss, offset).otherwise(0).alias(name)
            for name, offset in span.items()
        ),
        (col("example_no") == example_count - 1).alias("is_last_example"),
    )


def loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text in the loss span of a :func:`build_training_examples` row."""
    start = col("loss_start")
    end = col("loss_end")
    return template.unescape(substr(col("text"), start + 1, end - start))


def _build_segments(
    turns: DataFrame, template: ChatTemplate, segment_turns: int
) -> DataFrame:
    """Return each segment's rendered ``turns``, ``replies`` and ``replies_before`` count."""
    # Row id hashes are distributed like text hashes, so split points are fit without reading text.
    proxy_turns = turns.withColumn("content", xxhash64(monotonically_increasing_id()))
    numbered = SplitWindow.fit(proxy_turns, "conv_id", ["place", "content"]).apply(
        turns, number=row_number(), replies=running_count(col("is_reply"))
    )
    rendered = concat(
        lit(template.role_start),
        template.escape("place.role"),
        lit(template.role_end),
        "text",
        lit(template.turn_end),
    )
    turn_struct = struct(
        "number", "is_reply", length("text").alias("chars"), rendered.alias("written")
    )
    segments = (
        numbered.withColumn("text", template.escape("text"))
        .groupBy(
            "conv_id", expr(f"(number - 1) DIV {segment_turns:d}").alias("segment_no")
        )
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            F.min(col("replies") - col("is_reply").cast("int")).alias("replies_before"),
        )
    )

    def get_reply_metadata(turn: Column, index: Column) -> Column:
        metadata = struct((index + 1).alias("turns"), turn["chars"].alias("chars"))
        return when(turn["is_reply"], metadata)

    return segments.withColumn(
        "replies", array_compact(transform("turns", get_reply_metadata))
    )


def _summarize_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Compute ``all_replies`` and ``ends_in_reply`` for conversations with multiple segments."""
    totals = turns.groupBy("conv_id").agg(
        count("*").alias("length"),
        count_if("is_reply").alias("all_replies"),
        max_by("is_reply", "place").alias("ends_in_reply"),
    )
    return materialize(totals.filter(col("length") > segment_turns).drop("length"))
