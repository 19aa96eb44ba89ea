import random

import pytest
from pyspark.sql.functions import posexplode

from gatehouse.llm.chat import ChatTemplate, build_training_examples, loss_text
from gatehouse.operators.windows import MIN_BLOCK_ROWS_SETTING
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.local import create_local_dataframe
from tests.llm.support import LONG_TEXT, with_clashing_columns
from tests.support import assert_rows_equal

# All conversations in this file are synthetic.
TEMPLATE = ChatTemplate()
ROLES = ["system", "user", "assistant", "user", "assistant", "user"]
CONVERSATION = [
    (1, n, *turn)
    for n, turn in enumerate(zip(ROLES, ["S", "Q", "A</s>", "R", "B", "bye"]))
]


def conversations(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    first_text = "<|system|>\nS</s>\n<|user|>\nQ</s>\n<|assistant|>\nA<\\/s></s>\n"
    second_text = first_text + "<|user|>\nR</s>\n<|assistant|>\nB</s>\n"
    examples = build_training_examples(conversations(spark, CONVERSATION[::-1]))
    assert_rows_equal(
        examples,
        [(1, 0, 0, first_text, 46, 52, False), (1, 1, 0, second_text, 86, 87, True)],
    )
    plan = PlanReport.of(examples)
    assert plan.shuffles == 1 and not plan.runs_python


def test_optionally_trains_on_turn_end_and_keeps_unanswered_turns(spark):
    turns = conversations(spark, CONVERSATION)
    rows = sorted(
        build_training_examples(
            turns, train_on_turn_end=True, keep_unanswered=True
        ).collect()
    )
    assert [r.text[r.loss_start : r.loss_end] for r in rows] == [
        "A<\\/s></s>\n",
        "B</s>\n",
        "",
    ]
    assert rows[2].text == rows[1].text + "<|user|>\nbye</s>\n"


@pytest.mark.parametrize(
    "template",
    [TEMPLATE, ChatTemplate("[[go]", "[to]", "[end]", ("[go]", "[to]", "[end]"))],
)
def test_escaping_round_trips_and_leaves_no_control_strings(spark, template):
    rng = random.Random(0)
    fragments = [*template.control_strings, *"\\<|>[]/s\n$ é", template.turn_end]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(600)]
    rows = [(n // 2, n, texts[-n], text) for n, text in enumerate(texts)]
    turns = conversations(spark, rows)
    for (escaped,) in turns.select(template.escape("text")).collect():
        assert not any(control in escaped for control in template.control_strings)
    examples = build_training_examples(turns, template, keep_unanswered=True)
    parsed = examples.select(
        "conv_id", posexplode(template.parse("text")).alias("n", "turn")
    )
    assert_rows_equal(parsed.selectExpr("conv_id", "2 * conv_id + n", "turn.*"), rows)


def test_long_conversation_is_expanded_in_bounded_segments(spark, configure):
    configure({MIN_BLOCK_ROWS_SETTING: "8"})
    rng = random.Random(2)
    roles = [
        *rng.choices(["user", "assistant"], k=90),
        *["user"] * 20,
        "assistant",
        "user",
    ]
    rows = [(7, n, role, f"t{n}") for n, role in enumerate(roles)]
    examples = build_training_examples(
        conversations(spark, rows), keep_unanswered=True, segment_turns=8
    )

    texts, loss_texts = {}, {}
    for row in sorted(examples.withColumn("loss", loss_text()).collect()):
        assert row.text.count(TEMPLATE.turn_end) <= 8
        texts[row.example_no] = texts.get(row.example_no, "") + row.text
        loss_texts[row.example_no] = loss_texts.get(row.example_no, "") + row.loss
    rendered_turns = [f"<|{role}|>\n{text}</s>\n" for _, _, role, text in rows]
    reply_indices = [n for n, role in enumerate(roles) if role == "assistant"]
    assert list(texts.values()) == [
        "".join(rendered_turns[: n + 1]) for n in [*reply_indices, len(roles)]
    ]
    assert list(loss_texts.values()) == [*(f"t{n}" for n in reply_indices), ""]


def test_edge_case_rows(spark):
    rows = [
        (None, None, "assistant", LONG_TEXT),
        (None, 5, None, None),
        (2, 0, "user", "tie"),
        (2, 0, "assistant", ""),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
        (3, 0, "user", "never answered"),
    ]
    examples = build_training_examples(
        with_clashing_columns(conversations(spark, rows))
    )
    turns = [
        ("assistant", ""),
        ("user", "tie"),
        ("assistant", "twice"),
        ("assistant", "twice"),
    ]
    actual = examples.select(
        "conv_id", "example_no", TEMPLATE.parse("text"), loss_text()
    ).collect()
    assert_rows_equal(
        [
            (conv_id, n, list(map(tuple, parsed)), loss)
            for conv_id, n, parsed, loss in actual
        ],
        [
            (None, 0, [("", ""), ("assistant", LONG_TEXT)], LONG_TEXT),
            (2, 0, turns[:1], ""),
            (2, 1, turns[:3], "twice"),
            (2, 2, turns, "twice"),
        ],
    )


def test_empty_table(spark):
    assert build_training_examples(conversations(spark, [])).collect() == []


@pytest.mark.parametrize(
    "fields",
    [{"turn_end": "\n"}, {"control_strings": ("<",)}, {"turn_end": "\n</s>\n"}],
)
def test_rejects_templates_that_allow_delimiter_injection(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
