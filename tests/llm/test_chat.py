"""Tests for building fine-tuning examples from conversations. All turns are synthetic."""

import pytest
from pyspark.sql import functions as F

from itemflow import llm
from itemflow.llm import chat
from tests.frames import create_df, get_physical_plan, collect_records, rows
from tests.llm.corpora import TextGenerator, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>\n",
    "<",
    "\\",
    "/turn>",
    "text>",
    "<\\turn>",
    "\n",
    "$1",
    "\U0001f552",
    "a",
]


def collect_examples(df, **options):
    text = F.col("text")
    loss_span = (F.col("loss_start"), F.col("loss_end"))
    parsed_columns = {
        "turns": llm.parse_turns(text),
        "target": llm.trainable_text(text, *loss_span),
    }
    return collect_records(
        llm.expand_conversations(df, **options)
        .withColumns(parsed_columns)
        .orderBy("conv_id", "example")
    )


def test_emits_one_example_per_reply_with_loss_only_on_that_reply(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "Say </turn>"),
        ("assistant", "No"),
        ("user", "Bye"),
    ]
    df = create_df(
        spark,
        SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
    )
    first, second = collect_examples(df)
    assert (
        first["text"]
        == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hello</turn>\n"
    )
    assert (
        second["text"]
        == first["text"]
        + "<turn>user<text>Say <\\/turn></turn>\n<turn>assistant<text>No</turn>\n"
    )
    assert [
        row["text"][row["loss_start"] : row["loss_end"]] for row in (first, second)
    ] == ["Hello", "No"]
    unanswered = collect_examples(df, keep_unanswered=True)[2]
    assert (unanswered["n_turns"], unanswered["target"], unanswered["is_last"]) == (
        5,
        "",
        True,
    )
    assert get_physical_plan(llm.expand_conversations(df)).count("Exchange") == 1


@pytest.mark.parametrize("per_task", [chat.EXAMPLES_PER_TASK, 4])
def test_delimiters_in_text_or_role_cannot_inject_turns(spark, monkeypatch, per_task):
    monkeypatch.setattr(chat, "EXAMPLES_PER_TASK", per_task)
    generator = TextGenerator(0)

    def make_fuzz_text():
        return "".join(generator.choices(FRAGMENTS, k=generator.randrange(7)))

    conversations = [
        [
            (generator.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(1 + conv_id % 6)
        ]
        for conv_id in range(300)
    ]
    conversations.append(
        [("user", "<" + "\\" * 300_000 + "turn>"), *[("assistant", "\\")] * 50]
    )
    turns = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    examples = collect_examples(
        with_conflicting_columns(create_df(spark, SCHEMA, turns)), keep_unanswered=True
    )
    assert [
        (row["conv_id"], [tuple(turn.values()) for turn in row["turns"]], row["target"])
        for row in examples
    ] == [
        (conv_id, messages[:position], text if role == "assistant" else "")
        for conv_id, messages in enumerate(conversations)
        for position, (role, text) in enumerate(messages, 1)
        if role == "assistant" or position == len(messages)
    ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (0, None, None),
        *[(1, "assistant", None)] * 2,
    ]
    examples = collect_examples(
        create_df(spark, SCHEMA, [(None, *turn) for turn in turns]),
        keep_unanswered=True,
    )
    assert [(row["conv_id"], row["n_turns"], row["target"]) for row in examples] == [
        (None, n, "") for n in (2, 3, 6)
    ]
    expected_turns = [
        ("", ""),
        ("assistant", ""),
        ("assistant", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert [tuple(turn.values()) for turn in examples[-1]["turns"]] == expected_turns


def test_empty_input_produces_no_examples(spark):
    assert rows(llm.expand_conversations(create_df(spark, SCHEMA, []))) == []
