"""Tests for expanding conversations into training examples. All conversations are synthetic."""

import hashlib
import random
from itertools import cycle, groupby

from pyspark.sql import functions as F

from pursewatch.llm import chat, corpus
from pursewatch.sources.tables import create_literal_table
from tests.builders import rows
from tests.llm.made_up import read_sample_rows


def create_turns_df(spark, records):
    return create_literal_table(
        spark, records, "conv_id long, turn long, role string, text string"
    )


def compute_expected_digests(records) -> list[tuple]:
    """Compute the expected audit rows from records already sorted by conversation and turn."""

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests = []
    for conv_id, group in groupby(records, key=lambda record: record[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return digests


def test_creates_one_example_per_reply_with_full_history(spark):
    turns = zip(cycle(["user", "assistant"]), ["Hi", "Hé 👋", "###", "", "?"])
    conversation = create_turns_df(
        spark, reversed([(1, i, *turn) for i, turn in enumerate(turns)])
    )
    first_text = "### User: Hi</turn>\n### Assistant: Hé 👋</turn>\n"
    second_text = f"{first_text}### User: \\H</turn>\n### Assistant: </turn>\n"
    assert rows(chat.expand_conversations(conversation)) == [
        (1, 0, 2, first_text, 35, 39, False),
        (1, 1, 4, second_text, 82, 82, True),
    ]
    *_, tail = rows(chat.expand_conversations(conversation, keep_tail=True))
    assert tail == (1, 2, 5, f"{second_text}### User: ?</turn>\n", 101, 101, True)


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    rng = random.Random(3)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</",
        "turn>",
        "\n",
        ": ",
        "User",
        *"BHEC]",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    records = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for conv_id in range(300)
        for turn in range(4)
    ]
    examples = chat.expand_conversations(
        create_turns_df(spark, records), keep_tail=True
    )
    for example in examples.collect():
        assert (
            example.text.count("###")
            == example.text.count("</turn>")
            == example.n_turns
        )
    assert [row[:5] for row in rows(chat.audit(examples))] == compute_expected_digests(
        records
    )


def test_handles_nulls_ties_duplicates_long_conversations_and_extra_columns(spark):
    records = [
        (None, 0, "assistant", "nameless"),
        (1, 0, None, None),
        (1, 1, "assistant", "tied"),
        (1, 1, "assistant", "tied"),
        (1, 1, "user", "tied"),
        (1, None, "assistant", "é" * 2_000_000),
        (2, 0, "user", "never answered"),
        *(
            (3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(1100)
        ),
    ]
    extra_columns = dict.fromkeys(
        ["end", "written", "example", "loss_start"], F.lit("mine")
    )
    examples = chat.expand_conversations(
        create_turns_df(spark, reversed(records)).withColumns(extra_columns),
        keep_tail=True,
    )
    assert [row[:5] for row in rows(chat.audit(examples))] == compute_expected_digests(
        records
    )


def test_empty_input_produces_no_examples(spark):
    assert rows(chat.audit(chat.expand_conversations(create_turns_df(spark, [])))) == []


def test_sample_conversations_round_trip(spark, samples):
    examples = chat.expand_conversations(
        corpus.read(spark, str(samples / "sf0.01"), "conversations"), True
    )
    audit_rows = rows(chat.audit(examples))
    source_rows = sorted(read_sample_rows(samples / "sf0.01", "conversations"))
    assert [row[:5] for row in audit_rows] == compute_expected_digests(source_rows)
    assert sum(row[5] for row in audit_rows) == sum(
        len(row.text) for row in examples.collect()
    )
