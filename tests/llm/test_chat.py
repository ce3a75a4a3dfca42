"""Tests that chat formatting round-trips losslessly. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, length, lit, regexp_count

from matchframe.llm import chat
from matchframe.llm.chat_audit import compute_conversation_digests
from matchframe.sources.tables import small_table
from tests.comparison import assert_same_rows, explain_plan
from tests.llm.corpora import with_conflicting_columns


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(small_table(spark, schema, rows))


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "é😀</turn>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", None),
    ]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    actual = formatted_df.first()
    expected = (
        "<turn>user<say>Hi<say></turn>\n<turn>assistant<say>é😀<\\/turn></turn>\n"
    )
    assert actual.formatted == expected
    assert actual.loss_spans == [(expected.index("é"), 10)]
    assert "Python" not in explain_plan(formatted_df)


@pytest.mark.parametrize("turns_per_segment", [256, 3, 1])
def test_adversarial_turns_round_trip_for_any_segment_size(spark, turns_per_segment):
    rng = random.Random(0)
    fragments = ["<turn>", "</turn>\n", "<say>", "<\\say>"]
    fragments += ["<", "\\", "say>", "/turn>", "\n", "$1", "é"]
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(-4, 15)]),
            rng.choice(["user", "assistant", "assistant", None, "x<say>\n"]),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "long " * 200_000)]
    normalized = [
        (conv, n is None, n or 0, role or "", text or "")
        for conv, n, role, text in rows
    ]
    expected = []
    for conv in {row[0] for row in rows}:
        turns = [
            turn[3:] for turn in sorted(turn for turn in normalized if turn[0] == conv)
        ]
        n_blocks = sum(
            i == 0 or turns[i - 1][0] != turn[0] for i, turn in enumerate(turns)
        )
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append((conv, turns, n_blocks, assistant_text))

    segments = chat.format_conversations(
        make_turns_df(spark, rows), ["assistant"], turns_per_segment
    )
    loss_text = chat.extract_loss_text(col("formatted"), col("loss_spans"))
    conversations = segments.groupBy("conv_id").agg(
        chat.concat_segments(col("formatted")).alias("whole"),
        chat.concat_segments(loss_text).alias("answers"),
    )
    n_blocks = regexp_count("whole", lit(chat.OPEN))
    actual = conversations.select(
        "conv_id", chat.parse_turns(col("whole")), n_blocks, "answers"
    )
    assert_same_rows(actual.collect(), expected)

    lengths = dict(conversations.select("conv_id", length("whole")).collect())
    expected_digests = [
        (conv, len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)))
        + (len(assistant_text), sha256(assistant_text), lengths[conv])
        for conv, turns, _, assistant_text in expected
    ]
    assert_same_rows(compute_conversation_digests(segments), expected_digests)


@pytest.mark.parametrize("numbers", [[None], [7], range(0, 10**9, 10**6)])
def test_segment_size_is_independent_of_turn_numbering(spark, configure, numbers):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, numbers[n % len(numbers)], "user", f"{n % 3}") for n in range(1000)]
    rows += [(2, numbers[n % len(numbers)], "user", "short") for n in range(50)]
    turns_df = make_turns_df(spark, rows).repartition(6)
    segments = chat.format_conversations(turns_df, turns_per_segment=50)
    texts = chat.parse_turns(col("formatted"))["text"]
    sorted_texts = [
        text for *_, text in sorted(rows, key=lambda row: (row[0], row[1] or 0, row[3]))
    ]
    expected = [(1, n, n == 19, sorted_texts[50 * n : 50 * n + 50]) for n in range(20)]
    actual = segments.select("conv_id", "segment", "is_last", texts).collect()
    assert sorted(actual) == [*expected, (2, 0, True, ["short"] * 50)]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            chat.format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )
