"""Tests for chat formatting and lossless round-trip parsing. All turns are synthetic."""

import random

from pyspark.sql.functions import col

from staymix.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from staymix.session import configured
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, generate_text


def parse_rendered_chats(examples_df) -> list[tuple]:
    text = col("formatted")
    parsed_cols = parse_turns(text, col("carried_role")).alias(
        "turns"
    ), extract_loss_texts(text, col("loss_spans"))
    parsed_df = examples_df.select("conv_id", "segment", *parsed_cols)
    return [
        (conv_id, [tuple(turn.values()) for turn in turns], loss_texts)
        for conv_id, _, turns, loss_texts in collect_sorted_rows(parsed_df)
    ]


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "\n",
        "$1",
        "\U0001f600",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(count)]


def test_turns_are_sorted_merged_by_role_and_masked(spark):
    turns = [(1, 3, "assistant", "\U0001f600"), (1, 0, "user", "Hi")]
    turns += [(1, 4, "assistant", "a</s>"), (1, 1, "user", "1 < 2")]
    assert collect_sorted_rows(
        format_chats(make_df(spark, "conversations", turns))
    ) == [
        (
            1,
            0,
            "<s>user<msg>Hi<sep>1 < 2</s><s>assistant<msg>\U0001f600<sep>a<\\/s></s>",
            [{"start": 45, "length": 1}, {"start": 51, "length": 6}],
            None,
        )
    ]


def test_escaped_text_contains_no_control_strings(spark):
    escaped_df = make_df(
        spark, "documents", list(enumerate(generate_adversarial_texts(2000)))
    ).select(escape(col("text")))
    assert not any(
        control in text
        for (text,) in collect_sorted_rows(escaped_df)
        for control in CONTROL_STRINGS
    )


def test_adversarial_roles_and_texts_round_trip_across_segments(spark):
    rng = random.Random(1)
    turns = [
        (rng.choice(["user", "assistant", "assistant", "<msg></s>"]), text)
        for text in generate_adversarial_texts(1000)
    ]
    turns_df = make_df(
        spark,
        "conversations",
        [(1, turn_number, *turn) for turn_number, turn in enumerate(turns)][::-1],
    )
    segments = [turns[start : start + 64] for start in range(0, len(turns), 64)]
    expected = [
        (1, segment, [text for role, text in segment if role == "assistant"])
        for segment in segments
    ]
    assert parse_rendered_chats(format_chats(turns_df, segment_turns=64)) == expected


def test_short_conversation_with_timestamp_turn_numbers_yields_one_example(spark):
    turns_df = make_df(
        spark,
        "conversations",
        [(1, 1_700_000_000, "user", "Hi"), (1, 1_700_009_000, "assistant", "Yes")],
    )
    assert collect_sorted_rows(format_chats(turns_df), "segment", "formatted") == [
        (0, "<s>user<msg>Hi</s><s>assistant<msg>Yes</s>")
    ]


def test_segments_have_equal_turn_counts_and_concatenate_to_full_conversation(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", None]
    turn_numbers = [None, -5, 0, 7, 10**12]
    turns = [
        (rng.choice(turn_numbers), rng.choice(roles), text)
        for text in generate_adversarial_texts(90)
    ]
    turns_df = make_df(
        spark,
        "conversations",
        [(conv_id, *turn) for conv_id in (None, 1) for turn in turns]
        + [(2, *turns[0])],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        examples_df = format_chats(turns_df, segment_turns=3)
    assert [len(segment) for _, segment, _ in parse_rendered_chats(examples_df)] == [
        3
    ] * 60 + [1]
    segments = collect_sorted_rows(examples_df, "conv_id", "segment", "formatted")
    concatenated = [
        (
            conv_id,
            "".join(
                text
                for segment_conv_id, _, text in segments
                if segment_conv_id == conv_id
            ),
        )
        for conv_id in (None, 1, 2)
    ]
    assert concatenated == collect_sorted_rows(
        format_chats(turns_df), "conv_id", "formatted"
    )


def test_edge_case_rows_are_preserved_in_deterministic_order(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, None, None, "x"),
        (1, 1, "assistant", None),
    ]
    assert parse_rendered_chats(
        format_chats(
            make_df(spark, "conversations", [*rows, (None, -1, "assistant", long_text)])
        )
    ) == [
        (None, [("assistant", long_text)], [long_text]),
        (
            1,
            [("", "x"), ("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")],
            [""],
        ),
    ]
    assert collect_sorted_rows(format_chats(make_df(spark, "conversations", []))) == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    format_chats(
        make_df(spark, "conversations", [(1, 0, "user", "a"), (2, 0, "user", "b")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
