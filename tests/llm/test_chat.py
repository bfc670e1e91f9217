"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace

import pytest

from buzzgauge.llm.chat import (
    INSTRUCT,
    Role,
    format_conversations,
    format_parts,
    parse_turns,
    extract_loss_text,
)
from tests.comparing import get_physical_plan, rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def turns(spark, turn_rows):
    schema = "conv_id bigint, turn bigint, role string, text string, part int, segments int, state int"
    return spark.createDataFrame([(*row, 0, 0, 0) for row in turn_rows], schema)


def test_segments_have_expected_loss_mask(spark):
    turns_df = turns(
        spark,
        [
            (1, 2, "assistant", "A & B</s>"),
            (1, 0, "system", None),
            (1, 1, "user", "Hi"),
        ],
    )
    [(segments, text)] = rows(format_conversations(turns_df), "segments", "text")
    assert text == "<s>[SYS][/SYS][INST]Hi[/INST][ANSWER]A &0; B&7;</s>"
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        "A &0; B&7;"
    ]
    [(segments,)] = rows(
        format_conversations(turns_df, replace(INSTRUCT, train_closing=True)),
        "segments",
    )
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        "A &0; B&7;",
        "</s>",
    ]


def test_marker_escaping_prevents_turn_injection(spark):
    rng = random.Random(4)
    fragments = [
        *INSTRUCT.markers,
        "&",
        "&0;",
        "&7;",
        "7;",
        "[",
        "/INST]",
        "<",
        "s>",
        "\n",
        "\\",
        "$1",
        "🙂",
        " ",
    ]
    roles = [*ROLES.values(), "", "[/ROLE]&"]
    conversations = [
        [(rng.choice(roles), "".join(rng.choices(fragments, k=n))) for n in range(7)]
        for _ in range(100)
    ]
    conversations.append([("assistant", "long </s> " * 100_000)])
    turns_df = turns(
        spark,
        [
            (n, turn, *message)
            for n, conv in enumerate(conversations)
            for turn, message in enumerate(conv)
        ],
    )
    formatted_df = format_conversations(turns_df)
    parsed_columns = [
        parse_turns("text").alias("turns"),
        extract_loss_text("segments").alias("loss"),
    ]
    actual = rows(formatted_df.select("conv_id", *parsed_columns))

    assert [
        [tuple(turn.values()) for turn in conv] for _, conv, _ in actual
    ] == conversations
    assistant_texts = [
        "".join(text for role, text in conv if role == "assistant")
        for conv in conversations
    ]
    assert [loss_text for *_, loss_text in actual] == assistant_texts


def test_role_state_machine_matches_regex_for_conversations_and_parts(spark):
    rng = random.Random(5)
    role_sequences = ["s" * (n % 2) + ("ua" * 6)[: n // 2 + 1] for n in range(20)]
    role_sequences += [
        roles[:i] + rng.choice("suat") + roles[i:]
        for roles in role_sequences
        for i in range(len(roles))
    ]
    turns_df = turns(
        spark,
        [
            (n, i - 3, ROLES[r], "")
            for n, roles in enumerate(role_sequences)
            for i, r in enumerate(roles)
        ],
    )
    actual = rows(
        format_conversations(turns_df),
        "conv_id",
        "segments",
        "first_error",
        "valid",
        "complete",
    )
    parts = rows(
        format_parts(turns_df, part_turns=2),
        "conv_id",
        "part",
        "segments",
        "first_error",
        "state",
    )

    for roles, (conv_id, segments, first_error, valid, complete) in zip(
        role_sequences, actual, strict=True
    ):
        valid_prefix_len = re.match("s?(ua)*u?", roles).end()
        assert (first_error, valid) == (
            (None, True)
            if valid_prefix_len == len(roles)
            else (valid_prefix_len, False)
        )
        assert complete == bool(re.fullmatch("s?(ua)+", roles))
        part_segments, errors, states = zip(
            *(part[2:] for part in parts if part[0] == conv_id), strict=True
        )
        assert (
            sum(part_segments, []) == segments
            and (states[-1] == "answered") == complete
        )
        assert [error for error in errors if error is not None] == (
            [] if valid else [first_error]
        )


def test_formats_nulls_ties_and_duplicates(spark):
    edge_cases = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        *[(2, 0, None, None)] * 2,
    ]
    assert rows(
        format_conversations(turns(spark, edge_cases)),
        "conv_id",
        "n_turns",
        "text",
        "first_error",
    ) == [
        (None, 3, "<s>[INST]a[/INST][INST]b[/INST][INST]last[/INST]", 1),
        (2, 2, "<s>" + "[ROLE][/ROLE][TURN][/TURN]" * 2, 0),
    ]
    parts_df = format_parts(turns(spark, edge_cases))
    assert rows(parts_df, "conv_id", "part", "n_turns") == [
        (None, None, 1),
        (None, 0, 2),
        (2, 0, 2),
    ]
    assert (
        rows(format_conversations(turns(spark, [])))
        == rows(format_parts(turns(spark, [])))
        == []
    )


def test_validates_long_conversation_in_parts_without_python_udfs(spark):
    role_expr = "if(id % 2 = 0 OR id = 15001, 'user', 'assistant') AS role"
    parts_df = format_parts(
        spark.range(20_000).selectExpr(
            "1 AS conv_id", "id AS turn", role_expr, "'hi' AS text"
        )
    )
    summary_df = parts_df.selectExpr(
        "max(n_turns)", "sum(n_turns)", "collect_list(first_error)"
    )
    assert rows(summary_df) == [(256, 20_000, [15001])]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(parts_df))


@pytest.mark.parametrize(
    "other",
    [Role("[INST]", "[X]"), Role("]x", "[X]"), Role("INST", "[X]"), Role("[X]", "&")],
)
def test_rejects_template_with_ambiguous_markers(other):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT, other=other)
