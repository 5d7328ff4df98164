"""Test chat formatting against hand-written output, a reference state machine and round trips.

All chat turns here are synthetic.
"""

import random
import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from coursegauge.llm.chat_format import (
    COMPLETE,
    OUT_OF_ORDER,
    UNFINISHED,
    format_chats,
    compute_audit_digests,
)
from coursegauge.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    START,
    ChatTemplate,
    TurnFormat,
)
from tests.comparison import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_text,
    table,
    add_conflicting_columns,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_conversations(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_expected_digests(rows: list[tuple]) -> dict[int | None, tuple]:
    expected = {}
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected[conv_id] = (len(turns), transcript_digest, len(loss_text), loss_digest)
    return expected


def verdict(roles: list[str]) -> tuple[str, int | None]:
    state = START
    for position, role in enumerate(roles, 1):
        if (state := INSTRUCT_TEMPLATE.transitions[state].get(role)) is None:
            return OUT_OF_ORDER, position
    return COMPLETE if state in INSTRUCT_TEMPLATE.final else UNFINISHED, None


def collect_audit_results(formatted_df) -> dict[int | None, tuple]:
    return {
        row[0]: row[1:5]
        for row in collect_sorted_tuples(compute_audit_digests(formatted_df))
    }


def test_formats_conversation_with_default_template(spark):
    turns = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST]?"),
    ]
    (row,) = collect_dicts(format_chats(create_df(spark, turns, SCHEMA)))
    assert (
        row["text"]
        == r"<s>[SYSTEM]Be brief.[/SYSTEM][INST] [\INST]? [/INST][ANSWER]a\\b<\/s></s>"
    )
    assert [
        (segment["role"], segment["text"])
        for segment in row["segments"]
        if segment["loss"]
    ] == [("assistant", r"a\\b<\/s>")]
    assert (row["part"], row["whole"], row["status"], row["rejected_at"]) == (
        1,
        True,
        COMPLETE,
        None,
    )


def test_adversarial_and_edge_case_turns_round_trip_and_match_reference_state_machine(
    spark,
):
    rng = random.Random(11)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "[",
        "<",
        "]",
        "/s>",
        "[\\INST]",
        " ",
        "\n",
        "😀",
        "{role}",
        "$1",
    ]
    roles = ["user", "assistant"] * 6 + [
        "system",
        "tool",
        None,
        "[TEXT]",
        "nar\nrator\\",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in range(300)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn in (None, 3)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(-5, 0, "user", "again")] * 2 + [
        (-6, 0, "user", ""),
        (-6, 1, "assistant", generate_random_text(1, 200_000)),
    ]
    formatted_df = format_chats(
        add_conflicting_columns(create_df(spark, rows, SCHEMA)).withColumn(
            "part", F.lit("stale")
        )
    )
    assert collect_audit_results(formatted_df) == compute_expected_digests(rows)
    actual = {row["conv_id"]: row for row in collect_dicts(formatted_df)}
    expected = group_conversations(rows)
    for conv_id, turns in expected.items():
        row = actual[conv_id]
        assert (row["status"], row["rejected_at"]) == verdict(
            [role for role, _ in turns]
        )
        control_tokens = re.findall(
            "|".join(map(re.escape, INSTRUCT_TEMPLATE.controls)), row["text"]
        )
        assert len(control_tokens) == 1 + sum(
            2 if role in INSTRUCT_TEMPLATE.frames else 3 for role, _ in turns
        )
    assert {row["status"] for row in actual.values()} == {
        COMPLETE,
        UNFINISHED,
        OUT_OF_ORDER,
    }


def test_splits_long_conversations_and_preserves_state_across_parts(spark, large_scale):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"t{turn}")
        for conv_id in (1, 2)
        for turn in range(40)
    ]
    rows += [(2, 25, "tool", "x" * 9000), (3, 0, "user", "short")] + [
        (None, 0, "user", "same")
    ] * 20
    turns_df = create_df(spark, rows, SCHEMA)
    formatted_df = format_chats(turns_df, part_bytes=3000)
    parts = sorted(collect_dicts(formatted_df), key=lambda row: row["part"])
    assert max(len(row["segments"]) for row in parts) <= 9
    for unsplit in collect_dicts(format_chats(turns_df)):
        conv_parts = [row for row in parts if row["conv_id"] == unsplit["conv_id"]]
        assert [row["part"] for row in conv_parts] == list(
            range(1, len(conv_parts) + 1)
        )
        assert (
            "".join(row["text"] for row in conv_parts),
            conv_parts[-1]["status"],
        ) == (unsplit["text"], unsplit["status"])
        assert sum(row["rejected_at"] is not None for row in conv_parts) == (
            unsplit["status"] == OUT_OF_ORDER
        )
    assert collect_audit_results(formatted_df) == compute_expected_digests(rows)


def test_custom_template_defines_role_order_and_includes_end_of_turn_in_loss(spark):
    template = ChatTemplate(
        begin="",
        frames={
            "bot": TurnFormat(
                "<|open|>bot<|say|>", "<|close|>\n", learn_text=True, learn_end=True
            )
        },
        other=TurnFormat("<|open|>as {role}<|say|>", "<|close|>\n"),
        controls=("<|open|>", "<|say|>", "<|close|>"),
        transitions={START: {"bot": "greeted"}, "greeted": {"guest": "greeted"}},
        final=("greeted",),
    )
    formatted_df = format_chats(
        create_df(spark, [(1, 0, "bot", "hi"), (1, 1, "guest", "<|close|>\n")], SCHEMA),
        template,
    )
    (row,) = collect_dicts(
        formatted_df.withColumn("turns", template.parse(F.col("text")))
    )
    assert row["status"] == COMPLETE
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        "hi",
        "<|close|>\n",
    ]
    assert row["turns"] == [
        {"role": "bot", "text": "hi"},
        {"role": "guest", "text": "<|close|>\n"},
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"controls": (*INSTRUCT_TEMPLATE.controls, "]]")},
        {"frames": {"user": TurnFormat("User: ", "</s>")}},
        {
            "frames": {
                "user": TurnFormat("[INST]", "</s>"),
                "tool": TurnFormat("[INST] ", "</s>"),
            }
        },
        {"transitions": {START: {"user": START}}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_empty_input_returns_no_conversations(spark):
    assert collect_audit_results(format_chats(create_df(spark, [], SCHEMA))) == {}
