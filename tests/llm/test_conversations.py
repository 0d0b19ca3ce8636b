"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest

from ferrybook.llm.conversations import repair
from ferrybook.llm.conversations.repair import ConversationRepair
from ferrybook.llm.conversations.weights import (
    EditCosts,
    lightest_edges,
    build_edges_by_code,
)
from ferrybook.llm.queries import repair_summary
from tests.llm.support import collect_by_id, reference_repair, session_with
from tests.support import row_multiset, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CUSTOM_COSTS = EditCosts(rerole=5, delete=9, insert=1, truncated=4)


def _enumerate_repairs(
    codes: str,
    costs: EditCosts,
    edit_script: str = "",
    role_codes: str = "",
    cost: int = 0,
):
    """Yield the cost and edit script of every valid repair with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", role_codes):
        return
    if not codes and re.fullmatch("(s?(ua)+)?", role_codes):
        yield cost, edit_script
    edits = (
        []
        if edit_script.endswith("II")
        else [(codes, "I", role, costs.insert) for role in "ua"]
    )
    if codes:
        edits.append((codes[1:], "D", "", costs.delete))
    if codes and codes[0] != "-":
        penalty = costs.truncated * codes[0].isupper()
        edits.append((codes[1:], "K", codes[0].lower(), penalty))
        edits += [(codes[1:], "R", role, penalty + costs.rerole) for role in "ua"]
    for remaining_codes, edit_code, role_code, edit_cost in edits:
        yield from _enumerate_repairs(
            remaining_codes,
            costs,
            edit_script + edit_code,
            role_codes + role_code,
            cost + edit_cost,
        )


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 0), CUSTOM_COSTS])
def test_shortest_path_is_min_cost_repair_with_lexicographic_tiebreak(costs):
    edges_by_code = build_edges_by_code(costs)
    for codes in (
        "".join(sequence)
        for length in range(4)
        for sequence in product("suaoSUA-", repeat=length)
    ):
        (path,) = lightest_edges([edges_by_code[code] for code in f"^{codes}$"])
        assert (path.cost, path.audit) == min(_enumerate_repairs(codes, costs)), codes


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 0), CUSTOM_COSTS])
def test_merged_segments_match_full_sequence_shortest_path(costs):
    rng = random.Random(1)
    edges_by_code = build_edges_by_code(costs)
    for _ in range(300):
        sequence = [
            edges_by_code[code]
            for code in ["^", *rng.choices("suuaaoUA-", k=rng.randint(3, 30)), "$"]
        ]
        first_split, second_split = sorted(rng.sample(range(2, len(sequence) - 1), 2))
        segment_edges = [
            lightest_edges(segment)
            for segment in (
                sequence[:first_split],
                sequence[first_split:second_split],
                sequence[second_split:],
            )
        ]
        assert lightest_edges(segment_edges) == lightest_edges(sequence)


@pytest.mark.parametrize(
    ("costs", "in_pieces"),
    [(EditCosts(), False), (EditCosts(), True), (CUSTOM_COSTS, False)],
)
def test_reports_and_turns_match_reference_implementation(
    spark, frame, monkeypatch, costs, in_pieces
):
    rng = random.Random(2)
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    )
    texts = [
        "",
        " \t\v",
        None,
        "Same.",
        "Same.",
        "Cut off",
        "Yes! \n",
        "No?\xa0",
        *[f"Line {n}." for n in range(25)],
    ]
    conversations = {
        conv_id: [
            (rng.choice([None, *range(-2, 40)]), rng.choice(roles), rng.choice(texts))
            for _ in range(rng.choice([1, 2, 3, 6, 30]))
        ]
        for conv_id in [None, *range(120)]
    }
    rows = [
        (conv_id, *row, "x", "y", "z")
        for conv_id, conv_turns in conversations.items()
        for row in conv_turns
    ]
    if in_pieces:
        monkeypatch.setattr(repair, "ROWS_PER_BLOCK", 4)
        monkeypatch.setattr(repair, "PARTS_PER_MERGE", 3)
    with session_with(
        spark, {"spark.ferrybook.hotKeyRows": "10" if in_pieces else "1000"}
    ):
        repaired = ConversationRepair(
            frame(
                f"{TURNS_SCHEMA}, place string, audit string, conversation string",
                *rows,
            ),
            costs,
        )

    expected = {
        conv_id: reference_repair(
            [(turn, role or "", text or "") for turn, role, text in conv_turns], costs
        )
        for conv_id, conv_turns in conversations.items()
    }
    assert collect_rows(repaired.report()) == row_multiset(
        *[(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    expected_turns = [
        (conv_id, turn, *message)
        for conv_id, (_, conv_turns) in expected.items()
        for turn, message in enumerate(conv_turns)
    ]
    assert collect_rows(repaired.turns().drop("edit")) == row_multiset(*expected_turns)


def test_repair_summary_with_long_text_and_conversation_without_turns(frame):
    long_text = "word " * 600_000 + "end."
    rows = [
        (0, "system", "Be brief."),
        (1, "user", long_text),
        (1, "user", long_text),
        (4, "user", "And then"),
    ]
    rows += [(5, "assistant", " "), (6, "user", "Thanks!")]
    summary_df = repair_summary(
        frame(TURNS_SCHEMA, *[(1, *row) for row in rows]),
        frame("conv_id bigint", (1,), (1,), (2,)),
    )
    # KKDRDKI also costs 11, but sorts later in ASCII order.
    transcript = f"system:Be brief.\nuser:{long_text}\nassistant:Thanks!"
    assert collect_by_id(summary_df) == {
        1: (
            1,
            2,
            1,
            1,
            1,
            2,
            11,
            "KKDDDR",
            hashlib.sha256(transcript.encode()).hexdigest(),
        ),
        2: (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()),
    }


def test_rows_with_same_turn_and_role_are_ordered_by_full_text(frame):
    texts = [
        f"{'The same long opening. ' * 500}{suffix}."
        for suffix in ("A", "B", "a", "é", "\uffff", "😀")
    ]
    rows = [
        (None, None, role, text) for role in ("user", "assistant") for text in texts
    ]
    repaired = ConversationRepair(frame(TURNS_SCHEMA, *reversed(rows)))
    _, expected = reference_repair([row[1:] for row in rows])
    assert collect_rows(repaired.turns(), "turn", "role", "text") == row_multiset(
        *[(turn, *message) for turn, message in enumerate(expected)]
    )


def test_repairs_hot_key_conversation_in_slices_and_blocks(spark):
    turns_df = (
        spark.range(60_000)
        .where("id <> 41001")
        .selectExpr(
            "7 AS conv_id",
            "id AS turn",
            "IF(id % 2 = 0, 'user', 'assistant') AS role",
            "concat(id, '.') AS text",
        )
    )
    with session_with(spark, {"spark.ferrybook.hotKeyRows": "1000"}):
        (report,) = ConversationRepair(turns_df).report().collect()
    assert report == (7, 1, 0, 0, 0, 1, 2, "K" * 41_001 + "I" + "K" * 18_998)


def test_handles_empty_input_and_extreme_turn_numbers(frame):
    assert repair_summary(frame(TURNS_SCHEMA), frame(TURNS_SCHEMA)).isEmpty()
    extreme_turns_df = frame(
        TURNS_SCHEMA, (1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")
    )
    assert collect_rows(
        ConversationRepair(extreme_turns_df).report(), "gaps", "audit"
    ) == row_multiset((None, "KK"))
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
