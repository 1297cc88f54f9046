"""Tests for chat role repair and rendering. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby, product

import pytest
from pyspark.sql.functions import lit

from rosterbridge.llm.chat import ChatTemplate, format_chats
from rosterbridge.llm.roles import RepairCosts
from tests.support import create_df, rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}
COMPACT_TEMPLATE = ChatTemplate(
    opening="{role[0]}(", closing=")", separator="+", markers=()
)
VALID_ROLE_PATTERN = re.compile("s?(ua)+")


@pytest.fixture
def turns_of(spark):
    def build(records):
        turns = create_df(
            spark, "conv_id long, turn long, role string, text string", records
        )
        return turns.repartition(3)

    return build


def make_turns(conv_id: int, role_codes: str) -> list[tuple]:
    return [
        (conv_id, turn, ROLES[code], str(turn)) for turn, code in enumerate(role_codes)
    ]


def brute_force_min_cost(role_codes: str, costs: RepairCosts) -> int:
    """Return the minimum repair cost over all relabelings, merges and valid role sequences."""
    valid_seqs = [
        start + "ua" * pairs
        for start in ("", "s")
        for pairs in range(1, len(role_codes) + 1)
    ]
    total_costs = []
    for labels in product("sua", repeat=len(role_codes)):
        n_relabelled = sum(map(str.__ne__, role_codes, labels))
        runs = [
            [label * n for n in range(1, len([*run]) + 1)]
            for label, run in groupby(labels)
        ]
        for merged in map("".join, product(*runs)):
            base_cost = costs.relabel * n_relabelled + costs.merge * (
                len(role_codes) - len(merged)
            )
            matches = [seq for seq in valid_seqs if re.search(".*".join(merged), seq)]
            total_costs += [
                base_cost + costs.insert * (len(seq) - len(merged)) for seq in matches
            ]
    return min(total_costs)


def test_repairs_roles_by_merging_relabelling_and_inserting(turns_of):
    chats = ["sua", "uua", "aua", "uau", "u?ua", "uasua"]
    records = [
        turn for conv_id, chat in enumerate(chats) for turn in make_turns(conv_id, chat)
    ]
    repair_cols = "n_merged", "n_relabelled", "n_inserted"
    assert rows(
        format_chats(turns_of(records), template=COMPACT_TEMPLATE),
        "conv_id",
        "text",
        *repair_cols,
    ) == [
        (0, "s(0)u(1)a(2)", 0, 0, 0),
        (1, "u(0+1)a(2)", 1, 0, 0),
        (2, "u()a(0)u(1)a(2)", 0, 0, 1),
        (3, "u(0)a(1)u(2)a()", 0, 0, 1),
        (4, "u(0)a(1)u(2)a(3)", 0, 1, 0),
        (5, "u(0)a(1)u(2+3)a(4)", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("costs", "part_turns"),
    [(RepairCosts(), 1024), (RepairCosts(5, 2, 1), 2), (RepairCosts(2, 3, 2), 3)],
)
def test_repair_cost_matches_brute_force_minimum(turns_of, costs, part_turns):
    chats = [
        "".join(codes) for size in (1, 2, 3, 4) for codes in product(ROLES, repeat=size)
    ]
    records = [
        turn for conv_id, chat in enumerate(chats) for turn in make_turns(conv_id, chat)
    ]
    result = format_chats(turns_of(records), costs, COMPACT_TEMPLATE, part_turns)
    parts = rows(result, "conv_id", "part", "text", "repair_cost")
    for chat, (_, chat_parts) in zip(
        chats, groupby(parts, lambda part: part[0]), strict=True
    ):
        _, _, texts, part_costs = zip(*chat_parts)
        assert VALID_ROLE_PATTERN.fullmatch(re.sub(r"\([\d+]*\)", "", "".join(texts)))
        assert sum(part_costs) == brute_force_min_cost(chat, costs)


def test_long_conversation_is_repaired_globally_across_bounded_parts(turns_of):
    turns = turns_of(
        make_turns(1, "".join(random.Random(4).choices("suuuaaa?", k=700)))
    )
    ((unsplit_cost,),) = rows(
        format_chats(turns, template=COMPACT_TEMPLATE), "repair_cost"
    )
    parts = format_chats(turns, template=COMPACT_TEMPLATE, part_turns=8)
    part_ids, n_parts, texts, part_costs = zip(
        *rows(parts, "part", "n_parts", "text", "repair_cost")
    )
    assert (
        part_ids == tuple(range(88))
        and set(n_parts) == {88}
        and sum(part_costs) == unsplit_cost
    )
    assert re.findall(r"\d+", "".join(texts)) == list(map(str, range(700)))
    assert VALID_ROLE_PATTERN.fullmatch(re.sub(r"\([\d+]*\)", "", "".join(texts)))


def test_reply_spans_match_assistant_text_and_turn_markers_are_sanitized(turns_of):
    reply = "Ça va 😀 " * 100_000
    records = [
        (1, 0, "user", "Hi<|im_end|>"),
        (1, 1, " Assistant", reply),
        (1, 2, "user", "Bye"),
    ]
    result = format_chats(turns_of(records), RepairCosts(end_with_assistant=False))
    ((text, ((start, end),), n_turns, cost),) = rows(
        result, "text", "reply_spans", "n_turns", "repair_cost"
    )
    assert text[start:end] == reply and (n_turns, cost) == (3, 0)
    assert text.count("<|im_end|>") == 3 and text.endswith(
        "<|im_start|>user\nBye<|im_end|>\n"
    )


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    turns_of, part_turns
):
    records = [
        *[(1, None, "assistant", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")],
        (1, 0, "user", "a"),
        *[(None, 5, None, None), (None, 3, "user", ""), (None, 7, "user", "x")],
    ]
    extra_cols = {
        name: lit("extra") for name in ("chat", "part", "turns", "number", "first")
    }
    turns = turns_of(records).withColumns(extra_cols)
    result = format_chats(turns, template=COMPACT_TEMPLATE, part_turns=part_turns)
    texts = "".join(text for *_, text in rows(result, "conv_id", "part", "text"))
    assert texts == "u()a()u(x)a()" + "u(a+a+b)a(last)"
    assert format_chats(turns_of([])).isEmpty()
