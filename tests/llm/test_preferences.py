"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import takewhile

import pytest

from plumbline.llm.preferences import ChatTemplate, format_preferences
from plumbline.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import get_physical_plan


def make_turns_df(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.selectExpr("*", "1 AS id", "2 AS part", "3 AS prompt", "4 AS said")


def get_conversation(rows, conv_id):
    turns = {
        (-1 if turn is None else turn, role or "unknown", text or "")
        for i, turn, role, text in rows
        if i == conv_id
    }
    return [(role, text) for _, role, text in sorted(turns)]


def render_chatml(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def test_single_pair_matches_hand_computed_output(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2? 😀")]
    chosen = make_turns_df(
        spark,
        [
            *prompt_turns,
            (1, 2, "assistant", "4 😀"),
            (1, 3, "user", "Sure?"),
            (1, 4, "assistant", "Yes"),
        ],
    )
    rejected = make_turns_df(spark, [*prompt_turns, (1, 2, "assistant", "5")])
    result = format_preferences(chosen, rejected, template=ChatTemplate("[", "]", "'"))
    assert not re.search("Python|MapInArrow", get_physical_plan(result))
    assert result.first().asDict() == {
        "conv_id": 1,
        "part": 0,
        "prompt_turns": 2,
        "prompt": "[system]Be brief.'[user]2+2? 😀'",
        "chosen": "[assistant]4 😀'[user]Sure?'[assistant]Yes'",
        "rejected": "[assistant]5'",
        "chosen_mask": [(11, 15), (38, 42)],
        "rejected_mask": [(11, 13)],
    }


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_random_pairs_match_brute_force(spark, part_turns):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None]
    chosen = [
        (i, turn, rng.choice(roles), rng.choice(EDGE_CASE_TEXTS))
        for i in range(150)
        for turn in range(i % 11)
    ]
    chosen += [(150, turn, roles[turn % 2], f"turn {turn}") for turn in range(3000)]
    chosen += [
        (3, None, "user", "unnumbered"),
        (4, 1, "user", "same number"),
        (5, 20, "assistant", generate_text(0, 200_000)),
    ]
    rejected = [
        row if rng.random() < 0.9 or 20 < (row[1] or 0) < 2000 else (*row[:3], "worse")
        for row in chosen
    ]
    rejected = [row for row in rejected if row[0] != 7 and row[:2] != (8, 7)] + [
        (151, 0, "user", "alone")
    ]
    chosen += chosen[:30] + [(None, 0, "user", "nameless")]
    result = format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, rejected),
        part_turns=part_turns,
    )
    parts_by_conv_id = defaultdict(list)
    for row in sorted(result.collect()):
        parts_by_conv_id[row.conv_id].append(row)
    assert set(parts_by_conv_id) == {row[0] for row in chosen + rejected} - {None}
    assert len(parts_by_conv_id[150]) == -(-3000 // part_turns)
    for conv_id, parts in parts_by_conv_id.items():
        conversations = {
            "chosen": get_conversation(chosen, conv_id),
            "rejected": get_conversation(rejected, conv_id),
        }
        common_prefix = [
            turn
            for turn, _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(*conversations.values())
            )
        ]
        assert "".join(part.prompt for part in parts) == render_chatml(common_prefix)
        assert sum(part.prompt_turns for part in parts) == len(common_prefix)
        for name, conversation in conversations.items():
            completion = conversation[len(common_prefix) :]
            assert "".join(part[name] for part in parts) == render_chatml(completion)
            loss_segments = [
                part[name][start:end]
                for part in parts
                for start, end in part[f"{name}_mask"]
            ]
            assert loss_segments == [
                f"{text}<|im_end|>\n"
                for role, text in completion
                if role == "assistant"
            ]


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
