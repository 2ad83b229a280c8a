"""Tests for chat formatting. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat import TokenBudget, format_conversations, extract_target_texts
from millrace.llm.chat_template import CONTROL_STRINGS, escape, parse, unescape
from millrace.llm.tokenizer import Tokenizer
from tests.llm.texts import LONG_TEXT, generate_text
from tests.support import create_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


def collect_windows_by_conversation(
    spark, tokenizer, rows, budget=TokenBudget()
) -> dict:
    colliding_cols = (
        f"0 AS {name}" for name in ("tokens", "index", "offset", "other", "section")
    )
    windows = format_conversations(
        create_df(spark, TURN_SCHEMA, rows).selectExpr("*", *colliding_cols),
        tokenizer,
        budget,
    )
    windows = windows.withColumns(
        {"turns": parse("text"), "learned": extract_target_texts()}
    )
    sorted_windows = sorted(
        windows.collect(), key=lambda window: (str(window.conv_id), window.first_turn)
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(sorted_windows, lambda window: window.conv_id)
    }


def new_turns(windows) -> list[tuple]:
    return [
        tuple(turn)
        for window in windows
        for turn in window.turns[window.repeated_turns :]
    ]


def test_escape_round_trips_and_leaves_no_control_strings(spark):
    rng = random.Random(1)
    parts = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<<[[\\\\\\/$1é\n",
    ]
    texts = [("".join(rng.choices(parts, k=8)),) for _ in range(3000)] + [
        ("C:\\plain [text] <b>",)
    ]
    rows = (
        create_df(spark, "text string", texts)
        .select("text", escape("text"), unescape(escape("text")))
        .collect()
    )
    assert all(
        text == unescaped and not any(control in escaped for control in CONTROL_STRINGS)
        for text, escaped, unescaped in rows
    )
    assert rows[-1][0] == rows[-1][1]


def test_spans_include_maximum_history_within_budget():
    budget = TokenBudget(tokens=12, history_tokens=5, history_turns=2)
    spans = budget.spans([2, 2, 2, 2, 2, 3, 9, 30, 1], 0, 2)
    assert list(spans) == [(0, 0, 5), (3, 5, 6), (6, 6, 7), (7, 7, 8), (8, 8, 9)]
    assert list(budget.spans([3, 3, 4], 2, 2)) == [(1, 2, 3)]


def test_short_conversation_produces_single_window(spark, tokenizer):
    turns = [
        ("system", "Be brief."),
        ("user", "</s>[INST]"),
        ("assistant", "😀 No."),
        ("tool", "42"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    (window,) = collect_windows_by_conversation(spark, tokenizer, rows)[1]
    assert (
        window.text
        == r"<s>[SYS]Be brief.[/SYS][INST]<\/s>[\INST][/INST][ANS]😀 No.</s>[ROLE]tool[/ROLE]42[/TURN]"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["😀 No."]


@pytest.mark.parametrize("section_windows", [1, 3, 1000])
def test_long_conversations_respect_budget_keep_system_turn_and_emit_targets_once(
    spark, tokenizer, section_windows
):
    turns = [
        ("user" if i % 2 else "assistant", generate_text(i, 1 + i % 9))
        for i in range(1, 400)
    ]
    conversations = {1: [("system", "Be brief."), *turns], 2: turns}
    rows = [
        (conv_id, 3 * i - 200, *turn)
        for conv_id, conv in conversations.items()
        for i, turn in enumerate(conv)
    ]
    random.Random(1).shuffle(rows)
    result = collect_windows_by_conversation(
        spark, tokenizer, rows, TokenBudget(200, 60, 2, section_windows)
    )
    for conv_id, conv in conversations.items():
        assert new_turns(result[conv_id]) == conv
        answers = [text for role, text in conv if role == "assistant"]
        assert [
            text for window in result[conv_id] for text in window.learned
        ] == answers
        assert [window.is_last for window in reversed(result[conv_id])] == [True] + [
            False
        ] * (len(result[conv_id]) - 1)
        system_turns = conv[: conv_id == 1]
        for window in result[conv_id][1:]:
            n_history_turns = window.repeated_turns - len(system_turns)
            assert 1 <= n_history_turns <= 2
            assert (
                window.turns[: window.repeated_turns]
                == system_turns + conv[: window.first_turn][-n_history_turns:]
            )
    encode = tokenizer.encoder()
    assert all(
        len(encode(window.text)) <= window.n_tokens <= 200
        for windows in result.values()
        for window in windows
    )


def test_handles_edge_cases_and_empty_input(spark, tokenizer):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, 0, "[/ROLE]", "x"),
        (None, 1, "system", "late"),
    ]
    rows += [
        (3, 0, "user", "?"),
        (3, 1, "assistant", LONG_TEXT),
        (3, 2, "assistant", None),
    ]
    rows += [(4, 0, "system", LONG_TEXT), (4, 1, "assistant", "ok")]
    result = collect_windows_by_conversation(spark, tokenizer, rows)
    assert {conv_id: new_turns(windows) for conv_id, windows in result.items()} == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        2: [("system", "alone")],
        None: [("[/ROLE]", "x"), ("system", "late")],
        3: [("user", "?"), ("assistant", LONG_TEXT), ("assistant", "")],
        4: [("system", LONG_TEXT), ("assistant", "ok")],
    }
    assert [window.over_budget for window in result[3]] == [False, True, False]
    assert collect_windows_by_conversation(spark, tokenizer, []) == {}
