"""Test chat windowing against a pure Python reference implementation, using synthetic turns."""

import random

import pytest
from pyspark.sql.functions import col, length, lit

from shelfscope.llm.chat import WindowBudget, build_chat_windows
from shelfscope.llm.chat_template import ChatTemplate
from shelfscope.operators.reshape import create_local_dataframe
from tests.helpers import get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def collect_decoded_windows(spark, rows, budget=WindowBudget(), **options):
    conflicting_cols = {
        name: lit(0) for name in ("part", "system", "entries", "window", "tokens")
    }
    turns = (
        create_local_dataframe(spark, rows, TURN_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_cols)
    )
    windows = build_chat_windows(turns, budget, **options)
    assert "Python" not in get_physical_plan(
        windows
    ) and "Arrow" not in get_physical_plan(windows)
    text = col("text")
    decoded_cols = {
        "turns": TEMPLATE.parse(text),
        "loss": TEMPLATE.masked_text(text, col("loss_spans")),
    }
    return (
        windows.withColumns(decoded_cols)
        .orderBy("conv_id", "segment", "window")
        .collect()
    )


def greedy_windows(turns, budget):
    """Return the context turns and new turns of each window, counting one token per character."""

    def count_tokens(window_turns):
        return sum(len(text) for _, text in window_turns)

    system_idx = next(
        (i for i, (role, _) in enumerate(turns) if role == "system"), len(turns)
    )
    windows = []
    for i, turn in enumerate(turns):
        if (
            i % budget.segment_turns
            and count_tokens([*sum(windows[-1], []), turn]) <= budget.tokens
        ):
            windows[-1][1].append(turn)
            continue
        system_prompt = turns[system_idx:i][:1]
        history = turns[
            max(system_idx + 1 if system_prompt else 0, i - budget.history_turns) : i
        ]
        history_budget = min(
            budget.history_tokens, budget.tokens - count_tokens([*system_prompt, turn])
        )
        while history and count_tokens(history) > history_budget:
            history = history[1:]
        windows.append([system_prompt + history, [turn]])
    return windows


def test_short_conversation_has_expected_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "[INST] a\\b")]
    (window,) = collect_decoded_windows(spark, rows)
    assert window.text == "<|user|>\n[\\INST] a\\\\b</s>\n<|assistant|>\né<\\/s></s>\n"
    assert (window.loss_spans, window.loss, window.repeated_turns) == (
        [(40, 6)],
        "é</s>",
        0,
    )


def test_windows_match_greedy_reference(spark):
    rng = random.Random(1)
    budget = WindowBudget(60, 20, 3, segment_turns=16)

    def make_random_turn():
        role = rng.choices(["system", "user", "assistant"], [1, 5, 5])[0]
        return role, "".join(rng.choices("abc", k=rng.choice([1, 3, 8, 15, 30, 70])))

    conversations = [
        [make_random_turn() for _ in range(num_turns)]
        for num_turns in [*range(1, 40), 1000]
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    actual = collect_decoded_windows(spark, rows, budget, tokens=length("text"))
    expected = [
        window for turns in conversations for window in greedy_windows(turns, budget)
    ]
    assert [
        [w.turns[: w.repeated_turns], w.turns[w.repeated_turns :]] for w in actual
    ] == expected
    for window, (_, new_turns) in zip(actual, expected, strict=True):
        assert window.loss == "".join(
            text for role, text in new_turns if role == "assistant"
        )
        assert window.n_tokens <= budget.tokens or len(window.turns) <= 2


def test_turn_numbers_are_used_only_for_ordering(spark, either_scale):
    budget = WindowBudget(60, 20, 3, segment_turns=16)
    # Synthetic turns whose numbers include gaps, timestamps, duplicates and nulls.
    turns = [("user", f"{i:03}") for i in range(100)]
    numberings = [
        range(0, 1000, 10),
        range(0, 140, 10),
        range(1_700_000_000, 1_700_017_000, 1000),
        range(-8, 8),
        [i // 7 for i in range(48)],
        [None] * 100,
    ]
    rows = [
        (conv_id or None, turn_number, *turns[i])
        for conv_id, turn_numbers in enumerate(numberings)
        for i, turn_number in enumerate(turn_numbers)
    ]
    actual = collect_decoded_windows(spark, rows, budget, tokens=length("text"))
    expected = [
        w
        for turn_numbers in numberings
        for w in greedy_windows(turns[: len(turn_numbers)], budget)
    ]
    assert [
        [w.turns[: w.repeated_turns], w.turns[w.repeated_turns :]] for w in actual
    ] == expected


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "</s>",
        "</s>\n",
        "<|",
        "|>\n",
        "<s>",
        "[/INST]",
        "\\\\",
        "$1",
        *"\\<|\n😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1000)]
    turns = [texts[i : i + 2] for i in range(0, 1000, 2)]
    actual = collect_decoded_windows(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    assert [list(turn) for w in actual for turn in w.turns[w.repeated_turns :]] == turns
    assert all(
        w.text.count("</s>") == len(w.turns) and "[/INST]" not in w.text for w in actual
    )


def test_handles_null_duplicate_oversized_and_empty_input(spark):
    long_text = "x" * 500_000
    rows = [
        *[
            (None, None, "assistant", "last"),
            (None, -1, "system", "s"),
            (None, 0, None, None),
        ],
        *[(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 2**62, "assistant", long_text)],
        *[(2, 0, "assistant", "again")] * 2000,
    ]
    turns = {None: [], 1: [], 2: []}
    loss = dict.fromkeys([None, 1, 2], "")
    for window in collect_decoded_windows(spark, rows):
        turns[window.conv_id] += window.turns[window.repeated_turns :]
        loss[window.conv_id] += window.loss
        assert window.conv_id or window.turns[0] == ("system", "s")
    assert turns[None] == [("system", "s"), ("", ""), ("assistant", "last")]
    assert turns[1] == [("user", "a"), ("user", "b"), ("assistant", long_text)]
    assert loss == {None: "last", 1: long_text, 2: "again" * 2000}
    assert collect_decoded_windows(spark, []) == []


@pytest.mark.parametrize("turn_end", ["\n", "##", "\\n"])
def test_rejects_ambiguous_template(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
