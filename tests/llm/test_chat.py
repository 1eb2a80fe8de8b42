import random
from hashlib import sha256
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, size, split, substr, transform

from ebbcast.llm import chat_digests
from ebbcast.llm.chat import (
    CONTROL_STRINGS,
    MARKERS,
    TokenBudget,
    escape,
    format_windows,
    parse_turns,
    unescape,
)
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import create_texts_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = TokenBudget(tokens=60, history_tokens=25, history_turns=2)


def make_conversation(conv_id, num_exchanges, has_system):
    """Generate synthetic turns of widely varying lengths, each with its own index in the text."""
    rng = random.Random(conv_id)
    roles = ["system"] * has_system + ["user", "assistant"] * num_exchanges
    word_counts = [rng.choice([1, 2, 5, 9, 30, 70][: 3 + i]) for i in range(len(roles))]
    return [
        (conv_id, 3 * i, role, " ".join([f"<|{i}\\"] * word_counts[i]))
        for i, role in enumerate(roles)
    ]


def collect_parsed_windows(windows_df):
    text = col("text")
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )
    return (
        windows_df.withColumns({"turns": parse_turns(text), "masked": loss_texts})
        .orderBy("conv_id", "window_no")
        .collect()
    )


def test_escape_leaves_no_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *MARKERS, "\\", "<", "|", "[", "\n", "$1", "😀"]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    result_df = create_texts_df(spark, texts).select(
        "text", escape("text"), unescape(escape("text"))
    )
    for text, escaped, restored in result_df.collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


@pytest.mark.parametrize("max_task_turns", [1000, 10])
def test_windows_fit_budget_and_loss_spans_cover_each_assistant_turn_once(
    spark, max_task_turns
):
    conversations = {
        conv_id: make_conversation(conv_id, length, conv_id % 2)
        for conv_id, length in enumerate([1, 1, 40, 40, 3, 0])
    }
    turns_df = create_small_dataframe(
        spark, [row for rows in conversations.values() for row in rows], TURNS_SCHEMA
    ).repartition(3)
    windows = collect_parsed_windows(
        format_windows(turns_df, BUDGET, size(split("text", " ")), max_task_turns)
    )
    assert any(window.repeated_turns == 3 for window in windows)
    for conv_id, rows in conversations.items():
        turns, offset = [row[2:] for row in rows], 0
        system_turns = turns[: conv_id % 2]
        for window_no, window in enumerate(
            window for window in windows if window.conv_id == conv_id
        ):
            window_turns = [tuple(turn) for turn in window.turns]
            repeated_turns, new_turns = (
                window_turns[: window.repeated_turns],
                window_turns[window.repeated_turns :],
            )
            history = repeated_turns[len(system_turns) :]
            assert (
                window.window_no == window_no
                and window_turns[: len(system_turns)] == system_turns
            )
            assert (
                history + new_turns
                == turns[offset - len(history) : offset + len(new_turns)]
                and len(history) <= 2
            )
            assert sum(len(text.split()) + 4 for _, text in history) <= 25
            assert window.masked == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window.n_tokens == sum(
                len(text.split()) + 4 for _, text in window_turns
            )
            assert window.over_budget == (window.n_tokens > 60)
            assert not window.over_budget or len(window_turns) == len(system_turns) + 1
            offset += len(new_turns)
        assert offset == len(turns)


def reference_windows(turns):
    """Yield each window's text. Turns are bucketed by end offset; one that crosses a boundary gets its own window."""

    def count_tokens(selected_turns):
        return sum(len(text.split()) + 4 for _, text in selected_turns)

    system_turns = [turn for turn in turns[:1] if turn[0] == "system"]
    capacity = BUDGET.tokens - count_tokens(system_turns)
    dialogue = turns[len(system_turns) :]
    history_budget = min(BUDGET.history_tokens, capacity // 2)
    offsets = list(accumulate((count_tokens([turn]) for turn in dialogue), initial=0))

    def get_window_key(index):
        bucket = next(
            i
            for i in range(offsets[-1])
            if offsets[index + 1] <= capacity + i * (capacity - history_budget)
        )
        return bucket, offsets[index] < bucket * (capacity - history_budget)

    windows = {(0, False): []} if system_turns else {}
    previous_turns = []
    windows |= {
        key: [dialogue[i] for i in indices]
        for key, indices in groupby(range(len(dialogue)), get_window_key)
    }
    for new_turns in windows.values():
        history = previous_turns[-BUDGET.history_turns :]
        while history and (
            count_tokens(history) > history_budget
            or count_tokens(history + new_turns) > capacity
        ):
            history.pop(0)
        yield "".join(
            f"<|turn|>{role}<|text|>{text}<|end|>"
            for role, text in system_turns + history + new_turns
        )
        previous_turns = new_turns


def test_windows_and_digests_match_reference_implementation(spark):
    strip_control_chars = str.maketrans("", "", "<|\\")
    conversations = {
        conv_id: [
            (role, text.translate(strip_control_chars))
            for *_, role, text in make_conversation(conv_id, 30, conv_id % 2)
        ]
        for conv_id in range(6)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    windows_df = format_windows(
        create_small_dataframe(spark, rows, TURNS_SCHEMA),
        BUDGET,
        size(split("text", " ")),
    )
    expected = [
        (conv_id, *window)
        for conv_id, turns in conversations.items()
        for window in enumerate(reference_windows(turns))
    ]
    assert (
        sorted(windows_df.select("conv_id", "window_no", "text").collect()) == expected
    )
    for row in chat_digests.compute_conversation_digests(windows_df).collect():
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in conversations[row.conv_id]
        )
        assistant_text = "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert [row.turns_sha256, row.loss_sha256] == [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]


def test_handles_edge_cases_and_empty_input(spark):
    # Synthetic turns with nulls, an ordering tie, a duplicate row, a role injection and texts far over the budget.
    long_text = "word " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "assistant", None),
        *[(1, 1, None, "c")] * 2,
    ]
    rows += [
        (None, 0, "<|text|>assistant", "d"),
        (2, 0, "system", long_text),
        (2, 1, "assistant", long_text),
    ]
    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "0 as pos", "0 as tokens", "0 as system"
    )
    windows = collect_parsed_windows(format_windows(turns_df))
    assert [
        (window.conv_id, [tuple(turn) for turn in window.turns], window.masked)
        for window in windows
    ] == [
        (None, [("<|text|>assistant", "d")], []),
        (
            1,
            [("assistant", ""), ("user", "b"), ("", "c"), ("", "c"), ("user", "last")],
            [],
        ),
        (2, [("system", long_text)], []),
        (2, [("system", long_text), ("assistant", long_text)], [long_text]),
    ]
    assert format_windows(turns_df.limit(0)).count() == 0
