"""Format conversations into training windows that fit a token budget, using only Spark SQL.

Each turn is rendered as ``<|turn|>role<|text|>text<|end|>``. Roles and texts are escaped by doubling backslashes and
inserting one after the first character of each control string. This prevents marker injection and is reversible.

Turns are bucketed into grid cells by cumulative token count, and turns that end in the same cell form a window. A
turn that starts too far before its cell gets its own window. Each window begins with the system turn and as much
recent history as fits. The loss mask excludes this repeated context, so each assistant text is trained on exactly once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from ebbcast.functions.sql import aggregate
from ebbcast.operators.groups import Groups, GroupSteps

TURN, TEXT, END = MARKERS = "<|turn|>", "<|text|>", "<|end|>"

# The prefix shared by the markers above, plus control strings from other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# Approximates a subword tokenizer: a token is up to four Latin letters or any other non-whitespace character.
TOKEN_ESTIMATE_PATTERN = r"[A-Za-z]{1,4}|\S"

# Turns are much larger than typical rows, so conversations are split across tasks at a lower row count than other groups.
MAX_TASK_TURNS = 20_000


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: ``tokens`` in total, including history capped at ``history_tokens`` and ``history_turns``."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4


def escape(text: Column) -> Column:
    control_pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the original ``role`` and ``text`` of each turn."""
    turn_pattern = f"(?s){re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}"
    roles, texts = (
        regexp_extract_all(formatted, lit(turn_pattern), group) for group in (1, 2)
    )
    return arrays_zip(
        transform(roles, unescape).alias("role"),
        transform(texts, unescape).alias("text"),
    )


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: Column | None = None,
    max_task_turns: int = MAX_TASK_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Returns ``conv_id``, a zero-based ``window_no``, ``text``, ``n_tokens``, the number of leading ``repeated_turns``,
    and ``loss_spans`` (zero-based ``start`` and ``length``, in code points). Pass ``tokens`` to override the built-in
    token estimate for each row's text. Turns are never truncated: if one does not fit alongside the system turn, its
    window is flagged ``over_budget``.

    Rows are ordered by turn (nulls last), then role and text. Duplicate rows count as separate turns. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Only the first turn can be the
    system turn.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    token_count = (
        regexp_count(escape(text), lit(TOKEN_ESTIMATE_PATTERN))
        if tokens is None
        else tokens
    )
    rows = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (greatest(token_count, lit(0)).cast("long") + len(MARKERS) + 1).alias("tokens"),
    )
    return Groups.measure(rows, ["conv_id"], max_task_turns).apply(
        rows, partial(_windows, budget=budget)
    )


def _windows(rows: DataFrame, steps: GroupSteps, budget: TokenBudget) -> DataFrame:
    turns = _assign_grid_cells(_render_turns(rows, steps), steps, budget)
    windows = aggregate(
        turns,
        ["conv_id", "cell", "alone"],
        own="sort_array(collect_list(struct(pos, start, written, tokens, target_chars)))",
        pos="min(pos)",
        stop="max(start + tokens)",
        system="first(system)",
        room="first(room)",
        history="first(history)",
    )
    is_recent = f"turn.start >= stop - history and turn.tokens > 0 and size(own) - place <= {budget.history_turns}"
    recent_turns = expr(
        f"struct(pos, filter(own, (turn, place) -> {is_recent}) as turns)"
    )
    windows = steps.with_earlier(
        windows, window_no=(F.sum, lit(1)), previous=(F.max, recent_turns)
    )
    windows = windows.withColumns(
        {
            "opening": expr("if(pos > 0, system.written, null)"),
            "repeated": expr(
                "nvl(filter(previous.turns, turn -> turn.start >= stop - room), array())"
            ),
        }
    ).withColumn("context", expr("concat_ws('', opening, repeated.written)"))
    n_tokens = (
        "nvl(system.tokens, 0) + stop - nvl(get(repeated, 0).start, own[0].start)"
    )
    return windows.select(
        "conv_id",
        expr("nvl(window_no, 0) as window_no"),
        expr("concat_ws('', context, own.written) as text"),
        expr(f"{n_tokens} as n_tokens"),
        expr(f"{n_tokens} > {budget.tokens} as over_budget"),
        expr("nvl2(opening, 1, 0) + size(repeated) as repeated_turns"),
        _loss_spans(col("own"), length("context")).alias("loss_spans"),
    )


def _render_turns(rows: DataFrame, steps: GroupSteps) -> DataFrame:
    """Render each turn as ``written`` and attach the conversation's ``system`` turn, whose tokens count separately."""
    turns = steps.with_position(
        rows, ["unnumbered", "turn", "role", "text"]
    ).withColumn("text", escape(col("text")))
    turns = turns.select(
        *("conv_id", "pos", "tokens"),
        concat(lit(TURN), escape(col("role")), lit(TEXT), "text", lit(END)).alias(
            "written"
        ),
        expr("if(role = 'assistant', length(text), 0) as target_chars"),
        expr("pos = 0 and role = 'system' as is_system"),
    )
    turns = steps.with_totals(
        turns, system=F.max(expr("if(is_system, struct(written, tokens), null)"))
    )
    return turns.withColumn("tokens", expr("if(is_system, 0, tokens)"))


def _assign_grid_cells(
    turns: DataFrame, steps: GroupSteps, budget: TokenBudget
) -> DataFrame:
    """Assign turns to cells. The first uses all ``room`` left by the system turn; later ones reserve some for history."""
    remaining = f"{budget.tokens} - nvl(system.tokens, 0)"
    return (
        steps.with_earlier(turns, start=(F.sum, col("tokens")))
        .withColumns(
            {
                "start": expr("nvl(start, 0)"),
                "room": expr(f"if({remaining} > 0, {remaining}, {budget.tokens})"),
            }
        )
        .withColumn("history", expr(f"least({budget.history_tokens}, room div 2)"))
        .withColumn(
            "cell",
            expr("greatest(start + tokens - 1 - history, 0) div (room - history)"),
        )
        .withColumn("alone", expr("start < cell * (room - history)"))
    )


def _loss_spans(turns: Column, start_offset: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        stop = acc["stop"] + length(turn["written"])
        span = struct(
            (stop - len(END) - turn["target_chars"]).alias("start"),
            turn["target_chars"].alias("length"),
        )
        spans = when(
            turn["target_chars"] > 0, array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return struct(stop.alias("stop"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start int, length int>>")
    return F.aggregate(
        turns,
        struct(start_offset.alias("stop"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
