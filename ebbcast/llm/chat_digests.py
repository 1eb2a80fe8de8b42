"""Round-trip digests for verifying that formatted windows contain every turn and train on each response exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    struct,
    substr,
    transform,
)

from ebbcast.functions.sql import aggregate
from ebbcast.llm.chat import parse_turns, unescape


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and training targets, using only the formatted windows.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    unescaped text selected by the loss mask, and ``loss_chars`` is its length. Empty input returns no rows.
    """
    text = col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= col("repeated_turns")
    )
    serialized = transform(
        new_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )
    parts = windows.select(
        "conv_id",
        struct(
            "window_no",
            serialized.alias("turns"),
            array_join(loss_texts, "").alias("loss"),
        ).alias("part"),
        length(text).alias("chars"),
    )
    # Partial SHA-256 digests cannot be merged, so this is the one step that collects a conversation into a single row.
    conversations = aggregate(
        parts,
        ["conv_id"],
        parts="sort_array(collect_list(part))",
        formatted_chars="sum(chars)",
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.turns))) as n_turns",
        "sha2(array_join(flatten(parts.turns), ''), 256) as turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) as loss_chars",
        "sha2(array_join(parts.loss, ''), 256) as loss_sha256",
        "formatted_chars",
        "bigint(size(parts)) as n_windows",
    )
