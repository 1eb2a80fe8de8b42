"""Assign each entity a unique, keyed, format-preserving surrogate using only Spark SQL.

An entity's first candidate is derived from its own HMAC, so its surrogate is stable across corpora unless it collides.
Colliding entities are grouped by format and assigned unused values by probing that format's values in a keyed order.
The remaining entities fall back to a wider format only once every value of the current one has been probed.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    initcap,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    substr,
    transform,
    unhex,
    upper,
    when,
)

from ebbcast.functions.sql import aggregate
from ebbcast.limits import task_count
from ebbcast.llm.formats import (
    format_cardinality,
    split_characters,
    infer_format,
    format_value_at,
    widen_format,
)
from ebbcast.llm.name_lists import FAMILY_PREFIX_PATTERN
from ebbcast.operators.groups import Groups
from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage

# Entity kinds that are matched regardless of digit grouping and of case, respectively.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac", "name")

# Minimum number of values probed per round, and the size of the index ranges that a round is split into.
INDEX_RANGE_SIZE = 256


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner, outer = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def canonicalise(kind: Column, mention: Column) -> Column:
    """Normalise a mention to its entity's canonical value. Country codes are stripped from phone numbers."""
    stripped = regexp_replace(mention, r"^\+(?:\d{1,3}(?=\D)|\d)|[^0-9A-Z]", "")
    return (
        when(kind.isin(*GROUPED_KINDS), stripped)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(mention))
        .otherwise(mention)
    )


def format_like_mention(
    kind: Column, mention: Column, value: Column, surrogate: Column
) -> Column:
    """Format the ``surrogate`` of a canonical ``value`` with the grouping, country code and case of ``mention``."""

    def strip_separators(text: Column) -> Column:
        return regexp_replace(text, "[^0-9A-Z]", "")

    slot_count = length(strip_separators(mention))
    replacement = concat(
        left(strip_separators(mention), slot_count - length(value)), surrogate
    )

    def replace_character(character: Column, index: Column) -> Column:
        slot = length(strip_separators(left(mention, index + 1)))
        return when(
            character.rlike("[0-9A-Z]"), substr(replacement, slot, lit(1))
        ).otherwise(character)

    formatted = concat(
        array_join(transform(split_characters(mention), replace_character), ""),
        substr(replacement, slot_count + 1),
    )
    prefix = regexp_extract(surrogate, FAMILY_PREFIX_PATTERN, 0)
    return (
        when(kind.isin(*GROUPED_KINDS), formatted)
        .when(
            kind.isin(*CASE_INSENSITIVE_KINDS)
            & (mention != value)
            & (mention == upper(mention)),
            upper(surrogate),
        )
        .when(
            kind == "name",
            concat(initcap(prefix), initcap(substr(surrogate, length(prefix) + 1))),
        )
        .otherwise(surrogate)
    )


def assign(entities: DataFrame, real_values: DataFrame, key: bytes) -> DataFrame:
    """Return ``kind``, ``value`` and ``uses`` with a unique ``surrogate`` that is not a ``value`` in ``real_values``.

    On a collision, the entity with the smallest HMAC takes priority. A name's format depends on its ``role``.
    """
    kind, value = col("kind"), col("value")
    hashed = entities.select(
        hmac_sha256(key, concat_ws(" ", kind, value)).alias("turn"),
        *(
            "kind",
            "value",
            "uses",
            infer_format(kind, value, col("role")).alias("slots"),
            lit(1).alias("walks"),
        ),
    )
    candidates = stage(
        stage(hashed).withColumn(
            "surrogate", format_value_at(kind, col("slots"), col("turn"), lit(0))
        )
    )
    reserved = real_values.selectExpr("value as surrogate")
    assigned = []
    while True:
        non_null = candidates.where("surrogate is not null")
        deduplicated = aggregate(
            non_null, ["surrogate"], winner="min(struct(turn, kind, value, uses))"
        )
        assigned.append(
            stage(
                deduplicated.join(reserved, "surrogate", "left_anti").select(
                    "winner.*", "surrogate"
                )
            )
        )
        reserved = reserved.union(assigned[-1].select("surrogate"))
        pending = candidates.drop("surrogate").join(assigned[-1], "turn", "left_anti")
        pending = stage(
            pending.withColumn(
                "format", hmac_sha256(key, concat_ws("\n", kind, "slots"))
            )
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned).drop("turn")
        candidates = stage(_assign_free_values(pending, reserved))


def _assign_free_values(pending: DataFrame, reserved: DataFrame) -> DataFrame:
    """Match pending entities to the first unused values of their ``format``. Each retry probes four times as far."""
    kind, slots = col("kind"), col("slots")
    formats = aggregate(
        pending, ["format", "kind", "slots"], queued="count(*)", walks="max(walks)"
    )
    probe_limit = least(
        format_cardinality(slots),
        expr(f"queued * pow(4, walks) + {INDEX_RANGE_SIZE} * pow(4, walks - 1)"),
    ).cast("long")
    formats = LookupTable.of(formats.withColumn("reach", probe_limit), ["format"])
    probe_count = formats.table.agg(F.sum("reach")).first()[0]
    index_ranges = formats.table.withColumn(
        "first", expr(f"explode(sequence(0, reach - 1, {INDEX_RANGE_SIZE}))")
    )
    probes = index_ranges.repartition(
        task_count(pending.sparkSession, probe_count, 5000, 1_000_000),
        "format",
        "first",
    )
    probes = probes.withColumn(
        "index",
        expr(f"explode(sequence(first, least(first + {INDEX_RANGE_SIZE}, reach) - 1))"),
    )
    values = probes.select(
        "format",
        "index",
        format_value_at(kind, slots, col("format"), col("index")).alias("surrogate"),
    )
    unused = stage(values).join(reserved, "surrogate", "left_anti")

    by_format = Groups.of_sizes(
        formats.table.selectExpr("format", "greatest(queued, reach) as row_count"),
        ["format"],
    )
    ranked_values = by_format.apply(
        unused, lambda df, steps: steps.with_position(df, ["index"])
    )
    ranked_entities = by_format.apply(
        pending, lambda df, steps: steps.with_position(df, ["turn"])
    )
    exhausted = formats.table.where(col("reach") == format_cardinality(slots)).select(
        "format", widen_format(kind, slots).alias("wider")
    )
    joined = by_format.join(
        ranked_entities.join(ranked_values, ["format", "pos"], "left"),
        exhausted,
        "left",
    )
    return joined.withColumn(
        "wider", when(isnull("surrogate"), col("wider"))
    ).selectExpr(
        *(
            "turn",
            "kind",
            "value",
            "uses",
            "nvl(wider, slots) as slots",
            "nvl2(wider, 1, walks + 1) as walks",
        ),
        "surrogate",
    )
