"""Pair each document with its neighbour in id order, without a global sort or an unpartitioned window."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    percentile_approx,
    when,
)

from ebbcast.llm.corpus import select_texts_with_id


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, taken from the next smaller id and wrapping around to the largest.

    Null texts are treated as empty. Rows with duplicate ids are chained in descending text order, and rows with a
    null id are dropped. Each text is shuffled once: documents are range-partitioned with actual ids as upper bounds,
    and the last document of each partition is also replicated to the next one.
    """
    texts = select_texts_with_id(documents).fillna({"text": ""})
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / num_partitions for i in range(1, num_partitions + 1)]
    (split_points,) = texts.select(
        percentile_approx("doc_id", quantiles, 100 * num_partitions)
    ).first()
    # Percentiles are computed as doubles, so use them only as split points and then look up the exact upper bounds.
    max_ids = (
        texts.groupBy(_lower_bound(split_points or [], col("doc_id")))
        .agg(F.max("doc_id"))
        .collect()
    )
    bounds = sorted(max_id for _, max_id in max_ids) or [0]
    bucketed = texts.withColumn("home", _lower_bound(bounds, col("doc_id")))
    is_last = get(_long_array_literal(bounds), "home") == col("doc_id")
    exploded = bucketed.withColumn(
        "lent", explode(when(is_last, lit([0, 1])).otherwise(lit([0])))
    )
    exploded = exploded.withColumn(
        "part", expr(f"(home + lent) % {len(bounds)}")
    ).repartitionById(len(bounds), "part")
    next_text = lag("text").over(
        Window.partitionBy("part").orderBy(desc("lent"), "doc_id", "text")
    )
    return (
        exploded.withColumn("next_text", next_text)
        .where("lent = 0")
        .select("doc_id", "text", "next_text")
    )


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<long>")


def _lower_bound(sorted_values: list[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are less than ``value``, using binary search."""
    steps = lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length() + 1))]
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(_long_array_literal(sorted_values), count + step - 1) < value,
            count + step,
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
