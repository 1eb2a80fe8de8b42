"""Size thresholds for choosing an execution strategy. They affect speed and memory use, but never exact results."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.ebbcast.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.ebbcast.maxBroadcastBytes"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may hold. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def task_count(
    spark: SparkSession, work_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to distribute ``work_units`` across.

    Uses every core as long as each task gets at least ``min_per_task`` units. No task exceeds ``max_per_task``.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, work_units // min_per_task)
    return max(1, parallelism, math.ceil(work_units / max_per_task))
