"""Replay the training schedule over epoch logs to reconstruct checkpoints, early stopping and learning rate decay."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_distinct,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from ebbcast.functions.numbers import finite
from ebbcast.limits import max_group_rows
from ebbcast.model.settings import Schedule
from ebbcast.operators.groups import Groups, GroupSteps, SmallGroups
from ebbcast.operators.ordering import preceding_rows_window

EPOCH_METRICS = ("loss", "mae", "val_loss", "val_mae")

# Maximum run length at which scanning all preceding checkpoints for every epoch is still cheap enough.
SHORT_RUN_EPOCHS = 1000


def replay_schedule(logs_df: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Return one row per run and logged epoch, with ``is_checkpoint``, ``after_stop`` and ``learning_rate``.

    Epochs missing from the logs are not counted, and a null or non-finite ``val_loss`` is never an improvement.
    The schedule continues to apply after early stopping would have been triggered.
    """

    def replay(epochs: DataFrame, steps: GroupSteps) -> DataFrame:
        epochs = steps.with_position(
            epochs.withColumn("value", finite("val_loss")), ["epoch_no"]
        )
        epochs = steps.with_earlier(epochs, least=(F.min, col("value")))
        epochs = epochs.withColumn(
            "is_checkpoint", expr("(value < coalesce(least, double('inf'))) is true")
        )
        flag_improvements = (
            _flag_short_run_improvements
            if isinstance(steps, SmallGroups)
            else _flag_long_run_improvements
        )
        epochs = steps.with_earlier(
            flag_improvements(epochs, schedule.min_gain),
            last_checkpoint=(F.max, expr("if(is_checkpoint, pos, null)")),
            last_gain=(F.max, expr("if(gained, pos, null)")),
        )
        stop_condition = f"not is_checkpoint and pos - coalesce(last_checkpoint, -1) = {schedule.stop_patience}"
        decay_condition = f"not gained and (pos - coalesce(last_gain, -1)) % {schedule.decay_patience} = 0"
        epochs = steps.with_earlier(
            epochs,
            stopped=(F.max, expr(stop_condition)),
            decays=(F.sum, expr(f"int({decay_condition})")),
        )
        decayed_rate = (
            F.pow(lit(schedule.decay), expr("coalesce(decays, 0)"))
            * schedule.learning_rate
        )
        return epochs.select(
            "run_id",
            "epoch_no",
            *EPOCH_METRICS,
            "is_checkpoint",
            expr("coalesce(stopped, false) as after_stop"),
            greatest(decayed_rate, lit(schedule.min_rate)).alias("learning_rate"),
        )

    deduplicated_df = logs_df.select(
        "run_id", "epoch_no", *EPOCH_METRICS
    ).dropDuplicates(["run_id", "epoch_no"])
    max_rows = min(SHORT_RUN_EPOCHS, max_group_rows(logs_df.sparkSession))
    return Groups.measure(logs_df, ["run_id"], max_rows).apply(deduplicated_df, replay)


def _flag_short_run_improvements(epochs: DataFrame, min_gain: float) -> DataFrame:
    """Flag epochs that improve on the last flagged epoch's loss by more than ``min_gain``. Only checkpoints qualify."""
    checkpoint_losses = collect_list(expr("if(is_checkpoint, value, null)")).over(
        preceding_rows_window(["run_id"], "pos")
    )
    best_loss = aggregate(
        checkpoint_losses,
        lit(math.inf),
        lambda best, loss: when(loss < best - min_gain, loss).otherwise(best),
    )
    return epochs.withColumn(
        "gained", (col("value") < best_loss - min_gain).eqNullSafe(True)
    )


def _flag_long_run_improvements(epochs: DataFrame, min_gain: float) -> DataFrame:
    """Compute the same flags as ``_flag_short_run_improvements`` without holding a whole run in memory.

    Each flag depends on the previous one, so a run's checkpoints are streamed in order. Their losses are strictly
    decreasing, so a binary search finds the next improvement.
    """

    def filter_improvements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_run_id, best_loss = None, math.inf
        for batch in batches:
            negated_losses = -batch["value"].to_numpy()
            improved_indices = []
            run_ids, starts, counts = np.unique(
                batch["run_id"].to_numpy(), return_index=True, return_counts=True
            )
            for run_id, index, end in zip(run_ids, starts, starts + counts):
                current_run_id, best_loss = run_id, (
                    best_loss if run_id == current_run_id else math.inf
                )
                while (
                    index := index
                    + np.searchsorted(
                        negated_losses[index:end], min_gain - best_loss, "right"
                    )
                ) < end:
                    improved_indices.append(index)
                    best_loss = -negated_losses[index]
            yield batch.take(pa.array(improved_indices, pa.int64())).select(
                ["run_id", "pos"]
            )

    checkpoints_df = epochs.where("is_checkpoint").select("run_id", "pos", "value")
    sorted_df = checkpoints_df.repartition("run_id").sortWithinPartitions(
        "run_id", "pos"
    )
    improvements_df = sorted_df.mapInArrow(
        filter_improvements, "run_id bigint, pos bigint"
    ).withColumn("gained", lit(True))
    return epochs.join(improvements_df, ["run_id", "pos"], "left").fillna(
        {"gained": False}
    )


def summarize_epochs(logs_df: DataFrame) -> DataFrame:
    """Return each run's ``epoch_count`` and ``best_epoch``, the earliest epoch with the lowest finite ``val_loss``."""
    loss = finite("val_loss")
    return logs_df.groupBy("run_id").agg(
        count_distinct("epoch_no").cast("int").alias("epoch_count"),
        F.min(when(loss.isNotNull(), struct(loss, "epoch_no")))["epoch_no"].alias(
            "best_epoch"
        ),
    )
