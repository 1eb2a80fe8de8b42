"""Forecasting with a trained network.

Only each block's flattened features are sent to the Python worker, once, and an array of forecasts is returned. The
weights are serialised in the UDF closure. Scoring runs in double precision unless ``dtype`` overrides it, so that a
forecast does not depend on which other windows share its batch.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from ebbcast.functions.sql import quoted
from ebbcast.limits import task_count
from ebbcast.model.learner import SCORING_BATCH, BlockWindows
from ebbcast.model.network import Network
from ebbcast.model.recurrence import ForwardRunner
from ebbcast.model.series import Series, ModelSignature, WindowSet
from ebbcast.operators.windows import (
    BLOCK_ROWS,
    MAX_TASK_WINDOWS,
    explode_block_targets,
)


def forecast(
    windows: WindowSet,
    networks: Mapping[str, Network],
    passthrough_cols: Sequence[str] = (),
    dtype: type = np.float64,
) -> DataFrame:
    """Return one row per window: keys, ``pos``, the target row's ``passthrough_cols`` and a forecast per network."""
    look_back = windows.signature.look_back
    row_count = windows.scattered_rows or windows.count
    num_tasks = task_count(
        windows.rows.sparkSession, row_count, BLOCK_ROWS // 2, MAX_TASK_WINDOWS
    )
    forecast_cols = {
        name: _forecast_block(_cast_weights(network, dtype), windows)
        for name, network in networks.items()
    }
    scored_df = windows.blocks(num_tasks, passthrough_cols).withColumns(forecast_cols)
    if windows.scattered_rows is None:
        return unpack_forecasts(
            scored_df, windows.keys, look_back, passthrough_cols, networks
        )
    unpacked_df = unpack_forecasts(
        scored_df, windows.keys, look_back, [*passthrough_cols, "chosen"], networks
    )
    return unpacked_df.where("chosen").drop("chosen")


def unpack_forecasts(
    blocks_df: DataFrame,
    keys: Sequence[str],
    look_back: int,
    passthrough_cols: Sequence[str],
    forecast_cols: Collection[str],
) -> DataFrame:
    """Explode blocks, which hold an array in each of ``forecast_cols``, into one row per window."""
    return blocks_df.select(
        *keys, *forecast_cols, explode_block_targets(look_back)
    ).selectExpr(
        *keys,
        *(f"target.{quoted(name)}" for name in ("pos", *passthrough_cols)),
        *(f"{name}[window_no] as {name}" for name in forecast_cols),
    )


def forecast_ahead(
    window: Column,
    network: Network,
    signature: ModelSignature,
    horizon: int = 1,
    dtype: type = np.float64,
) -> Column:
    """Return an array column of the next ``horizon`` forecasts after a full ``window`` of flattened feature vectors.

    Each forecast is fed back as a new input row, with the other features forward-filled from the latest row.
    """
    network = _cast_weights(network, dtype)
    look_back = signature.look_back
    target_no = signature.target_no

    @arrow_udf("array<double>")
    def forecast_windows(values: pa.Array) -> pa.Array:
        windows = (
            values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, look_back, network.feature_count)
        )
        forecasts = np.empty((len(windows), horizon))
        for start in range(0, len(windows), SCORING_BATCH):
            batch_slice = slice(start, start + SCORING_BATCH)
            forecasts[batch_slice] = _forecast_recursively(
                network, windows[batch_slice].transpose(1, 2, 0), target_no, horizon
            )
        return pa.ListArray.from_arrays(
            np.arange(len(forecasts) + 1) * horizon, forecasts.ravel()
        )

    return forecast_windows(window)


def forecast_horizons(
    series: Series, span: range, network: Network, horizon: int
) -> DataFrame:
    """Forecast like ``forecast_ahead`` from every position that has ``horizon`` rows left in ``span``.

    Returns that ``pos``, the preceding target value ``last_seen``, and the arrays ``actual`` and ``predicted`` starting
    at ``pos``. Rows at or after ``pos`` are never inputs. Rows are shuffled once, in blocks, regardless of the horizon.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one step")
    network = _cast_weights(network, np.float64)
    look_back = series.signature.look_back
    target_no = series.signature.target_no
    # Extend each window to end at the last forecast row, so it covers both the input rows and the whole horizon.
    extended_look_back = look_back + horizon - 1
    windows = WindowSet.of_span(
        series.rows,
        replace(series.signature, look_back=extended_look_back),
        span[horizon - 1 :],
    )

    def forecast_block(block: pa.ListScalar) -> np.ndarray:
        rows = block.values.to_numpy(zero_copy_only=False).reshape(
            -1, network.feature_count
        )
        batches = (
            rows[start : start + SCORING_BATCH + extended_look_back]
            for start in range(0, len(rows) - extended_look_back, SCORING_BATCH)
        )
        return np.concatenate(
            [
                _forecast_sliding_windows(
                    network, batch, look_back, target_no, horizon
                ).ravel()
                for batch in batches
            ]
        )

    @arrow_udf("array<double>")
    def forecast_blocks(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [forecast_block(block) for block in blocks], pa.list_(pa.float64())
        )

    num_tasks = task_count(
        series.rows.sparkSession,
        windows.count,
        BLOCK_ROWS // 2,
        max(MAX_TASK_WINDOWS // horizon, 1),
    )
    blocks_df = windows.blocks(num_tasks, ["actual"]).select(
        "steps",
        col("steps.actual").alias("targets"),
        forecast_blocks("values").alias("ahead"),
    )
    return blocks_df.select(
        "targets", "ahead", explode_block_targets(extended_look_back)
    ).selectExpr(
        f"target.pos - {horizon - 1} as pos",
        f"targets[window_no + {look_back - 1}] as last_seen",
        f"slice(targets, window_no + {look_back + 1}, {horizon}) as actual",
        f"slice(ahead, window_no * {horizon} + 1, {horizon}) as predicted",
    )


def _forecast_recursively(
    network: Network, history: np.ndarray, target_no: int, horizon: int
) -> np.ndarray:
    """Forecast ``horizon`` steps from windows shaped (step, feature, window). The result is shaped (window, step)."""
    look_back = len(history)
    steps = np.pad(
        history.astype(network.weights.dtype), [(0, horizon), (0, 0), (0, 0)], "edge"
    )
    for step in range(horizon):
        steps[look_back + step, target_no] = network.predict(
            steps[step : look_back + step]
        )
    return steps[look_back:, target_no].T


def _forecast_sliding_windows(
    network: Network, rows: np.ndarray, look_back: int, target_no: int, horizon: int
) -> np.ndarray:
    """Forecast like ``_forecast_recursively`` for every sliding window of ``rows`` with ``horizon`` rows after it.

    After k forecast steps, a window's observed rows are a prefix of the window that starts k rows later. Each window is
    therefore processed once, and each forecast resumes from a cached hidden state and runs only the forecast rows.
    """
    tensors = network.tensors()
    window_count = len(rows) - look_back - horizon + 1
    history = np.lib.stride_tricks.sliding_window_view(
        rows[:-1], len(rows) - look_back, axis=0
    )
    runner = ForwardRunner(tensors, history.shape[2])
    min_prefix_len = max(look_back - horizon + 1, 0)
    cached_states = []
    for steps in (history[:min_prefix_len], *history[min_prefix_len:, None]):
        runner.read(steps)
        cached_states.insert(0, runner.state.copy())

    runner = ForwardRunner(tensors, window_count)
    forecast_rows = (
        history[-1:, :, :window_count]
        .astype(network.weights.dtype)
        .repeat(horizon, axis=0)
    )
    for step in range(horizon):
        runner.state[:] = cached_states[min(step, look_back)][
            :, step : step + window_count
        ]
        runner.read(forecast_rows[max(step - look_back, 0) : step])
        forecast_rows[step, target_no] = network.conclude(runner)
    return forecast_rows[:, target_no].T


def _forecast_block(network: Network, windows: WindowSet) -> Column:
    """Return an array column with one forecast per window of a block. Unselected windows are skipped and left NaN."""
    look_back = windows.signature.look_back

    def forecast_block(block: pa.ListScalar, mask: pa.ListScalar) -> np.ndarray:
        block_windows = BlockWindows([block], network.feature_count, look_back)
        predicted = np.full(len(block_windows), np.nan)
        if mask.is_valid:
            block_windows.narrow(
                mask.values.fill_null(False).to_numpy(zero_copy_only=False)
            )
        predicted[block_windows.targets - look_back] = block_windows.predict(network)
        return predicted

    @arrow_udf("array<double>")
    def forecast_blocks(blocks: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(forecast_block, blocks, masks)), pa.list_(pa.float64())
        )

    return forecast_blocks(
        "values",
        (
            lit(None).cast("array<boolean>")
            if windows.scattered_rows is None
            else "chosen"
        ),
    )


def _cast_weights(network: Network, dtype: type) -> Network:
    return network.with_weights(network.weights.astype(dtype))
