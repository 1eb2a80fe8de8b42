"""Check multi-step forecasts and their prediction intervals against a step-by-step reference implementation."""

import json
import math

import numpy as np
import pytest
from ebbcast.model import scoring
from ebbcast.model.network import Network
from ebbcast.model.recurrence import ForwardRunner
from ebbcast.model.scoring import forecast_horizons
from ebbcast.model.series import SeriesSpec
from ebbcast.operators.windows import BLOCK_ROWS, Windowing
from tests.samples import pandas_to_spark, generate_packet_log, reference_forecasts

LOOK_BACK, HORIZON = 8, 3
NETWORK = Network.fresh(2, (6, 4, 8, 8), seed=0)
PACKET_LOG = generate_packet_log(BLOCK_ROWS + 150)


def scaled(values, reference):
    return ((values - reference.min()) / (reference.max() - reference.min())).to_numpy()


def reference_recursive_forecasts(network, features, origins):
    """Forecast the last feature recursively from each origin, appending each prediction to its input window."""
    steps = np.array(
        [features[origin - LOOK_BACK : origin] for origin in origins], np.float32
    ).astype(float)
    for _ in range(HORIZON):
        steps = np.concatenate([steps, steps[:, -1:]], axis=1)
        steps[:, -1, -1] = reference_forecasts(
            network.tensors(), steps[:, -LOOK_BACK - 1 : -1]
        )
    return steps[:, LOOK_BACK:, -1]


def reference_errors(network, features, span):
    origins = span[: len(span) - HORIZON + 1]
    return abs(
        [features[origin : origin + HORIZON, -1] for origin in origins]
        - reference_recursive_forecasts(network, features, origins)
    )


def reference_margins(errors):
    return np.sort(errors, axis=0)[math.ceil((len(errors) + 1) * 9 / 10) - 1]


@pytest.fixture(scope="module")
def series(spark):
    return SeriesSpec("No", ("Time", "Length"), "Length", Windowing(LOOK_BACK)).prepare(
        pandas_to_spark(spark, PACKET_LOG)
    )


@pytest.fixture(scope="module")
def features():
    return scaled(PACKET_LOG[["Time", "Length"]], PACKET_LOG[["Time", "Length"]])


def test_every_origin_is_forecast_without_lookahead_across_blocks(series, features):
    forecasts = (
        forecast_horizons(series, series.split.windows, NETWORK, HORIZON)
        .orderBy("pos")
        .collect()
    )
    origins, last_observed, actual, predicted = map(np.array, zip(*forecasts))
    assert list(origins) == list(range(LOOK_BACK, len(PACKET_LOG) - HORIZON + 1))
    np.testing.assert_allclose(last_observed, features[origins - 1, -1])
    np.testing.assert_allclose(
        actual, features[origins[:, None] + np.arange(HORIZON), -1]
    )
    np.testing.assert_allclose(
        predicted, reference_recursive_forecasts(NETWORK, features, origins), rtol=1e-9
    )


@pytest.mark.parametrize(
    "look_back, horizon", [(128, 12), (8, 1), (4, 5), (3, 7), (1, 2)]
)
def test_observed_rows_are_processed_once_for_any_horizon(
    features, monkeypatch, look_back, horizon
):
    network = NETWORK.with_weights(NETWORK.weights.astype(float) + 0.05)
    rows = features[:200]
    windows = np.stack(
        [
            rows[origin - look_back : origin]
            for origin in range(look_back, len(rows) - horizon + 1)
        ],
        axis=2,
    )
    expected = scoring._forecast_recursively(network, windows, 1, horizon)
    read_lengths = []
    original_read = ForwardRunner.read

    def read_spy(runner, steps):
        read_lengths.append(len(steps))
        original_read(runner, steps)

    monkeypatch.setattr(ForwardRunner, "read", read_spy)
    np.testing.assert_allclose(
        scoring._forecast_sliding_windows(network, rows, look_back, 1, horizon),
        expected,
        rtol=1e-12,
    )
    assert sum(read_lengths) == look_back + sum(
        min(step, look_back) for step in range(horizon)
    )
