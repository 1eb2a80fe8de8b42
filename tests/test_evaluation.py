import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ebbcast.model.settings import Schedule
from ebbcast.operators import evaluation
from ebbcast.operators.history import replay_schedule, summarize_epochs
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe

RUNS = {
    "plain": [
        *zip([1.0, 2.0, 3.0, 4.0, 5.0], [1.1, 1.5, 3.0, 4.5, 3.0]),
        (math.nan, 1.0),
        (1.0, None),
    ],
    "single": [(1.0, 2.0)],
    "flat and right": [(0.1, 0.1)] * 30,
    "flat and wrong": [(0.1, 0.2)] * 3,
    "unusable": [(math.inf, 1.0)],
}


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (run, sample_no, *pair)
        for run, pairs in RUNS.items()
        for sample_no, pair in enumerate(pairs)
    ]
    return create_small_dataframe(
        spark, rows, "run string, sample_no int, actual double, predicted double"
    )


def check_scorecard(points):
    scores = {
        row.run: row for row in evaluation.build_scorecard(points, ["run"]).collect()
    }
    plain = scores["plain"]
    assert (plain.mse, plain.mae, plain.r2, plain.baseline_mae) == pytest.approx(
        (0.902, 0.62, 0.549, 1.2)
    )
    assert (plain.sample_count, plain.grade, plain.within_pct) == (5, "FAIR", 40)
    assert (plain.residual_mean, plain.residual_std) == pytest.approx((0.38, 0.870402))
    assert plain.improvement_pct == pytest.approx(48.333333)
    assert (
        scores["single"].r2,
        scores["single"].grade,
        scores["single"].residual_std,
    ) == (None, None, 0)
    perfect = scores["flat and right"]
    biased = scores["flat and wrong"]
    assert (
        perfect.r2,
        perfect.baseline_mae,
        perfect.improvement_pct,
        perfect.within_count,
    ) == (1, 0, None, 0)
    assert (biased.r2, biased.grade) == (0, "VERY POOR")
    assert "unusable" not in scores


def test_scorecard_matches_hand_computed_metrics(points):
    check_scorecard(points)


def test_scorecard_with_too_many_runs_to_broadcast(points, no_broadcasts):
    check_scorecard(points)


def test_scorecard_is_empty_without_valid_forecasts(points):
    assert evaluation.build_scorecard(points.where("run = 'unusable'")).collect() == []


def test_grade_thresholds_are_exclusive(spark):
    graded_df = create_small_dataframe(
        spark, zip([0.81, 0.8, 0.6, 0.4, 0.0]), "r2 double"
    ).select(evaluation.grade(col("r2")))
    assert [row[0] for row in graded_df.collect()] == [
        "EXCELLENT",
        "GOOD",
        "FAIR",
        "POOR",
        "VERY POOR",
    ]


def test_residual_bins_include_upper_edge_and_widen_constant_range(points):
    bins = sorted(evaluation.bin_residuals(points, ["run"], bins=4).collect())
    assert [row.sample_count for row in bins if row.run == "plain"] == [3, 1, 0, 1]
    single_point_bins = [row[2:] for row in bins if row.run == "single"]
    assert single_point_bins == [
        (-1.5, -1.25, 0),
        (-1.25, -1, 0),
        (-1, -0.75, 1),
        (-0.75, -0.5, 0),
    ]


def test_box_plot_whiskers_are_observed_errors(points, any_group_size):
    box_stats = {
        row.run: row[1:] for row in evaluation.box_statistics(points, ["run"]).collect()
    }
    assert box_stats["plain"] == pytest.approx((0.1, 0.5, 0.5, 0, 0.5, 1))
    assert box_stats["flat and right"] == (0, 0, 0, 0, 0, 0)


def test_replayed_schedule_matches_training_schedule(spark, any_group_size):
    rng = np.random.default_rng(5)
    losses_by_run = {
        1: [1 - 0.00003 * epoch for epoch in range(70)],
        2: [math.nan] * 17 + [0.5] * 60,
        3: list(0.01 + 0.01 * 0.9 ** np.arange(90) + rng.normal(0, 0.0001, 90)),
        4: [0.3, math.inf, 0.2],
    }
    rows = [
        (run, 2 * i + 1, 0.0, 0.0, loss, 0.0)
        for run, losses in losses_by_run.items()
        for i, loss in enumerate(losses)
    ]
    logs_df = create_small_dataframe(spark, rows + rows[::9], SCHEMAS["epoch_logs"])
    replayed = sorted(replay_schedule(logs_df).collect())
    schedule = Schedule()
    for run, losses in losses_by_run.items():
        progress = schedule.start()
        stopped = False
        expected = []
        for loss in losses:
            learning_rate = progress.learning_rate
            progress = schedule.advance(progress, loss)
            expected.append((progress.epochs_since_best == 0, stopped, learning_rate))
            stopped = stopped or not schedule.goes_on(progress, 1000)
        assert [row[-3:] for row in replayed if row.run_id == run] == expected
    assert min(row.learning_rate for row in replayed) == schedule.min_rate
    assert summarize_epochs(logs_df).where("run_id = 2").first() == (2, 77, 35)
