import numpy as np
import pytest

from ebbcast.operators.drift import measure_drift
from ebbcast.operators.lags import compute_lag_profile
from ebbcast.plans.targets import publish_target_analysis
from ebbcast.sources.tables import create_small_dataframe
from tests.samples import save_tables, generate_noisy_wave


def test_drift_metrics_match_numpy_reference(spark, any_group_size):
    rng = np.random.default_rng(0)
    old = rng.integers(5, 60, 300)
    new = rng.integers(0, 80, 200)
    rows = [
        (name, *value, sample is old, sample is new)
        for sample in (old, new)
        for number in sample.tolist()
        for name, value in {
            "numbers": (float(number), None),
            "labels": (None, str(number)),
        }.items()
    ]
    rows += [("numbers", None, None, True, True), ("old alone", 1.0, None, True, False)]
    df = create_small_dataframe(
        spark,
        rows,
        "name string, number double, text string, is_old boolean, is_new boolean",
    )
    result = {name: metrics for name, *metrics in measure_drift(df, ["name"]).collect()}
    freq_diffs = np.bincount(old, minlength=80) / len(old) - np.bincount(
        new, minlength=80
    ) / len(new)
    assert result == {
        "numbers": pytest.approx(
            [
                np.sum((new < old.min()) | (new > old.max())),
                np.abs(freq_diffs.cumsum()).max(),
            ]
        ),
        "labels": pytest.approx(
            [np.sum(~np.isin(new, old)), np.abs(freq_diffs).sum() / 2]
        ),
    }


@pytest.mark.parametrize("length", [0, 1, 5, 129, 2050])
def test_lag_profile_matches_numpy_reference_across_blocks(spark, length):
    values = generate_noisy_wave(length)
    df = create_small_dataframe(
        spark, enumerate(values), "pos long, `the value` double"
    ).repartition(3)
    centered = values - (values.mean() if length else 0)
    expected = [
        (
            lag,
            length - lag,
            centered[lag:] @ centered[:-lag] / (centered @ centered),
            abs(values[lag:] - values[:-lag]).mean(),
        )
        for lag in range(1, min(length, 129))
    ]
    np.testing.assert_allclose(
        sorted(compute_lag_profile(df, "the value").collect()), expected, rtol=1e-9
    )


def test_autocorrelation_is_null_for_constant_series(spark, tmp_path):
    packets = [
        {"frame_no": frame_no, "frame_length": size}
        for frame_no, size in [(1, 60), (1, 60), (5, None)]
    ]
    result_df = publish_target_analysis(
        spark, save_tables(spark, tmp_path, packets=packets)
    )
    assert sorted(result_df.collect()) == [(1, 2, None, 0.0), (2, 1, None, 0.0)]
