import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from ebbcast.operators.quantiles import (
    compute_column_quantiles,
    large_group_quantiles,
    small_group_quantiles,
)
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import create_small_dataframe

PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)
NUM_ROWS = 40_002

random = np.random.default_rng(7)
DISTRIBUTIONS = {
    "spread": random.normal(0, 1000, NUM_ROWS),
    "few_values": random.integers(-3, 4, NUM_ROWS).astype(float),
    "constant": np.full(NUM_ROWS, 2.5),
    "far_from_zero": 1.7e15 + random.integers(0, 10**7, NUM_ROWS),
    "clustered": np.append(
        1 + random.integers(0, 30_000, NUM_ROWS - 1) * 2.0**-52, 1.0001
    ),
    "extreme": random.choice([-1, 1], NUM_ROWS)
    * 10.0 ** random.uniform(-60, 60, NUM_ROWS),
    "zeros": random.choice([-0.0, 0.0, 1e-300, -1e-300], NUM_ROWS),
    "holes": np.where(
        random.random(NUM_ROWS) < 0.4,
        random.choice([np.nan, np.inf, -np.inf], NUM_ROWS),
        random.random(NUM_ROWS),
    ),
}


def reference_quantiles(values):
    return np.quantile(values[np.isfinite(values)], PROBABILITIES)


@pytest.fixture(scope="module")
def wide(spark):
    return stage(spark.createDataFrame(pa.table(DISTRIBUTIONS)).repartition(3))


def test_column_quantiles_are_exact_for_any_distribution(wide, monkeypatch):
    monkeypatch.setattr("ebbcast.operators.quantiles.COLUMNS_PER_SCAN", 5)
    actual = compute_column_quantiles(wide, list(DISTRIBUTIONS), PROBABILITIES)
    for name, values in DISTRIBUTIONS.items():
        np.testing.assert_allclose(
            actual[name].values, reference_quantiles(values), rtol=1e-15, err_msg=name
        )
        assert actual[name][:2] == (
            np.isfinite(values).sum(),
            (~np.isfinite(values)).sum(),
        )


@pytest.mark.parametrize("method", [small_group_quantiles, large_group_quantiles])
def test_group_quantiles_are_exact_for_any_distribution(wide, method):
    long_df = wide.unpivot([], list(DISTRIBUTIONS), "shape", "number").where(
        "abs(number) < double('inf')"
    )
    actual = dict(method(long_df, ["shape"], PROBABILITIES).collect())
    for name, values in DISTRIBUTIONS.items():
        np.testing.assert_allclose(
            actual[name], reference_quantiles(values), rtol=1e-15, err_msg=name
        )


def test_approximate_quantiles_are_within_rank_tolerance(wide):
    estimates = compute_column_quantiles(wide, ["spread"], PROBABILITIES, exact=False)[
        "spread"
    ].values
    ranks = np.searchsorted(np.sort(DISTRIBUTIONS["spread"]), estimates)
    np.testing.assert_allclose(ranks / NUM_ROWS, PROBABILITIES, atol=0.0002)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    values=strategies.lists(
        strategies.none() | strategies.floats(-1e300, 1e300), max_size=12
    )
)
def test_column_quantiles_match_builtin_percentile_on_small_inputs(spark, values):
    df = create_small_dataframe(spark, zip(values), "value double")
    expected = df.selectExpr(f"percentile(value, array{PROBABILITIES})").first()[0] or [
        None
    ] * len(PROBABILITIES)
    assert (
        compute_column_quantiles(df, ["value"], PROBABILITIES)["value"].values
        == expected
    )
