"""Check that approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from ebbcast.plans import evaluation, profiling, stages
from ebbcast.sources.saved_table import Output


def assert_near_rank(values, estimate, quantile, relative_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


@pytest.fixture
def readings(tables):
    return pd.read_parquet(f"{tables}/link_readings.parquet")


def test_approx_impute_median(spark, tables, readings, tmp_path):
    fill_stats = stages.approx_impute_median(spark, tables, str(tmp_path)).collect()
    imputed = (
        Output(spark, str(tmp_path))
        .table("filled")
        .read()
        .toArrow()
        .to_pandas()
        .set_index("reading_id")
    )
    assert (len(fill_stats), imputed.bytes_sent.dtype, imputed.top_port.dtype) == (
        9,
        "int64",
        "int32",
    )
    for name, value_count, filled_count, median in fill_stats:
        assert (value_count, filled_count) == (
            readings[name].count(),
            readings[name].isna().sum(),
        )
        assert_near_rank(readings[name].dropna(), median, 0.5, 0.001)
        np.testing.assert_array_equal(
            imputed.loc[readings.reading_id, name], readings[name].fillna(median)
        )


def test_approx_iqr_filter(spark, tables, readings, tmp_path):
    for _, name, rows_before, q1, q3, removed_count in stages.approx_iqr_filter(
        spark, tables, str(tmp_path)
    ).collect():
        assert_near_rank(readings[name].dropna(), q1, 0.25, 0.001)
        assert_near_rank(readings[name].dropna(), q3, 0.75, 0.001)
        is_outlier = (
            (readings[name] < q1 - 1.5 * (q3 - q1))
            | (readings[name] > q3 + 1.5 * (q3 - q1))
        ) & (q1 < q3)
        assert (rows_before, removed_count) == (len(readings), is_outlier.sum())
        readings = readings[~is_outlier]
    assert Output(spark, str(tmp_path)).table("survivors").read().count() == len(
        readings
    )


def test_approx_error_quartiles(spark, tables):
    points = pd.read_parquet(f"{tables}/forecast_points.parquet").dropna()
    errors_by_run = (points.actual - points.predicted).abs().groupby(points.run_id)
    runs = evaluation.approx_error_quartiles(spark, tables).collect()
    assert len(runs) == errors_by_run.ngroups
    for run in runs:
        run_errors = errors_by_run.get_group(run.run_id)
        assert (run.sample_count, run.min_error, run.max_error) == (
            len(run_errors),
            run_errors.min(),
            run_errors.max(),
        )
        for estimate, quantile in ((run.q1, 0.25), (run.q2, 0.5), (run.q3, 0.75)):
            assert_near_rank(run_errors, estimate, quantile, 0.001)


def test_approx_distinct_profile(spark, tables):
    packets = pd.read_parquet(f"{tables}/packets.parquet")
    profile = profiling.approx_distinct_profile(spark, tables).collect()
    assert [row.distinct_estimate for row in profile] == pytest.approx(
        list(packets.nunique()), rel=0.02
    )
    assert [row.null_count for row in profile] == list(packets.isna().sum())


def test_sampled_pattern_check(spark, tables, readings):
    checks_by_column = {
        row.column_name: row
        for row in profiling.sampled_pattern_check(spark, tables).collect()
    }
    assert (
        checks_by_column["reading_time"].flagged
        and not checks_by_column["collector"].flagged
    )
    for name, row in checks_by_column.items():
        values = readings.set_index("reading_id").loc[
            sorted(set(row.reading_ids)), name
        ]
        assert row.sample_count == values.count() == min(10, readings[name].count())
