"""Check job results and saved tables against hand-computed values on small synthetic inputs."""

from datetime import datetime

import pytest

from ebbcast.operators.windows import Windowing
from ebbcast.plans import evaluation, profiling, targets, windows
from ebbcast.sources.saved_table import Output
from ebbcast.sources.tables import create_small_dataframe
from tests.samples import save_tables

DAY = datetime(2025, 3, 1)


def test_evaluation_report_returns_run_metrics_and_saves_chart_tables(spark, tmp_path):
    points = [
        (1, 3, 4, 5),
        (1, 0, 0, 0),
        (1, 1, 2, 1),
        (1, 2, None, 9),
        (1, 4, 2, 2),
        (9, 0, 1, 1),
    ]
    data_dir = save_tables(
        spark,
        tmp_path,
        forecast_runs=[(1, 1, DAY, DAY, "size"), (2, 1, DAY, None, None)],
        forecast_points=[(*point, DAY) for point in points],
        epoch_logs=[
            (1, epoch, 1.0, 1.0, loss, 1.0)
            for epoch, loss in [(1, 0.5), (2, 0.2), (2, 0.2), (3, 0.2)]
        ],
    )
    finished_run, unfinished_run = sorted(
        evaluation.publish_evaluation_report(spark, data_dir, data_dir).collect()
    )
    assert tuple(finished_run) == pytest.approx(
        (1, "size", 4, 0.5, 0.5, 0.75, "GOOD", 50, 0.5**0.5, 50, 3, 2)
    )
    assert tuple(unfinished_run) == (2, None, 0, *[None] * 7, 0, None)

    output = Output(spark, data_dir)
    expected_pairs = [
        (1, 0, 0, 0, 0, 0, 5),
        (1, 1, 1, 2, 1, 0, 5),
        (1, 2, 3, 4, 5, 0, 5),
        (1, 3, 4, 2, 2, 0, 5),
    ]
    assert sorted(output.table("first_pairs").read().collect()) == expected_pairs
    assert sorted(evaluation.actual_vs_predicted(spark, data_dir).collect()) == [
        *expected_pairs,
        (9, 0, 0, 1, 1, 1, 1),
    ]
    bins = output.table("residual_histogram").read().collect()
    assert len(bins) == 50
    assert {row.bin_no: row.sample_count for row in bins if row.sample_count} == {
        0: 1,
        25: 2,
        49: 1,
    }
    assert output.table("error_box").read().collect() == [(1, 0, 0.5, 1, 0, 1, 0)]
    assert [output.table(name).read().count() for name in ("pairs", "curves")] == [4, 3]


def test_reports_label_cardinality_and_selects_target_per_link(spark, tmp_path):
    readings = [
        {
            "link_id": link_id,
            "peer_zone": f"zone {hour % 51}",
            "device_type": f"type {hour % 50}",
            counter_column: hour % 30,
        }
        for link_id, counter_column in ((1, "website_visits"), (2, "bytes_sent"))
        for hour in range(60)
    ]
    data_dir = save_tables(spark, tmp_path, link_readings=readings)
    counts = {
        row[0]: row[1:]
        for row in profiling.cardinality_report(spark, data_dir).collect()
    }
    assert [counts[name] for name in ("peer_zone", "device_type", "service")] == [
        (51, True),
        (50, False),
        (0, False),
    ]
    assert sorted(targets.select_target_per_link(spark, data_dir).collect()) == [
        (1, "website_visits", 30, 500 + 200 + 100, 1, True),
        (2, "bytes_sent", 30, 150 + 200 + 100, 1, True),
    ]


def test_window_mean_forecast_lags_linear_trend(spark, tmp_path):
    events_df = create_small_dataframe(
        spark,
        [(DAY, n, n) for n in range(11)],
        "ts timestamp_ntz, event_id long, value double",
    )
    events_df.write.parquet(f"{tmp_path}/events.parquet")
    metrics = windows.window_mean_backtest(spark, str(tmp_path), Windowing(2)).first()
    assert tuple(metrics) == pytest.approx((2, 0.15**2, 0.15, -8, 0.05, 0))


def test_reports_sources_too_short_for_a_window(spark, tmp_path):
    frames = [
        ("a", 1),
        ("b", 2),
        ("a", 3),
        ("b", 4),
        ("a", 5),
        ("b", None),
        ("c", None),
    ]
    packets = [
        {"frame_no": n, "src_addr": source, "frame_length": size}
        for n, (source, size) in enumerate(frames)
    ]
    data_dir = save_tables(spark, tmp_path, packets=packets)
    assert windows.sliding_windows_per_source(
        spark, data_dir, data_dir, 2
    ).collect() == [("a", 2, 4, [1, 3], 5)]
    assert sorted(Output(spark, data_dir).table("short_sources").read().collect()) == [
        ("b", 2),
        ("c", 0),
    ]
