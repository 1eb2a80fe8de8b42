import json
from dataclasses import replace

import pandas as pd
import pytest

from ebbcast.__main__ import main
from ebbcast.model.series import SeriesSpec
from ebbcast.operators.windows import Windowing
from ebbcast.sources.saved_table import Output
from tests.samples import pandas_to_spark, generate_packet_log, generate_noisy_wave

SPEC = SeriesSpec("No", ("Protocol", "Length"), "Length", Windowing(16))


class SimulatedInterruption(Exception):
    pass


def stop(*_):
    raise SimulatedInterruption


def test_prepare_rejects_missing_target_or_short_series(spark):
    df = pandas_to_spark(spark, generate_packet_log(18))
    with pytest.raises(ValueError, match="no column named"):
        replace(SPEC, target="Size").prepare(df)
    with pytest.raises(ValueError, match="too short"):
        SPEC.prepare(df)


def test_prepare_derives_calendar_features_from_order_column(spark):
    df = spark.range(48).selectExpr(
        "timestamp_ntz'2025-03-01' + make_dt_interval(0, 47 - id) as seen", "id as size"
    )
    series = SeriesSpec("seen", ("size", "seen"), "size", Windowing(4)).prepare(df)
    assert series.signature.features[:2] == ("size", "seen_hour")
    assert series.rows.where("pos = 47").selectExpr(
        "hour(seen)", "actual", "features[1]"
    ).first() == (23, 0, 1)


def test_cli_refresh_forecasts_csv_with_inferred_target(spark, tmp_path, capsys):
    generate_packet_log(700).to_csv(tmp_path / "capture.csv", index=False)
    options = ["--home", f"{tmp_path}/home", "--look-back", "16", "--max-epochs", "4"]
    main(["refresh", f"{tmp_path}/capture.csv", *options])
    summary = json.loads(capsys.readouterr().out)
    output = Output(spark, f"{tmp_path}/home")
    assert (summary["run_action"], summary["target"], summary["epochs"]) == (
        "train",
        "Length",
        4,
    )
    assert summary["r2"] > 0
    assert output.table("clean_table").read().columns == [
        "_row_no",
        "Time",
        "Protocol",
        "Length",
    ]
    for chart_table, expected_count in {
        "first_pairs": 100,
        "residual_histogram": 50,
        "error_box": 1,
    }.items():
        assert output.table(chart_table).read().count() == expected_count


def test_cli_refresh_derives_features_from_slash_dates_and_saves_reports(
    spark, tmp_path, caplog, monkeypatch
):
    timestamps = pd.date_range("2025-03-01", periods=200, freq="h").strftime(
        "%Y/%m/%d %H:%M"
    )
    load = [None if i % 5 == 0 else i % 9 for i in range(200)]
    counters_pdf = pd.DataFrame(
        {
            "timestamp": timestamps,
            "visits": [*generate_noisy_wave(199).round(-1), 90_000],
            "load": load,
        }
    )
    counters_pdf.to_csv(tmp_path / "counters.csv", index=False, encoding="utf-16")
    # Isolate the staging directory: other applications may be staging tables in the session's checkpoint directory.
    monkeypatch.setattr(
        "ebbcast.sources.scratch.shared_folder", lambda _: f"{tmp_path}/shared"
    )
    options = [
        "--home",
        f"{tmp_path}/home",
        "--look-back",
        "4",
        "--network",
        "compact",
        "--target",
        "load",
    ]
    main(["refresh", f"{tmp_path}/counters.csv", "--encoding", "utf-16", *options])

    def read_saved_rows(table_name, *columns):
        return sorted(
            Output(spark, f"{tmp_path}/home")
            .table(table_name)
            .read()
            .selectExpr(*columns)
            .collect()
        )

    assert ("timestamp_hour", 199, 1.0) in read_saved_rows(
        "feature_summary", "column_name", "value_count", "max_value"
    )
    assert read_saved_rows("outliers", "column_name", "removed") == [
        ("load", 0),
        ("visits", 1),
    ]
    assert (
        read_saved_rows("missing_values", "column_name", "high_missing")
        == [("load", True)]
        and "'load'" in caplog.text
    )
    ranking = read_saved_rows(
        "feature_ranking", "rank_no", "feature_name", "selected", "std_value > 0"
    )
    assert ranking == [(1, "visits", False, True), (2, "load", True, True)]
    assert list((tmp_path / "shared").iterdir()) == []


def test_cli_lists_and_runs_jobs(spark, tables, tmp_path, capsys):
    main(["jobs"])
    assert "missing_report" in capsys.readouterr().out
    main(["run", "missing_report", tables, "--output", str(tmp_path)])
    assert (
        Output(spark, str(tmp_path))
        .table("result")
        .read()
        .where("column_name = 'service'")
        .first()
        .null_pct
        == 100
    )
    with pytest.raises(SystemExit, match="--cleaning-dir"):
        main(["stream", "clean_packets", str(tmp_path), "--output", str(tmp_path)])
