"""Tests for every dataset refresh branch and the per-dataset reports, using synthetic files."""

import os
from datetime import datetime

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from ebbcast.limits import MAX_GROUP_ROWS
from ebbcast.model.network import Network
from ebbcast.operators.uploads import UploadedFiles
from ebbcast.plans import datasets, datasets_sql, uploads_sql
from ebbcast.sources.saved_table import Output
from tests.comparing import assert_matches_sql, assert_same_table, run_sql
from tests.samples import generate_packet_log, reference_forecasts, save_tables

NETWORK = Network.fresh(3, (6, 4, 8, 8), seed=0)
EXPORT_LINES = generate_packet_log(500).to_csv(index=False).splitlines()
COUNTER_LINES = [
    "Date,load,state,end date,site",
    *(f"2025-03-0{day},{day},{'ab'[day % 2]},soon,x" for day in range(1, 8)),
]
COUNTER_LINES += ["2025-03-08,900,c,soon,x", "2025-03-09,,,soon,x"]

# Keyed by upload_id, where dataset_id = upload_id // 10. Dataset 8's file and model 2 are deliberately malformed.
FILES = {
    10: EXPORT_LINES,
    11: ["", *EXPORT_LINES],
    20: EXPORT_LINES[:400],
    21: EXPORT_LINES,
    30: EXPORT_LINES,
    40: EXPORT_LINES[:400],
    41: EXPORT_LINES,
}
FILES |= {
    50: EXPORT_LINES,
    60: [EXPORT_LINES[0].replace("Length", "bytes_sent"), *EXPORT_LINES[1:]],
    70: COUNTER_LINES,
    80: ["a", "1,2"],
}
MODEL_IDS = {1: 1, 2: 1, 3: 2, 4: 2, 5: None, 6: 1, 7: 1, 8: 1}
# Each entry is (upload_id, whether the run finished, target column).
RUNS = [
    (10, True, "Time"),
    (20, True, "length"),
    (21, False, "Time"),
    (30, True, None),
    (40, True, None),
]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    timestamp = datetime(2025, 3, 1)
    tensors = [
        (name, list(tensor.shape), tensor.ravel().tolist())
        for name, tensor in NETWORK.tensors().items()
    ]
    return save_tables(
        spark,
        tmp_path_factory.mktemp("feeds"),
        datasets=[
            (dataset_id, "feed", model_id) for dataset_id, model_id in MODEL_IDS.items()
        ],
        uploads=[(upload_id, upload_id // 10, timestamp, None) for upload_id in FILES],
        upload_lines=[
            (upload_id, *line)
            for upload_id, lines in FILES.items()
            for line in enumerate(lines)
        ],
        forecast_runs=[
            (upload_id, upload_id, timestamp, timestamp if finished else None, target)
            for upload_id, finished, target in RUNS
        ],
        model_tensors=[(1, *tensor) for tensor in tensors]
        + [(2, *tensor) for tensor in tensors[1:]],
    )


def saved(spark, output_dir, table_name, *columns):
    return sorted(
        Output(spark, str(output_dir))
        .table(table_name)
        .read()
        .select(*columns)
        .collect()
    )


def test_refresh_reuses_fine_tunes_trains_or_skips_per_dataset(spark, feeds, tmp_path):
    result = datasets.refresh_all_datasets(spark, feeds, str(tmp_path)).toArrow()
    sql_comparable = result.drop_columns(["mae_before", "mae_after"])
    assert_same_table(
        sql_comparable, run_sql(datasets_sql.REFRESH_ACTIONS_AND_BASELINES, feeds)
    )
    result_pdf = result.to_pandas().set_index("dataset_id").sort_index()
    assert list(result_pdf.run_action) == [
        "reuse",
        "fine_tune",
        *["train"] * 4,
        "skip",
        "skip",
    ]

    cells_pdf = (
        run_sql(uploads_sql.CLEAN_CSV_UPLOADS, feeds)
        .to_pandas()
        .query("dataset_id == 1")
    )
    features = cells_pdf.pivot(
        index="pos", columns="feature_no", values="scaled"
    ).to_numpy()
    test_size = result_pdf.sample_count[1]
    windows = sliding_window_view(features.astype(np.float32), 128, axis=0)[
        -test_size - 1 : -1
    ].transpose(0, 2, 1)
    pretrained_mae = np.abs(
        reference_forecasts(NETWORK.tensors(), windows) - features[-test_size:, 2]
    ).mean()
    assert [
        result_pdf.mae_before[1],
        result_pdf.mae_after[1],
        result_pdf.mae_before[2],
    ] == pytest.approx([pretrained_mae] * 3)
    assert result_pdf.mae_after[2] < pretrained_mae
    trained_pdf = result_pdf.query("run_action == 'train'")
    assert (
        trained_pdf.mae_after < trained_pdf.baseline_mae
    ).all() and trained_pdf.mae_before.isna().all()
    assert saved(spark, tmp_path, "ledger", "upload_id") == [
        (21,),
        (30,),
        (41,),
        (50,),
        (60,),
    ]
    assert (
        len(saved(spark, tmp_path, "test_forecasts", "pos"))
        == result_pdf.sample_count.sum()
    )

    datasets.forecast_all_datasets(spark, feeds, str(tmp_path))
    versions = saved(spark, tmp_path, "models", "dataset_id", "version_no")
    assert versions == [
        (1, 1),
        *((dataset_id, version) for dataset_id in range(2, 7) for version in (1, 2)),
    ]


def test_refresh_hashes_only_possible_duplicates_and_training_files(
    spark, feeds, tmp_path, monkeypatch
):
    hashed_upload_ids = []

    def spy_on_digests(uploads, original_digests=UploadedFiles.digests):
        hashed_upload_ids.append({row.upload_id for row in uploads.files.collect()})
        return original_digests(uploads)

    monkeypatch.setattr(UploadedFiles, "digests", spy_on_digests)
    rows = sorted(datasets.refresh_all_datasets(spark, feeds, str(tmp_path)).collect())
    assert [row.data_status for row in rows[:4]] == [
        "unchanged",
        "changed",
        "unchanged",
        "changed",
    ]
    assert hashed_upload_ids == [{10, 11}, {21, 30, 41, 50, 60}]


@pytest.mark.parametrize("max_cells", [250_000, 1000])
def test_cleaning_report_lists_outcome_for_each_column(
    spark, feeds, configure, tmp_path, max_cells
):
    configure({MAX_GROUP_ROWS: max_cells})
    report_df = datasets.publish_cleaning_report(spark, feeds, str(tmp_path))
    assert [row[3:] for row in sorted(report_df.where("dataset_id = 7").collect())] == [
        ("Date", "time_name", "expanded", 9, 8, 0, False, None, None),
        ("load", "traffic_name", "numeric", 9, 8, 1, True, 1, None),
        ("state", "status_name", "coded", 9, 8, 1, True, None, 2),
        ("end date", "time_name", "unparsed_time", 9, 8, 0, False, None, None),
        ("site", "constant", "pruned", 9, 8, 0, False, None, None),
    ]
    assert_matches_sql(report_df, datasets_sql.PUBLISH_CLEANING_REPORT, feeds)
    assert saved(spark, tmp_path, "warnings", "column_no", "warning") == [
        (2, "high_missing"),
        (3, "high_missing"),
    ]
    assert saved(spark, tmp_path, "unreadable_files", "upload_id", "verdict") == [
        (80, "malformed")
    ]


def test_feature_report_flags_explicit_default_and_missing_targets(
    spark, feeds, tmp_path
):
    report_df = datasets.publish_feature_report(spark, feeds, str(tmp_path))
    targets = {
        row.dataset_id: (row.feature_name, row.target_role)
        for row in report_df.collect()
        if row.target_role
    }
    assert [targets[1], targets[2], targets[3]] == [
        ("Time", "given"),
        ("Length", "default"),
        ("Length", "default"),
    ]
    load_stats = report_df.where("dataset_id = 7 and feature_name = 'load'").first()
    assert (
        load_stats.value_count,
        load_stats.min_value,
        load_stats.q2,
        load_stats.max_value,
    ) == pytest.approx((8, 0, 3.25 / 6, 1))
    assert_matches_sql(report_df, datasets_sql.PUBLISH_FEATURE_REPORT, feeds)
    assert saved(spark, tmp_path, "lost_targets", "dataset_id", "target_name") == [
        (2, "length")
    ]


def test_selects_target_and_trains_model_per_dataset(spark, tmp_path):
    # At the smallest scale factor, no dataset has enough rows to train on.
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    result = datasets.forecast_all_datasets(spark, data_dir, str(tmp_path)).toArrow()
    assert_same_table(
        result.drop_columns("test_mae"),
        run_sql(datasets_sql.DATASET_TARGETS_AND_BASELINES, data_dir),
    )
    trained_pdf = result.to_pandas().query("outcome == 'trained'")
    long_series_pdf = trained_pdf.query("window_count >= 200")
    assert (
        np.isfinite(trained_pdf.test_mae).all()
        and 0 < long_series_pdf.test_mae.sum() < long_series_pdf.baseline_mae.sum()
    )
    for table_name in ("models", "ledger"):
        assert saved(spark, tmp_path, table_name, "upload_id") == [
            (upload_id,) for upload_id in sorted(trained_pdf.upload_id)
        ]
