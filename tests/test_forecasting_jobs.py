"""Check stored models against a reference implementation, and newly trained models by their held-out error."""

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from ebbcast.plans import cleaning_sql, fleets, scoring, scoring_sql
from ebbcast.plans.capture import PACKET_SERIES
from ebbcast.sources.saved_table import Output
from tests.comparing import run_sql
from tests.samples import reference_forecasts

FEATURES = list(PACKET_SERIES.features)


def to_sorted_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def baseline_mae(actual):
    return (actual - actual.mean()).abs().mean()


@pytest.fixture(scope="module")
def models(tables):
    loadable_models = (
        run_sql(scoring_sql.VALIDATE_STORED_MODELS, tables)
        .to_pandas()
        .query("verdict == 'loadable'")
    )
    tensors = pd.read_parquet(f"{tables}/model_tensors.parquet").merge(loadable_models)
    return {
        model_id: {
            row.tensor_name: row.weights.astype(float).reshape(row.shape)
            for row in group.itertuples()
        }
        for model_id, group in tensors.groupby("model_id")
    }


@pytest.fixture(scope="module")
def capture(tables, models):
    """Return cleaned packets with their raw fields, split label and one forecast column per model, named by its ID."""
    raw = pd.read_parquet(f"{tables}/packets.parquet")
    raw = raw.assign(label=raw.protocol.fillna(raw.protocol.mode()[0]))
    raw = raw.assign(
        bytes=raw.frame_length.fillna(raw.frame_length.median())
    ).drop_duplicates("frame_no")
    clean = run_sql(cleaning_sql.CLEAN_PACKET_LOG, tables).to_pandas()
    clean = clean.merge(raw[["frame_no", "src_addr", "label", "bytes"]]).sort_values(
        "pos", ignore_index=True
    )
    windows = sliding_window_view(clean[FEATURES].to_numpy(np.float32), 128, axis=0)[
        :-1
    ].transpose(0, 2, 1)
    for model_id, tensors in models.items():
        clean.loc[128:, model_id] = reference_forecasts(tensors, windows)
    for split_name, span in PACKET_SERIES.windowing.split(len(clean))._asdict().items():
        clean.loc[span, "split"] = split_name
    return clean.assign(predicted=clean[max(models)])


def test_predict_windows_scores_every_window(spark, tables, capture, models):
    result = to_sorted_pandas(scoring.predict_windows(spark, tables), "pos")
    assert set(result.model_id) == {max(models)}
    np.testing.assert_allclose(
        result[["pos", "predicted"]],
        capture.loc[128:, ["pos", "predicted"]],
        rtol=1e-12,
    )
    np.testing.assert_array_equal(
        result.actual, capture.frame_length[128:].astype(np.float32)
    )


def test_stored_model_is_evaluated_on_test_split(spark, tables, capture):
    test = capture.query("split == 'test'")
    residuals = test.frame_length - test.predicted
    metrics = scoring.forecast_with_stored_model(spark, tables).first()
    assert (metrics.sample_count, metrics.baseline_mae) == pytest.approx(
        (len(test), baseline_mae(test.frame_length))
    )
    assert (metrics.mae, metrics.residual_std) == pytest.approx(
        (residuals.abs().mean(), residuals.std(ddof=0))
    )


def test_errors_are_reported_in_bytes(spark, tables, capture):
    test = capture.query("split == 'test'")
    predicted_bytes = capture.bytes.min() + test.predicted * np.ptp(capture.bytes)
    expected = test.assign(
        guess=predicted_bytes, miss=(test.bytes - predicted_bytes).abs()
    ).groupby("label")[["bytes", "guess", "miss"]]
    result = to_sorted_pandas(scoring.errors_by_protocol(spark, tables), "protocol")
    assert dict(zip(result.protocol, result.sample_count)) == expected.size().to_dict()
    np.testing.assert_allclose(result.iloc[:, 2:], expected.mean())


def test_models_are_ranked_by_validation_error(
    spark, tables, capture, models, monkeypatch
):
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", 2)
    validation = capture.query("split == 'validation'")
    errors = sorted(
        (((validation[model_id] - validation.frame_length) ** 2).mean(), model_id)
        for model_id in models
    )
    result = to_sorted_pandas(scoring.compare_stored_models(spark, tables), "rank_no")
    np.testing.assert_allclose(result[["val_mse", "model_id"]], errors)


def test_each_source_is_forecast_from_its_latest_window(spark, tables, capture, models):
    multi_step = to_sorted_pandas(
        scoring.recursive_forecast(spark, tables), "src_addr", "step_no"
    )
    one_step = scoring.forecast_next_per_source(spark, tables).collect()
    sources = {
        source: group
        for source, group in capture.groupby("src_addr")
        if len(group) >= 128
    }
    assert (
        set(multi_step.src_addr)
        == {row.src_addr for row in one_step}
        == set(sources)
        != set()
    )
    for source, last_frame_no, predicted, predicted_bytes in one_step:
        steps = sources[source][FEATURES].to_numpy(np.float32).tolist()
        for _ in range(12):
            steps.append(
                [
                    *steps[-1][:2],
                    reference_forecasts(models[max(models)], [steps[-128:]])[0],
                ]
            )
        np.testing.assert_allclose(
            multi_step[multi_step.src_addr == source].predicted,
            [step[2] for step in steps[-12:]],
        )
        assert (last_frame_no, predicted) == (
            sources[source].frame_no.max(),
            pytest.approx(steps[-12][2]),
        )
        assert predicted_bytes == pytest.approx(
            capture.bytes.min() + predicted * np.ptp(capture.bytes)
        )


def test_prediction_intervals_are_calibrated_on_validation_errors(
    spark, tables, capture
):
    validation = capture.query("split == 'validation'")
    test = capture.query("split == 'test'")
    errors = sorted((validation.frame_length - validation.predicted).abs())
    margin = errors[-(-(len(errors) + 1) * 9 // 10) - 1]
    result = to_sorted_pandas(scoring.forecast_intervals(spark, tables), "pos")
    np.testing.assert_allclose(
        result[["pos", "frame_no", "actual"]], test[["pos", "frame_no", "bytes"]]
    )
    for name, offset in {"lower": -margin, "predicted": 0, "upper": margin}.items():
        np.testing.assert_allclose(
            result[name],
            capture.bytes.min() + (test.predicted + offset) * np.ptp(capture.bytes),
        )
    assert list(result.is_unusual) == list(
        (test.frame_length - test.predicted).abs() > margin
    )

    (metrics,) = scoring.horizon_backtest(spark, tables, horizon=1).collect()
    expected = (
        len(result),
        (result.actual - result.predicted).abs().mean(),
        100 - 100 * result.is_unusual.mean(),
    )
    assert (metrics.sample_count, metrics.mae, metrics.coverage_pct) == pytest.approx(
        expected
    )


def test_ranking_ties_favor_newer_model(spark, tables, models, tmp_path):
    tensors_df = spark.read.parquet(f"{tables}/model_tensors.parquet").where(
        f"model_id = {min(models)}"
    )
    duplicated_df = tensors_df.selectExpr(
        f"explode(array(-5L, {2**40}L)) as model_id", "tensor_name", "shape", "weights"
    )
    duplicated_df.write.parquet(f"{tmp_path}/model_tensors.parquet")
    spark.read.parquet(f"{tables}/packets.parquet").write.parquet(
        f"{tmp_path}/packets.parquet"
    )
    assert list(
        to_sorted_pandas(
            scoring.compare_stored_models(spark, str(tmp_path)), "rank_no"
        ).model_id
    ) == [2**40, -5]


def test_global_model_forecasts_all_eligible_links(spark, tables, tmp_path):
    result = to_sorted_pandas(
        fleets.forecast_traffic_table(spark, tables, str(tmp_path)), "reading_id"
    )
    assert set(result.target_name) == {"website_visits"}
    assert (result.actual - result.predicted).abs().mean() < baseline_mae(result.actual)
    short_link_ids = [
        row.link_id
        for row in Output(spark, str(tmp_path)).table("short_links").read().collect()
    ]
    link_ids = pd.read_parquet(f"{tables}/link_readings.parquet").link_id
    assert sorted([*short_link_ids, *set(result.link_id)]) == sorted(set(link_ids))


def test_per_link_models_beat_link_mean_baseline(spark, tables, tmp_path):
    result = to_sorted_pandas(
        fleets.train_per_link(spark, tables, str(tmp_path)), "reading_id"
    )
    link_mean = result.groupby("link_id").actual.transform("mean")
    assert (result.actual - result.predicted).abs().mean() < (
        result.actual - link_mean
    ).abs().mean()
    saved_models = (
        Output(spark, str(tmp_path))
        .table("models")
        .read()
        .where("center is not null")
        .collect()
    )
    assert {model.link_id for model in saved_models} == set(result.link_id)
