from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from ebbcast.model.network import Network
from ebbcast.model.per_series import SeriesSet
from ebbcast.model.scoring import forecast
from ebbcast.model.series import ModelSignature, WindowSet
from ebbcast.model.settings import PER_SERIES, Schedule
from ebbcast.operators.evaluation import summarize_errors
from ebbcast.operators.windows import Windowing
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import create_small_dataframe
from tests.samples import (
    TINY_TRAINING_SETTINGS,
    pandas_to_spark,
    reference_forecasts,
    generate_noisy_wave,
)

SIGNATURE = ModelSignature(("actual",), "actual", 16)
SETTINGS = replace(TINY_TRAINING_SETTINGS, shards=3)


@pytest.fixture(scope="module")
def splits(spark):
    pdf = pd.DataFrame({"pos": range(4200), "actual": generate_noisy_wave(4200) / 1400})
    df = pandas_to_spark(spark, pdf).withColumn(
        "features", expr("array(float(actual))")
    )
    return [
        WindowSet.of_span(df, SIGNATURE, span) for span in Windowing(16).split(4200)
    ]


def r2(windows, network):
    return (
        summarize_errors(forecast(windows, {"predicted": network}, ["actual"]))
        .first()
        .r2
    )


def make_series_set(spark, values_by_key):
    series_pdfs = [
        pd.DataFrame(
            {
                "key": key,
                "pos": range(len(values)),
                "series_rows": len(values),
                "actual": values,
            }
        )
        for key, values in values_by_key.items()
    ]
    df = pandas_to_spark(spark, pd.concat(series_pdfs)).selectExpr(
        "*",
        "array_append(array_repeat(0F, int(key % 2)), float(actual)) as features",
        "int(key % 2) as target_no",
    )
    return SeriesSet.of(df, ["key"], Windowing(16), shard_rows=2048)


def test_trains_one_model_per_series_and_shards_long_series(spark):
    lengths = {1: 300, 2: 9000, 3: 19, 4: 18}
    series_set = make_series_set(
        spark,
        {
            key: (generate_noisy_wave(length, key) - 700) / 240
            for key, length in lengths.items()
        },
    )
    models_df = stage(series_set.train(PER_SERIES))
    assert sorted(models_df.select("key", "feature_count", "shards").collect()) == [
        (1, 2, 1),
        (2, 1, 5),
        (3, 2, 1),
    ]
    metrics = {
        row.key: row
        for row in summarize_errors(
            series_set.forecast(models_df, ["actual"]), ["key"]
        ).collect()
    }
    assert {key: row.sample_count for key, row in metrics.items()} == {
        1: 57,
        2: 1797,
        3: 1,
    }
    assert metrics[1].r2 > 0.8 and metrics[2].r2 > 0.9
    assert {row.epochs for row in models_df.collect()} == {PER_SERIES.max_epochs}


def test_early_stopping_is_consistent_for_sharded_and_unsharded_series(spark):
    values_by_key = {
        0: (generate_noisy_wave(2048) - 700) / 240,
        2: (generate_noisy_wave(2049) - 700) / 240,
    }
    initial_network = Network.fresh(1, (4, 4, 4, 4), seed=1)
    rows = [
        (key, initial_network.widths, initial_network.weights) for key in values_by_key
    ]
    initial_models_df = create_small_dataframe(
        spark, rows, "key long, widths array<int>, weights array<float>"
    )
    # With a zero learning rate the loss never improves, so both series must stop early at the same epoch.
    frozen_settings = replace(
        PER_SERIES, schedule=Schedule(learning_rate=0.0, stop_patience=1)
    )
    for model in (
        make_series_set(spark, values_by_key)
        .train(frozen_settings, initial_models_df)
        .collect()
    ):
        series, val_span = (
            values_by_key[model.key],
            Windowing(16).split(len(values_by_key[model.key])).validation,
        )
        errors = (
            reference_forecasts(
                initial_network.tensors(),
                [series[pos - 16 : pos, None] for pos in val_span],
            )
            - series[val_span]
        )
        assert (model.shards, model.epochs, model.weights) == (
            1 + model.key // 2,
            2,
            initial_network.weights.tolist(),
        )
        assert model.val_loss == pytest.approx(np.mean(errors**2), rel=1e-5)


def test_training_has_no_leakage_from_test_split_or_other_series(spark):
    values = (generate_noisy_wave(116) - 700) / 240
    baseline = make_series_set(spark, {1: values})
    perturbed = make_series_set(
        spark, {1: np.append(values[:-20], np.full(20, 9.0)), 2: -values}
    )
    assert (
        baseline.train(PER_SERIES).first()
        == perturbed.train(PER_SERIES).where("key = 1").first()
    )


def test_small_series_training_uses_all_cores(spark):
    series_set = make_series_set(
        spark, {key: (generate_noisy_wave(30, key) - 700) / 240 for key in range(40)}
    )
    partition_ids = [
        row[0]
        for row in series_set.train(PER_SERIES).select(spark_partition_id()).collect()
    ]
    assert (
        len(partition_ids) == 40
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )
