import math

import numpy as np
import pytest

from ebbcast.model.learner import Learner
from ebbcast.model.network import Network
from ebbcast.model.series import ModelSignature
from ebbcast.model.store import ModelStore
from ebbcast.model.tensors import load_latest_network, validate_models
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe

SIGNATURE = ModelSignature(("a", "b", "c"), "c", 8)
NETWORK = Network.fresh(3, (2, 2, 2, 1), seed=0)

# Model ID -> (overrides of the valid network's tensors that simulate corruption, expected validation result).
VARIANTS = {
    -1: ({}, "loadable"),
    2: ({"notes": (None, [math.nan])}, "loadable"),
    3: (
        {
            "output/bias": None,
            "Output/bias": ([1], [0.0]),
            "dense_2/bias": (None, None),
        },
        "missing_tensor",
    ),
    4: ({"output/bias": (None, [0.0])}, "bad_shape"),
    5: ({"output/bias": ([None], [0.0])}, "bad_shape"),
    6: ({"gru_1/kernel": ([4, 6], [0.0] * 24)}, "bad_shape"),
    7: (
        {
            "dense_2/kernel": ([2, 0], []),
            "dense_2/bias": ([0], []),
            "output/kernel": ([0, 1], []),
        },
        "bad_shape",
    ),
    8: (
        {
            "dense_2/kernel": ([2, None], []),
            "dense_2/bias": ([None], []),
            "output/kernel": ([None, 1], []),
        },
        "bad_shape",
    ),
    9: ({"gru_2/kernel": ([2**31 - 1, 6], [0.0])}, "bad_shape"),
    10: ({"output/bias": ([1], None)}, "bad_length"),
    11: ({"output/bias": ([1], [0.0, math.nan])}, "bad_length"),
    12: ({"output/bias": ([1], [None])}, "bad_value"),
    13: ({"output/bias": ([1], [-math.inf])}, "bad_value"),
}


@pytest.fixture(scope="module")
def tensors(spark):
    valid_tensors = {
        name: (values.shape, values.ravel())
        for name, values in NETWORK.tensors().items()
    }
    rows = [
        (model_id, name, *tensor)
        for model_id, (overrides, _) in VARIANTS.items()
        for name, tensor in {**valid_tensors, **overrides}.items()
        if tensor
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["model_tensors"])


def test_validation_reports_first_failed_check(tensors):
    assert sorted(validate_models(tensors, 3).collect()) == [
        (model_id, status, len(NETWORK.weights) if status == "loadable" else None)
        for model_id, (_, status) in VARIANTS.items()
    ]


def test_loads_latest_valid_model(tensors):
    model_id, network = load_latest_network(tensors, 3)
    assert (model_id, network.widths) == (2, NETWORK.widths)
    assert load_latest_network(tensors.where("model_id > 2"), 3) is None


def test_accept_skips_invalid_models_and_is_idempotent(spark, tensors, tmp_path):
    store = ModelStore(spark, tmp_path)
    assert [store.accept(tensors, SIGNATURE) for _ in range(2)] == [[-1, 2], []]
    assert store.current().network.weights.tobytes() == NETWORK.weights.tobytes()
    tensor_counts_df = store.tensors().groupBy("model_id", "is_current").count()
    assert sorted(tensor_counts_df.collect()) == [(-1, False, 12), (2, True, 12)]


def test_saved_version_round_trips_with_optimizer_state(spark, tmp_path):
    moments = np.random.default_rng(0).random((2, len(NETWORK.weights)), np.float32)
    ModelStore(spark, tmp_path).save(
        Learner(NETWORK, moments, 17), SIGNATURE, notes={"val_loss": 0.5}
    )
    stored = ModelStore(spark, tmp_path).current()
    assert (stored.version, stored.signature, stored.notes) == (
        1,
        SIGNATURE,
        {"val_loss": 0.5},
    )
    np.testing.assert_array_equal(
        stored.learner.as_vector(), Learner(NETWORK, moments, 17).as_vector()
    )


def test_partially_written_and_corrupt_versions_are_skipped(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, tmp_path)
    for _ in range(2):
        store.save(Learner(NETWORK), SIGNATURE)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store, "_publish", None)
        store.save(Learner(NETWORK), SIGNATURE)
    assert store.current().version == 2
    # Simulate a corrupt tensor file.
    next(tmp_path.glob("*/version=2/tensors.parquet")).write_bytes(b"made-up junk")
    assert store.current().version == 1
    assert store.save(Learner(NETWORK), SIGNATURE) == 3
