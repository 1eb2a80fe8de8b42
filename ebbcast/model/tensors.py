"""Validate and load models stored as one row per tensor: ``model_id``, ``tensor_name``, ``shape`` and ``weights``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, forall, lit, size, when

from ebbcast.functions.sql import aggregate, sql_string, sql_strings
from ebbcast.model.network import DENSE_LAYERS, Network, tensor_shapes

TENSOR_NAMES = tuple(tensor_shapes(1, (1, 1, 1, 1)))
_NETWORK_TENSOR_FILTER = f"tensor_name in ({', '.join(map(sql_string, TENSOR_NAMES))})"


def filter_network_tensors(tensors_df: DataFrame) -> DataFrame:
    """Keep only the twelve tensors that make up a network."""
    return tensors_df.where(_NETWORK_TENSOR_FILTER).select(
        "model_id", "tensor_name", "shape", "weights"
    )


def validate_models(tensors_df: DataFrame, feature_count: int) -> DataFrame:
    """Return one row per model with its validation ``verdict`` and, if loadable, its ``parameter_count``.

    ``verdict`` is the first that applies of 'missing_tensor', 'bad_shape', 'bad_length', 'bad_value' and 'loadable'.
    Weights are validated map-side, so only shapes and flags are shuffled.
    """
    check_sql = """struct(
        tensor_name,
        cast(shape as array<bigint>) as shape,
        array_size(weights) as size,
        (array_size(weights) = aggregate(shape, 1D, (product, side) -> product * side)) is true as complete,
        forall(weights, weight -> (abs(weight) < float('inf')) is true) as finite)"""
    models_df = aggregate(
        tensors_df,
        ["model_id"],
        checks=f"array_distinct(collect_list(if({_NETWORK_TENSOR_FILTER}, {check_sql}, null)))",
    )
    models_df = models_df.selectExpr(
        "*", "map_from_arrays(checks.tensor_name, checks.shape) as shapes"
    )
    # Each width is the number of rows in the next layer's kernel.
    widths = [
        expr(f"get(shapes['{layer}/kernel'], 0)") for layer in ("gru_2", *DENSE_LAYERS)
    ]
    expected_shapes = array(
        *(
            array(*map(lit, shape))
            for shape in tensor_shapes(feature_count, widths).values()
        )
    )
    actual_shapes = expr(
        f"transform({sql_strings(TENSOR_NAMES)}, name -> shapes[name])"
    )
    has_valid_shapes = (actual_shapes == expected_shapes) & forall(
        array(*widths), lambda width: width > 0
    )
    validation_status = (
        when(size("checks") < len(TENSOR_NAMES), "missing_tensor")
        .when(~has_valid_shapes.eqNullSafe(True), "bad_shape")
        .when(expr("array_contains(checks.complete, false)"), "bad_length")
        .when(expr("array_contains(checks.finite, false)"), "bad_value")
        .otherwise("loadable")
    )
    return models_df.withColumn("verdict", validation_status).selectExpr(
        "model_id",
        "verdict",
        "if(verdict = 'loadable', aggregate(checks.size, 0L, (total, size) -> total + size), null) as parameter_count",
    )


def get_loadable_model_ids(tensors_df: DataFrame, feature_count: int) -> DataFrame:
    return (
        validate_models(tensors_df, feature_count)
        .where("verdict = 'loadable'")
        .select("model_id")
    )


def flatten_networks(tensors_df: DataFrame) -> DataFrame:
    """Return one row per model with its layer ``widths`` and flattened ``weights``. All models must be loadable."""
    tensor_map_sql = (
        "map_from_entries(collect_set(struct(tensor_name, struct(shape, weights))))"
    )
    widths_sql = ", ".join(
        f"tensors['{layer}/kernel'].shape[0]" for layer in ("gru_2", *DENSE_LAYERS)
    )
    return aggregate(
        filter_network_tensors(tensors_df), ["model_id"], tensors=tensor_map_sql
    ).selectExpr(
        "model_id",
        f"array({widths_sql}) as widths",
        f"flatten(transform({sql_strings(TENSOR_NAMES)}, name -> tensors[name].weights)) as weights",
    )


def load_networks(
    tensors_df: DataFrame, model_ids: Sequence[int]
) -> dict[int, Network]:
    """Collect a small number of loadable models to the driver as networks keyed by model ID."""
    records = (
        filter_network_tensors(tensors_df)
        .where(col("model_id").isin(list(model_ids)))
        .collect()
    )
    return {
        model_id: Network.from_tensors(
            as_arrays(record for record in records if record.model_id == model_id)
        )
        for model_id in model_ids
    }


def load_latest_network(
    tensors_df: DataFrame, feature_count: int
) -> tuple[int, Network] | None:
    """Return the highest loadable model ID and its network, or None if no model is loadable."""
    model_id = (
        get_loadable_model_ids(tensors_df, feature_count)
        .agg(F.max("model_id"))
        .first()[0]
    )
    return (
        None
        if model_id is None
        else (model_id, load_networks(tensors_df, [model_id])[model_id])
    )


def as_arrays(records: Iterable[Mapping[str, Any]]) -> dict[str, np.ndarray]:
    return {
        row["tensor_name"]: np.array(row["weights"], np.float32).reshape(row["shape"])
        for row in records
    }
