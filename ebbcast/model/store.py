"""Versioned model persistence on shared storage.

Each version is a folder of Parquet tensors. It is committed by its journal entry, which is written last,
so readers never see a partially written version. Versions are immutable and never deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbcast.model.learner import Learner
from ebbcast.model.network import Network
from ebbcast.model.series import ModelSignature
from ebbcast.model.tensors import (
    as_arrays,
    get_loadable_model_ids,
    filter_network_tensors,
)
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.sources.files import Folder, Journal
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe

logger = logging.getLogger(__name__)

_MOMENTS_KEY = "optimizer/moments"
_TENSOR_FILE_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "tensor_name": pa.string(),
        "shape": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float32()),
    }
)
_LOAD_ERRORS = (
    OSError,
    ValueError,
    KeyError,
    TypeError,
    pa.ArrowException,
    Py4JJavaError,
)


@dataclass(frozen=True)
class StoredModel:
    version: int
    learner: Learner
    signature: ModelSignature
    cleaning: CleaningModel | None
    notes: Mapping[str, Any]

    @property
    def network(self) -> Network:
        return self.learner.network


class ModelStore:
    """Stores numbered model versions under ``path``. Each training run uses a separate store for its checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._versions = Journal(spark, f"{path}/_versions")

    def versions(self) -> list[int]:
        return self._versions.numbers()

    def save(
        self,
        learner: Learner,
        signature: ModelSignature,
        cleaning: CleaningModel | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        """Save the weights, optimizer state and cleaning model as the next version, and return its number."""
        version = max(self.versions(), default=0) + 1
        folder = f"data-{uuid.uuid4().hex}/version={version}"
        records = [
            {
                "model_id": version,
                "tensor_name": name,
                "shape": tensor.shape,
                "weights": tensor.ravel(),
            }
            for name, tensor in {
                **learner.network.tensors(),
                _MOMENTS_KEY: learner.moments,
            }.items()
        ]
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(records, _TENSOR_FILE_SCHEMA),
            buffer,
            write_page_checksum=True,
        )
        Folder(self.spark, f"{self.path}/{folder}").create(
            "tensors.parquet", buffer.getvalue().to_pybytes()
        )
        if cleaning:
            cleaning.save(self.spark, f"{self.path}/{folder}/_cleaning")
        return self._publish(
            version, folder, signature, learner.steps, cleaning is not None, notes
        )

    def accept(self, tensors_df: DataFrame, signature: ModelSignature) -> list[int]:
        """Import the loadable models from a tensor table, using ``model_id`` as the version number.

        Invalid models and existing versions are skipped. Returns the versions that were added.
        """
        loadable_rows = get_loadable_model_ids(
            tensors_df, len(signature.features)
        ).collect()
        new_versions = sorted(
            {row.model_id for row in loadable_rows} - set(self.versions())
        )
        if new_versions:
            parent = f"data-{uuid.uuid4().hex}"
            new_df = filter_network_tensors(tensors_df).where(
                col("model_id").isin(new_versions)
            )
            new_df.selectExpr("*", "model_id as version").write.partitionBy(
                "version"
            ).parquet(f"{self.path}/{parent}")
            for version in new_versions:
                self._publish(version, f"{parent}/version={version}", signature)
        return new_versions

    def load(self, version: int) -> StoredModel:
        entry = self._versions.read(version)
        folder = Folder(self.spark, f"{self.path}/{entry['folder']}")
        files = (
            pa.BufferReader(folder.read(name))
            for name in folder.names()
            if name.endswith(".parquet")
        )
        tables = (
            pq.ParquetFile(file, page_checksum_verification=True).read()
            for file in files
        )
        tensors = as_arrays(record for table in tables for record in table.to_pylist())
        learner = Learner(
            Network.from_tensors(tensors), tensors.get(_MOMENTS_KEY), entry["steps"]
        )
        signature = ModelSignature(
            **{**entry["signature"], "features": tuple(entry["signature"]["features"])}
        )
        cleaning = (
            CleaningModel.load(self.spark, f"{folder.path}/_cleaning")
            if entry["has_cleaning"]
            else None
        )
        return StoredModel(version, learner, signature, cleaning, entry["notes"])

    def current(self) -> StoredModel | None:
        """Return the latest version that loads successfully, or None."""
        for version in reversed(self.versions()):
            try:
                return self.load(version)
            except _LOAD_ERRORS as error:
                logger.warning(
                    "Version %d in %s does not load (%s)",
                    version,
                    self.path,
                    type(error).__name__,
                )
        return None

    def tensors(self) -> DataFrame:
        """Return the network tensors of all versions, with ``is_current`` marking the latest version."""
        versions = self.versions()
        folders = [
            f"{self.path}/{self._versions.read(version)['folder']}"
            for version in versions
        ]
        schema = SCHEMAS["model_tensors"]
        tensors_df = (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_dataframe(self.spark, [], schema)
        )
        return filter_network_tensors(tensors_df).withColumn(
            "is_current", col("model_id") == max(versions, default=0)
        )

    def _publish(
        self,
        version: int,
        folder: str,
        signature: ModelSignature,
        steps: float = 0,
        has_cleaning: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        entry = {
            "folder": folder,
            "signature": asdict(signature),
            "steps": steps,
            "has_cleaning": has_cleaning,
        }
        return self._versions.add({**entry, "notes": notes or {}}, version)
