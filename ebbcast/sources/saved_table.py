"""Versioned result tables with atomic commits.

Every write goes to a new folder and then commits a journal entry listing the folders that make up the
table. A job that fails midway therefore leaves the previous version intact, and nothing is overwritten.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from ebbcast.concurrency import run_concurrently
from ebbcast.sources.files import Folder, Journal
from ebbcast.sources.scratch import new_shared_path
from ebbcast.sources.tables import create_small_dataframe

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# A merge that affects more partitions than this rebalances by partition first, to avoid many small files.
# The rebalance is salted, since highly compressible rows would otherwise all go to one write task.
DEFAULT_NUM_PARTITIONS = 16
WRITE_TASKS_PER_PARTITION = 8

APPENDS_PER_FOLDER = 8


def partition_by_id_range(
    column: str, range_size: int, num_partitions: int = 4096
) -> Column:
    """Return a partition expression over ranges of ``range_size`` ids, so recent ids fall in few partitions."""
    return expr(f"pmod({column} div {range_size}, {num_partitions})")


class SavedTable:
    """A versioned table at ``path``. ``partition_expr`` maps row keys to a bounded set of integer partition ids.

    ``options`` are passed to Spark's writer and must not be required to read the files back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column | None = None,
        options: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._part = partition_expr
        self._options = dict(options or {})
        self._versions = Journal(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._versions.next_number() - 1

    def exists(self) -> bool:
        return self.version() > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        return _is_batch_committed(self._versions.latest(), batch_id)

    def folders(self) -> list[str]:
        """Return the current version's data paths, for tools that read plain Parquet or CSV."""
        return [f"{self.path}/{name}" for name in self._current()["folders"].values()]

    def superseded_folders(self) -> list[str]:
        """Return folders the current version does not reference. A retention job may delete them between writes."""
        referenced = {
            name.split("/")[0] for name in self._current()["folders"].values()
        }
        data_folders = {
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("data-")
        }
        return [f"{self.path}/{name}" for name in sorted(data_folders - referenced)]

    def read(self) -> DataFrame:
        return self._read(self._current())

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``rows`` map to."""
        return self._read(self._current(), self._parts_of(rows))

    def replace(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        folder_per: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame backed by the new files."""
        self._require_no_parts()
        name = self._write(rows, file_format, folder_per)
        return self._read(
            self._commit(rows.schema, {name: name}, batch_id, format=file_format)
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows, usually without reading or rewriting existing data. Skip an already committed ``batch_id``.

        Tiered compaction merges eight appends into one folder, eight of those into one, and so on, keeping the
        folder count and write amplification low. ``compact_fn`` optionally aggregates the rows being compacted.
        """
        version = self._versions.latest() or {"folders": {}, "batch_id": None}
        if _is_batch_committed(version, batch_id):
            return
        levels, level, to_compact = version.get("levels", {}), 0, set()
        while (
            len(level_folders := {name for name in levels if levels[name] == level}) + 1
            >= APPENDS_PER_FOLDER
        ):
            level, to_compact = level + 1, to_compact | level_folders
        unchanged = {
            key: path
            for key, path in version["folders"].items()
            if path.split("/")[0] not in to_compact
        }
        if to_compact:
            compaction_inputs = {
                key: path
                for key, path in version["folders"].items()
                if key not in unchanged
            }
            rows = rows.unionByName(
                self._read(version | {"folders": compaction_inputs})
            )
            rows = compact_fn(rows) if compact_fn else rows
        if self._part is None:
            name = self._write(rows)
            new_paths = [name]
        else:
            name, partition_paths = self._write_parts(
                rows.withColumn("part", self._part).hint("rebalance", "part")
            )
            new_paths = list(partition_paths.values())
        levels = {name: level} | {
            folder: levels[folder] for folder in levels.keys() - to_compact
        }
        self._commit(
            rows.schema,
            unchanged | dict(zip(new_paths, new_paths)),
            batch_id,
            levels=levels,
        )

    def compact(self) -> None:
        """Compact an unpartitioned table into one folder, preserving its last committed batch id."""
        version = self._current()
        self.replace(self._read(version), batch_id=version["batch_id"])

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        keys_from: DataFrame | None = None,
    ) -> None:
        """Rewrite only the partitions affected by ``rows``, as ``merge_fn(existing rows in those partitions, rows)``.

        Finding the partitions scans ``rows``, or ``keys_from``, a cheaper DataFrame that must contain all their keys.
        An already committed ``batch_id`` is skipped.
        """
        version = self._versions.latest()
        if _is_batch_committed(version, batch_id):
            return
        affected = self._parts_of(rows if keys_from is None else keys_from)
        merged_df = merge_fn(
            self._read(version, affected) if version else rows.limit(0), rows
        )
        partitioned_df = merged_df.withColumn("part", self._part)
        if len(affected) > DEFAULT_NUM_PARTITIONS:
            salted_df = partitioned_df.withColumn(
                "_lane", spark_partition_id() % WRITE_TASKS_PER_PARTITION
            )
            partitioned_df = salted_df.hint("rebalance", "part", "_lane").drop("_lane")
        unchanged = (
            {
                key: path
                for key, path in version["folders"].items()
                if _get_partition_name(path) not in affected
            }
            if version
            else {}
        )
        self._commit(
            merged_df.schema, unchanged | self._write_parts(partitioned_df)[1], batch_id
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique on ``keys``."""

        def apply_upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return incoming_df.unionByName(
                existing_df.join(incoming_df.select(*keys), list(keys), "left_anti")
            )

        self.merge(rows, apply_upsert, batch_id)

    def _require_no_parts(self) -> None:
        if self._part is not None:
            raise ValueError(
                f"The table at {self.path} has parts, so it is written by append, merge or upsert"
            )

    def _parts_of(self, rows: DataFrame) -> set[str]:
        if self._part is None:
            raise ValueError(
                f"The table at {self.path} was opened without a part expression"
            )
        return {
            f"part={row[0]}" for row in rows.select(self._part).distinct().collect()
        }

    def _current(self) -> dict[str, Any]:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"No table has been saved at {self.path}")
        return version

    def _read(
        self, version: dict[str, Any], partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        paths = [
            f"{self.path}/{path}"
            for path in version["folders"].values()
            if partitions is None or _get_partition_name(path) in partitions
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.load(
            paths, version["format"], schema, **FORMAT_OPTIONS[version["format"]]
        )

    def _write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        folder_per: Sequence[str] = (),
    ) -> str:
        name = f"data-{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*folder_per) if folder_per else rows.write
        writer.options(**FORMAT_OPTIONS[file_format], **self._options).save(
            f"{self.path}/{name}", file_format
        )
        return name

    def _write_parts(self, partitioned_df: DataFrame) -> tuple[str, dict[str, str]]:
        """Write a new partitioned folder. Return its name and the relative path of each non-empty partition."""
        name = self._write(partitioned_df, folder_per=["part"])
        entries = Folder(self.spark, f"{self.path}/{name}").names()
        return name, {
            entry: f"{name}/{entry}" for entry in entries if entry.startswith("part=")
        }

    def _commit(
        self,
        schema: StructType,
        folders: dict[str, str],
        batch_id: int | None,
        **metadata: Any,
    ) -> dict[str, Any]:
        version = {
            "format": "parquet",
            "folders": folders,
            "batch_id": batch_id,
            "schema": schema.jsonValue(),
            **metadata,
        }
        self._versions.add(version)
        return version


def _get_partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]


def _is_batch_committed(version: dict[str, Any] | None, batch_id: int | None) -> bool:
    last_batch_id = version["batch_id"] if version else None
    return (
        batch_id is not None and last_batch_id is not None and batch_id <= last_batch_id
    )


class Output:
    """The output folder for a job's tables and reports. Defaults to a new path on shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_shared_path(spark, "output")

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(
        self,
        name: str,
        partition_expr: Column | None = None,
        options: Mapping[str, Any] | None = None,
    ) -> SavedTable:
        return SavedTable(self.spark, self.folder(name), partition_expr, options)

    def replace_tables(
        self, **builders: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and replace several tables concurrently, and return DataFrames backed by the new files."""

        def save(name: str) -> DataFrame:
            return self.table(name).replace(builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(save, name) for name in builders)
                ),
            )
        )

    @property
    def reports(self) -> Journal:
        """The journal of JSON reports, one per run."""
        return Journal(self.spark, self.folder("reports"))
