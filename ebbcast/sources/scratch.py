"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table survives executor loss, so it truncates lineage safely, and downstream steps benefit from
column pruning when they read it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbcast.sources.files import Folder

_staged_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbcast-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/ebbcast-{label}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``staging_scope`` or the application exits."""
    folder = Folder(spark, new_shared_path(spark, label))
    folder.file_system.mkdirs(folder.location)
    staged_folders = _staged_in_scope.get()
    if staged_folders is None:
        folder.file_system.deleteOnExit(folder.location)
    else:
        staged_folders.append(folder)
    return folder.path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a temporary folder and return a DataFrame backed by those files."""
    path = create_temporary_folder(rows.sparkSession, "stage")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables staged inside the block on exit, so long-running streams do not accumulate them.

    Yields a version of ``stage`` bound to the outer context, for results that must outlive the block.
    """
    outer_context = copy_context()
    staged_folders: list[Folder] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield partial(outer_context.run, stage)
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.file_system.delete(folder.location, True)
