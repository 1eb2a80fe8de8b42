"""Helpers for reading corpus tables and filtering their documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from ebbcast.operators.joins import LookupTable

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``. A corrupt or missing file fails the job."""
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``. Rows with a null id are dropped because results cannot reference them."""
    return documents.selectExpr(
        "bigint(doc_id) as doc_id", "string(text) as text"
    ).where("doc_id is not null")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches sent to Python at 3 MB, unless the session already sets a limit.

    Spark's default suits short rows. With full documents, each task would hold several copies of a batch, tens of
    megabytes each, outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES, 3 << 20)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a decimal string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``rejected``, with all columns unchanged."""
    rows = documents.select("doc_id", struct("*").alias("row")).where(
        "doc_id is not null"
    )
    return (
        LookupTable.of(rejected.select("doc_id"), ["doc_id"])
        .join(rows, "left_anti", rows_per_key="1")
        .select("row.*")
    )
