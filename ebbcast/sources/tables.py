"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "packets": """
        frame_no bigint, rel_time double, src_addr string, dst_addr string, protocol string,
        frame_length bigint, info string""",
    "link_readings": """
        reading_id bigint, link_id bigint, arrived_at timestamp_ntz, reading_time string,
        renewal_date string, response_time double, website_visits bigint, bytes_sent bigint,
        bytes_received bigint, bandwidth_usage double, latency_ms double, packet_loss double, top_port int,
        optical_power double, is_holiday boolean, connection_status string, device_type string,
        service string, peer_zone string, collector string, trace_ref string, top_url string,
        remark string, config_dump string""",
    "datasets": "dataset_id bigint, dataset_name string, model_id bigint",
    "uploads": "upload_id bigint, dataset_id bigint, received_at timestamp_ntz, file_name string",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "forecast_runs": """
        run_id bigint, upload_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz,
        target_name string""",
    "forecast_points": """
        run_id bigint, sample_no bigint, actual double, predicted double, logged_at timestamp_ntz""",
    "epoch_logs": "run_id bigint, epoch_no int, loss double, mae double, val_loss double, val_mae double",
    "model_tensors": "model_id bigint, tensor_name string, shape array<int>, weights array<float>",
}

# Batch jobs select these tables' columns by type and name, so the schema is inferred from the files.
OPEN_SCHEMA_TABLES = {"link_readings", "events"}

# The columns of link_readings that identify a reading and are never used as features.
READING_KEYS = ("reading_id", "link_id", "arrived_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. A corrupt or missing file fails the job."""
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    if name not in OPEN_SCHEMA_TABLES:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the link readings and their non-key column names in schema order."""
    readings_df = read_table(spark, data_dir, "link_readings")
    return readings_df, [
        name for name in readings_df.columns if name not in READING_KEYS
    ]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. one per column or epoch), using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to balance expensive per-row work, but only if the scan has at most one partition per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )
