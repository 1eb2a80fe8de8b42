"""Shared helpers for scanning uploaded CSV files, resolving their refresh state and accessing per-dataset tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.functions.sql import aggregate
from ebbcast.model.tensors import validate_models
from ebbcast.operators.groups import join_dictionary
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.uploads import UploadedFiles
from ebbcast.plans.capture import PACKET_SIGNATURE
from ebbcast.sources.saved_table import Output, SavedTable, partition_by_id_range
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import read_table

DATASETS_PER_PART = 1 << 16


def scan_uploads(
    spark: SparkSession, data_dir: str, typed: bool = False
) -> UploadedFiles:
    scan = UploadedFiles.scan_typed if typed else UploadedFiles.scan
    return scan(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "upload_lines"),
    )


def dataset_table(output: Output, name: str) -> SavedTable:
    return output.table(name, partition_by_id_range("dataset_id", DATASETS_PER_PART))


def get_last_finished_runs(
    spark: SparkSession, data_dir: str, uploads: UploadedFiles
) -> DataFrame:
    """Return the ``done_upload_id`` and ``target_name`` of each dataset's last finished run, if it has one."""
    finished_runs = read_table(spark, data_dir, "forecast_runs").where(
        "finished_at is not null"
    )
    last_per_upload = aggregate(
        finished_runs,
        ["upload_id"],
        run="max(struct(finished_at, run_id, upload_id, target_name))",
    )
    last_per_dataset = aggregate(
        uploads.files.join(last_per_upload, "upload_id"), ["dataset_id"], run="max(run)"
    )
    return last_per_dataset.selectExpr(
        "dataset_id", "run.upload_id as done_upload_id", "run.target_name"
    )


def get_latest_and_processed_uploads(
    spark: SparkSession, data_dir: str, uploads: UploadedFiles
) -> DataFrame:
    """Join each dataset's latest readable upload to ``get_last_finished_runs``. Either upload ID may be null."""
    latest_id_expr = "max_by(upload_id, struct(received_at, upload_id))"
    latest_uploads = aggregate(
        uploads.readable().files, ["dataset_id"], latest_upload_id=latest_id_expr
    )
    return stage(
        latest_uploads.join(
            get_last_finished_runs(spark, data_dir, uploads), "dataset_id", "full"
        )
    )


def get_refresh_states(
    spark: SparkSession, data_dir: str, uploads: UploadedFiles
) -> DataFrame:
    """Return every dataset with its ``data_status`` and the ``model_state`` of its ``model_id``.

    Changes are detected by comparing the latest readable file with the file from the last finished run. Only those
    two are hashed, and only if their headers and row counts match, since both are part of the digest.
    """
    upload_pairs = get_latest_and_processed_uploads(spark, data_dir, uploads)
    paired_ids = upload_pairs.where("latest_upload_id != done_upload_id").selectExpr(
        "explode(array(latest_upload_id, done_upload_id)) as upload_id"
    )
    files = uploads.readable().files.join(paired_ids, "upload_id", "left_semi")
    file_groups = aggregate(
        files,
        ["dataset_id", "header", "row_count"],
        upload_ids="collect_list(upload_id)",
    )
    ids_to_hash = file_groups.where("size(upload_ids) > 1").selectExpr(
        "explode(upload_ids) as upload_id"
    )
    digests = uploads.among(ids_to_hash).typed().digests()
    comparisons = aggregate(
        digests,
        ["dataset_id"],
        same_content="count(*) = 2 and min(digest) = max(digest)",
    )

    model_statuses = validate_models(
        read_table(spark, data_dir, "model_tensors"), len(PACKET_SIGNATURE.features)
    )
    datasets = join_dictionary(
        read_table(spark, data_dir, "datasets"),
        LookupTable.of(model_statuses, ["model_id"]),
    )
    return (
        datasets.join(upload_pairs, "dataset_id", "left")
        .join(comparisons, "dataset_id", "left")
        .selectExpr(
            "dataset_id",
            "model_id",
            "latest_upload_id",
            "done_upload_id",
            """case when latest_upload_id is null then 'no_data'
                    when done_upload_id is null then 'new'
                    when latest_upload_id = done_upload_id or same_content then 'unchanged'
                    else 'changed' end as data_status""",
            """case when verdict is null then 'absent'
                    when verdict = 'loadable' then 'loadable'
                    else 'broken' end as model_state""",
        )
    )
