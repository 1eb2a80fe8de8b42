"""Maintain each dataset's current digest as upload notifications arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators.joins import LookupTable, build_id_range_filter
from ebbcast.operators.uploads import UploadedFiles
from ebbcast.operators.versions import ledger_entries, with_versions
from ebbcast.plans.deliveries import dataset_table
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import read_table
from ebbcast.streaming.job import StreamJob


class DatasetLedger(StreamJob):
    """Hashes each uploaded file once, reading it from ``upload_lines`` in ``data_dir``, and updates ``ledger``.

    The digests of all readable files are stored in ``file_digests``, so a late-arriving notification can be
    ordered correctly in its dataset's history.
    """

    source = "uploads"

    def __init__(self, spark: SparkSession, output_dir: str, data_dir: str):
        super().__init__(spark, output_dir)
        self.data_dir = data_dir
        self.file_digests = dataset_table(self.output, "file_digests")
        self.ledger = dataset_table(self.output, "ledger")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.has_batch(batch_id):
            return
        uploads = LookupTable.of(batch_df.dropDuplicates(["upload_id"]), ["upload_id"])
        lines_df = read_table(self.spark, self.data_dir, "upload_lines").where(
            build_id_range_filter(uploads.table, "upload_id")
        )
        matched_lines_df = stage(uploads.join(lines_df, "left_semi"))
        digests_df = stage(
            UploadedFiles.scan_typed(uploads.table, matched_lines_df)
            .readable()
            .digests()
        )
        self.file_digests.upsert(digests_df, ["upload_id"], batch_id)
        entries_df = ledger_entries(
            with_versions(self.file_digests.read_parts_of(digests_df))
        )
        self.ledger.merge(
            entries_df,
            lambda _, incoming_df: incoming_df,
            batch_id,
            keys_from=digests_df,
        )

    def result(self) -> DataFrame:
        return self.ledger.read()
