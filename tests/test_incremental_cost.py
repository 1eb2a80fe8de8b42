"""A small late-arriving batch must not read or rewrite unaffected partitions, even after a long history."""

from datetime import datetime

from ebbcast.operators.window_table import PART_SERIES, WindowTable
from ebbcast.sources.saved_table import Output, SavedTable, partition_by_id_range
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe
from ebbcast.streaming.ledger import DatasetLedger
from ebbcast.streaming.packets import FRAMES_PER_PARTITION, PacketIngest
from tests.samples import create_input_df, unreadable


def test_appends_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ebbcast.sources.saved_table.APPENDS_PER_FOLDER", 3)
    table = SavedTable(spark, str(tmp_path), partition_by_id_range("id", 100))
    folder_counts = []
    for batch_id in (*range(10), 9):
        table.append(spark.range(batch_id, 200, 100, 1), batch_id)
        folder_counts.append(len(table.folders()) // 2)
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 2]
    assert sorted(
        row.id for row in table.read_parts_of(spark.range(150, 151)).collect()
    ) == list(range(100, 110))


def test_late_frame_is_deduplicated_against_its_partition_only(spark, tmp_path):
    job = PacketIngest(spark, str(tmp_path))
    frame_nos = [partition * FRAMES_PER_PARTITION for partition in range(6)]
    job.process(
        create_input_df(
            spark, "packets", [{"frame_no": frame_no} for frame_no in frame_nos]
        ),
        0,
    )
    folders_before = set(job.packets.folders())
    with unreadable(tmp_path.glob("packets/*/part=[1-4]/*.parquet")):
        job.process(
            create_input_df(
                spark,
                "packets",
                [{"frame_no": frame_no} for frame_no in (0, 1, frame_nos[-1] + 1)],
            ),
            1,
        )
    assert folders_before < set(job.packets.folders())
    assert sorted(row.frame_no for row in job.result().collect()) == sorted(
        [*frame_nos, 1, frame_nos[-1] + 1]
    )


def test_late_reading_scans_only_its_link_partition(spark, tmp_path):
    table = WindowTable(Output(spark, str(tmp_path)), "link", "id", "load", 1)
    schema = "link long, id long, load long"
    table.merge(
        create_small_dataframe(
            spark,
            [(n * PART_SERIES, 10 * n + i, i) for n in range(5) for i in (1, 3)],
            schema,
        )
    )
    with unreadable(tmp_path.glob("window_readings/*/part=[1-4]/*.parquet")):
        table.merge(create_small_dataframe(spark, [(0, 2, 2)], schema))
    assert sorted(table.read().where("link = 0").collect()) == [
        (2, 0, [1], 2),
        (3, 0, [2], 3),
    ]


def test_late_upload_event_does_not_widen_upload_lines_scan(spark, tmp_path):
    for upload_id, name in ((1, "old"), (5000, "between"), (9999, "new")):
        lines_df = create_small_dataframe(
            spark,
            [(upload_id, 0, "size"), (upload_id, 1, "5")],
            SCHEMAS["upload_lines"],
        )
        (tmp_path / "upload_lines.parquet").mkdir(exist_ok=True)
        lines_df.toArrow().to_pandas().to_parquet(
            tmp_path / "upload_lines.parquet" / f"{name}.parquet"
        )
    job = DatasetLedger(spark, f"{tmp_path}/output", str(tmp_path))
    with unreadable(tmp_path.glob("upload_lines.parquet/between.parquet")):
        job.process(
            create_input_df(
                spark,
                "uploads",
                [(i, i, datetime(2025, 3, 1), None) for i in (1, 9999)],
            ),
            0,
        )
    assert sorted(row.dataset_id for row in job.result().collect()) == [1, 9999]
