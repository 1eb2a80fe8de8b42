"""Streaming recovery tests: each query fails after writing a micro-batch but before Spark commits it, then restarts."""

import math
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from ebbcast.model.learner import Learner
from ebbcast.model.network import Network
from ebbcast.model.series import ModelSignature
from ebbcast.model.store import ModelStore
from ebbcast.plans.capture import PACKET_SERIES
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe
from ebbcast.streaming.ledger import DatasetLedger
from ebbcast.streaming.monitors import ErrorMonitor, MissingValueMonitor
from ebbcast.streaming.packets import PacketCleaning, PacketIngest
from ebbcast.streaming.windows import LinkWindows
from tests.samples import (
    TINY_TRAINING_SETTINGS,
    create_input_df,
    unreadable,
    generate_noisy_wave,
)

NETWORK = Network.fresh(3, TINY_TRAINING_SETTINGS.widths, seed=0, level=0.5)
LOOK_BACK = 8

# Synthetic packet capture with one frame length outlier, one time outlier and one mostly null frame.
PACKETS = [
    (
        frame_no,
        frame_no / 4,
        "rare" if frame_no % 100 == 0 else "ab"[frame_no % 2],
        None,
        "TCP",
        int(size),
        "x\ny",
    )
    for frame_no, size in enumerate(generate_noisy_wave(600))
]
PACKETS += [
    (600, 1.0, "a", None, "UDP", 60_000, ""),
    (601, 9e4, "a", None, "UDP", 60_000, ""),
    (602, *[None] * 6),
]


@pytest.fixture
def deliver(spark, tmp_path):
    def run_with_crash(job_class, batches, **options):
        class CrashingJob(job_class):
            def process(self, batch, batch_id):
                super().process(batch, batch_id)
                raise RuntimeError("made-up crash")

        for batch_index, rows in enumerate(batches):
            create_input_df(spark, job_class.source, rows).coalesce(1).write.parquet(
                f"{tmp_path}/landing/{batch_index}"
            )
            if batch_index == 1:
                crashing_job = CrashingJob(spark, f"{tmp_path}/output", **options)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    crashing_job.drain(crashing_job.arrivals(f"{tmp_path}/landing"))
            else:
                job = job_class(spark, f"{tmp_path}/output", **options)
                job.drain(job.arrivals(f"{tmp_path}/landing"))
        return job

    return run_with_crash


@pytest.fixture(scope="module")
def cleaning(spark):
    return PACKET_SERIES.fit_cleaning(
        create_small_dataframe(spark, PACKETS, SCHEMAS["packets"])
    )


@pytest.fixture(scope="module")
def clean_packets(spark, cleaning):
    packets_df = create_small_dataframe(spark, PACKETS, SCHEMAS["packets"])
    return sorted(cleaning.transform(packets_df, ["frame_no", "src_addr"]).collect())


@pytest.fixture
def saved(spark, cleaning, tmp_path):
    cleaning.save(spark, f"{tmp_path}/cleaning")
    signature = ModelSignature(PACKET_SERIES.features, PACKET_SERIES.target, LOOK_BACK)
    ModelStore(spark, f"{tmp_path}/models").save(Learner(NETWORK), signature)
    return {"models_dir": f"{tmp_path}/models", "cleaning_dir": f"{tmp_path}/cleaning"}


def test_packet_ingest_deduplicates_frames(deliver):
    job = deliver(
        PacketIngest,
        [PACKETS[300:] * 2, PACKETS[100:400], [*PACKETS[:100], PACKETS[-1]], []],
    )
    assert sorted(job.result().collect()) == PACKETS


def test_packet_cleaning_applies_saved_state(deliver, saved, clean_packets):
    job = deliver(
        PacketCleaning,
        [PACKETS[:9], PACKETS[300:], PACKETS[8:300]],
        cleaning_dir=saved["cleaning_dir"],
    )
    expected = [
        (row.frame_no, None, *row[2:]) for row in [*clean_packets, clean_packets[8]]
    ]
    expected += [
        (600, "frame_length", None, None, None),
        (601, "rel_time", None, None, None),
    ]
    assert sorted(job.result().collect()) == sorted(expected)


def test_missing_value_monitor_aggregates_late_readings_by_event_date(deliver):
    def make_reading(month, latency):
        return {"arrived_at": datetime(2025, month, 1, 23, 59), "latency_ms": latency}

    job = deliver(
        MissingValueMonitor,
        [
            [make_reading(1, 2.0)],
            [make_reading(9, math.inf), make_reading(1, None)],
            [make_reading(1, 6.0)],
        ],
    )
    assert sorted(
        job.result().where("column_name = 'latency_ms'").drop("column_name").collect()
    ) == [
        (date(2025, 1, 1), 3, 1, True, 2, 6, 4),
        (date(2025, 9, 1), 1, 1, True, None, None, None),
    ]


def test_error_monitor_aggregates_late_points_by_event_hour(deliver, configure):
    # The hour below falls in this time zone's DST gap, which must not affect the result.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_hour = datetime(2025, 3, 9, 2)
    later_hour = datetime(2025, 6, 1, 5)
    point = (1, 0, 1.0, 0.0, dst_gap_hour.replace(minute=59))
    late_points = [(1, 1, 0.0, 4.0, dst_gap_hour), (1, 2, None, 1.0, dst_gap_hour)]
    job = deliver(
        ErrorMonitor, [[point], [point, (1, 9, 1.0, 0.5, later_hour)], late_points]
    )
    assert sorted(job.result().collect()) == [
        (1, dst_gap_hour, 3, 6, 2, 4),
        (1, later_hour, 1, 0.25, 0.5, 0.5),
    ]


def test_late_reading_updates_subsequent_windows(deliver):
    ids_per_batch = [[1, 2, 5], [6, 7], [3]]
    batches = [
        [
            {"reading_id": reading_id, "link_id": 1, "website_visits": 10 * reading_id}
            for reading_id in ids
        ]
        for ids in ids_per_batch
    ]
    assert sorted(deliver(LinkWindows, batches, look_back=2).result().collect()) == [
        (3, 1, [10, 20], 30),
        (5, 1, [20, 30], 50),
        (6, 1, [30, 50], 60),
        (7, 1, [50, 60], 70),
    ]


def test_ledger_inserts_late_uploads_in_history_order(spark, deliver, tmp_path):
    bodies = {1: "5", 2: "6", 3: "5.0", 4: "+5", 5: "too,long", 6: "too,long"}
    lines = [
        (upload_id, *line)
        for upload_id, body in bodies.items()
        for line in enumerate(["size", body])
    ]
    create_small_dataframe(spark, lines, SCHEMAS["upload_lines"]).write.parquet(
        f"{tmp_path}/upload_lines.parquet"
    )
    batches = [
        [
            (upload_id, 1 + upload_id // 6, datetime(2025, 3, upload_id), None)
            for upload_id in ids
        ]
        for ids in ([6], [1, 3, 4], [2, 5])
    ]
    job = deliver(DatasetLedger, batches, data_dir=str(tmp_path))
    assert job.result().drop("digest").collect() == [(1, 4, 3, 4, 3)]
