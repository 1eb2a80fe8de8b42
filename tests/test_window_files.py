import pyarrow.parquet as pq

from ebbcast.plans.windows import prepare_training_windows


def test_window_values_are_written_without_dictionary_encoding_or_statistics(
    spark, tmp_path
):
    # Synthetic packet capture.
    columns = (
        "id as frame_no",
        "id / 10 as rel_time",
        "'TCP' as protocol",
        "int(60 + id % 50) as frame_length",
    )
    spark.range(300).selectExpr(*columns).write.parquet(f"{tmp_path}/packets.parquet")
    windows = (
        prepare_training_windows(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("pos")
        .collect()
    )
    assert [window.pos for window in windows] == list(range(128, 300))
    assert [window.x[-1][2] for window in windows[1:]] == [
        window.y for window in windows[:-1]
    ]
    for split_name in ("train", "validation", "test"):
        (parquet_file,) = (tmp_path / "out" / split_name).rglob("*.parquet")
        pos_metadata, _, x_metadata, _ = map(
            pq.read_metadata(parquet_file).row_group(0).column, range(4)
        )
        assert (
            pos_metadata.is_stats_set
            and not x_metadata.is_stats_set
            and not x_metadata.has_dictionary_page
        )
