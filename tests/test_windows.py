from collections import Counter

import pytest

from ebbcast.operators.groups import Groups
from ebbcast.operators.window_table import WindowTable
from ebbcast.operators.windows import (
    BLOCK_ROWS,
    Windowing,
    index_series_of_any_length,
    get_latest_steps,
    build_sliding_windows,
)
from ebbcast.sources.saved_table import Output, SavedTable
from ebbcast.sources.tables import create_small_dataframe

READINGS_SCHEMA = "link bigint, id bigint, visits bigint"


@pytest.mark.parametrize("look_back", [1, 128, BLOCK_ROWS + 6])
def test_windows_cross_block_boundaries_but_not_series_boundaries(spark, look_back):
    lengths = {
        "long": 3 * BLOCK_ROWS + 1,
        "even": 2 * BLOCK_ROWS,
        "one": look_back + 1,
        "none": look_back,
    }
    series = {
        name: [pos * len(name) for pos in range(length)]
        for name, length in lengths.items()
    }
    rows = [
        (name, pos, value)
        for name, values in series.items()
        for pos, value in enumerate(values)
    ]
    df = create_small_dataframe(spark, rows, "name string, pos bigint, value int")
    actual = (
        build_sliding_windows(df, ["name"], "value", look_back, len(rows))
        .toArrow()
        .to_pylist()
    )
    expected = [
        (*row, series[row[0]][row[1] - look_back : row[1]])
        for row in rows
        if row[1] >= look_back
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_windows_preserve_null_positions(spark):
    df = create_small_dataframe(
        spark, enumerate([10, None, 30, 40]), "pos bigint, value int"
    )
    assert sorted(build_sliding_windows(df, [], "value", 2, 4).collect()) == [
        (2, 30, [10, None]),
        (3, 40, [None, 30]),
    ]


@pytest.mark.parametrize(
    "windows, sizes",
    [(3, (1, 1, 1)), (11, (7, 1, 3)), (94_144, (67_783, 7_532, 18_829))],
)
def test_split_sizes(windows, sizes):
    split = Windowing().split(128 + windows)
    assert tuple(map(len, split)) == sizes
    assert [*split.train, *split.validation, *split.test] == list(
        range(128, 128 + windows)
    )


def test_split_rejects_fewer_than_three_windows():
    with pytest.raises(ValueError, match="too short"):
        Windowing().split(130)


def test_per_series_split_matches_single_series_split(spark, any_group_size):
    windowing = Windowing(look_back=4)
    df = spark.range(1, 60).selectExpr(
        "id as length", "explode(sequence(1, id)) as step"
    )
    split_df = windowing.with_split_name(
        index_series_of_any_length(df, Groups.measure(df, ["length"]), ["step"])
    )
    expected = [
        (length, pos, split_name)
        for length in range(windowing.min_rows, 60)
        for split_name, span in windowing.split(length)._asdict().items()
        for pos in span
    ]
    assert sorted(split_df.select("length", "pos", "split_name").collect()) == expected


def test_latest_steps_are_ordered_oldest_first(spark):
    df = create_small_dataframe(
        spark,
        [(1, 5, 50), (1, 9, 90), (1, 2, 20), (1, 9, 90), (2, 1, 10)],
        READINGS_SCHEMA,
    )
    latest_steps_df = get_latest_steps(df, ["link"], "id", 3).selectExpr(
        "link", "steps.visits"
    )
    assert dict(latest_steps_df.collect()) == {1: [50, 90, 90], 2: [10]}


def reference_windows(readings):
    for link_id in {reading[0] for reading in readings}:
        series = sorted(
            {
                (reading_id, visits)
                for key, reading_id, visits in readings
                if key == link_id and visits is not None
            }
        )
        for pos in range(3, len(series)):
            yield series[pos][0], link_id, [
                visits for _, visits in series[pos - 3 : pos]
            ], series[pos][1]


def test_incremental_merge_matches_full_rebuild(spark, tmp_path, any_group_size):
    first_batch = [(1, 10 * step, step) for step in range(1, 41)] + [
        (2, 10 * step + 1, 0) for step in range(8)
    ]
    late_batch = [
        (1, 5, 99),
        (1, 205, 99),
        (1, 3_000_000, 7),
        (1, 206, None),
        (2, 35, 0),
        (3, 2, 1),
        first_batch[4],
    ]
    table = WindowTable(
        Output(spark, str(tmp_path)), "link", "id", "visits", look_back=3
    )
    for batch in (first_batch, late_batch, late_batch):
        table.merge(create_small_dataframe(spark, batch, READINGS_SCHEMA))
    merged = table.changes_since(1).collect()
    assert sorted(row[:4] for row in merged) == sorted(
        reference_windows(first_batch + late_batch)
    )
    assert sorted(row.id for row in merged if row.merge_action == "inserted") == [
        30,
        35,
        205,
        3_000_000,
    ]
    assert sorted(row.id for row in merged if row.merge_action == "updated") == [
        210,
        220,
        230,
    ]
    assert table.version() == 2


def test_retry_completes_merge_interrupted_between_writes(spark, tmp_path, monkeypatch):
    first_batch = [(1, step, step) for step in range(0, 12, 2)]
    second_batch = [(1, 7, 70), (1, 20, 200)]
    table = WindowTable(
        Output(spark, str(tmp_path)), "link", "id", "visits", look_back=3
    )
    table.merge(create_small_dataframe(spark, first_batch, READINGS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SavedTable, "append", None)
        table.merge(create_small_dataframe(spark, second_batch, READINGS_SCHEMA))
    table.merge(create_small_dataframe(spark, second_batch, READINGS_SCHEMA))
    merged = table.changes_since(1).collect()
    assert sorted(row[:4] for row in merged) == sorted(
        reference_windows(first_batch + second_batch)
    )
    assert Counter(row.merge_action for row in merged) == {
        "kept": 1,
        "inserted": 2,
        "updated": 2,
    }
