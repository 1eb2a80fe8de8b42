import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from ebbcast.operators.forecast_table import ForecastTable
from ebbcast.sources.files import Folder, Journal
from ebbcast.sources.saved_table import Output, SavedTable, partition_by_id_range
from ebbcast.sources.scratch import shared_folder, stage, staging_scope
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_replace_supersedes_previous_version_without_deleting_it(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(3), "csv")
    table.replace(spark.range(5, 7).coalesce(1), "csv")
    assert (ids(table), original_df.count(), len(table.superseded_folders())) == (
        [5, 6],
        3,
        1,
    )
    assert next(Path(table.folders()[0]).glob("*.csv")).read_text() == "id\n5\n6\n"


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path), partition_by_id_range("id", 10))
    table.upsert(spark.range(30).selectExpr("id", "1 as value"), ["id"])
    failing_df = spark.range(40).selectExpr(
        "id", "if(id = 39, raise_error('stopped'), 2) as value"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.upsert(failing_df, ["id"])
    assert sorted(table.read().collect()) == [(row_id, 1) for row_id in range(30)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path), partition_by_id_range("id", 3))
    table.upsert(spark.range(60).selectExpr("id", "'old' as age"), ["id"])
    original_dirs = set(table.folders())
    table.upsert(spark.range(58, 62).selectExpr("id", "'new' as age"), ["id"])
    assert len(original_dirs & set(table.folders())) == 19
    assert sorted(table.read().collect()) == [
        (row_id, "old" if row_id < 58 else "new") for row_id in range(62)
    ]


def test_batch_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact()
    table.append(spark.range(1, 2), 1)
    assert (ids(table), len(table.folders())) == ([0, 1], 1)


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    assert journal.add({"who": "first"}) == 1
    with pytest.raises(FileExistsError):
        journal.add({"who": "second"}, 1)
    assert (journal.numbers(), journal.latest()) == ([1], {"who": "first"})


def test_upsert_keeps_latest_forecast_regardless_of_batch_order(spark, tmp_path):
    earlier = datetime(2025, 3, 1, 1)
    later = datetime(2025, 3, 1, 2)
    batches = [
        [
            (1, 0, 0.5, 0.9, earlier),
            (1, 1, 0.5, math.inf, later),
            (1, 2, 0.5, None, later),
        ],
        [
            (1, 0, None, 0.1, later),
            (1, 1, 0.1, math.nan, later),
            (1, 2, None, -1.0, later),
            (5000, 0, 0.0, 0.0, earlier),
        ],
    ]
    for name, ordered_batches in {
        "forward": batches,
        "backward": [*batches[::-1], batches[1]],
    }.items():
        table = ForecastTable(Output(spark, f"{tmp_path}/{name}"))
        for batch in ordered_batches:
            table.upsert(
                create_small_dataframe(spark, batch, SCHEMAS["forecast_points"])
            )
        assert repr(sorted(map(tuple, table.read().collect()))) == repr(batches[1])


def test_staged_tables_stay_in_shared_folder_until_scope_exits(spark):
    with staging_scope() as retain:
        retained_df = retain(stage(spark.range(3)))
        staged_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            urlparse(shared_folder(spark)).path
        )
    assert not staged_file.exists() and retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_journal_relists_directory_only_after_another_writer_appends(
    spark, tmp_path, monkeypatch
):
    journal = Journal(spark, str(tmp_path))
    journal.add({"batch": 1})
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        for batch_id in range(2, 20):
            assert journal.add(
                {"batch": batch_id}
            ) == batch_id and journal.latest() == {"batch": batch_id}
    Journal(spark, str(tmp_path)).add({"batch": 20})
    assert journal.latest() == {"batch": 20}
    journal.add({"batch": 50}, 50)
    assert journal.next_number() == 51
