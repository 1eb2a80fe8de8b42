"""Check that physical plans read only the required data and keep every series distributed across tasks."""

import re

import pytest

from ebbcast.limits import MAX_GROUP_ROWS
from ebbcast.plans import cleaning, evaluation, scoring, stages, windows


@pytest.fixture
def plan_of(spark, tables, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(job):
        job(spark, tables).explain()
        return capsys.readouterr().out

    return explain


def test_projection_reads_two_columns_without_shuffle(plan_of):
    plan = plan_of(stages.time_features)
    assert (
        "ReadSchema: struct<reading_id:bigint,reading_time:string>" in plan
        and "Exchange" not in plan
    )


def test_cleaning_small_sources_uses_single_shuffle(plan_of):
    plan = plan_of(cleaning.clean_per_source)
    assert (
        plan.count("Exchange") == 1
        and "PushedFilters: [IsNotNull(src_addr)]" in plan
        and "info" not in plan
    )


def test_large_runs_are_excluded_before_shuffle_by_run_id(plan_of, configure):
    configure({MAX_GROUP_ROWS: 100})
    plan = plan_of(evaluation.error_box_stats)
    assert plan.count("Window [") == 1
    assert re.search(
        r"Window \[.*?Exchange hashpartitioning\(run_id.*?LeftAnti", plan, re.DOTALL
    )


def test_single_series_is_indexed_without_window_function(plan_of):
    plan = plan_of(windows.row_position)
    assert "Window" not in plan and "SinglePartition" not in plan


def test_sliding_windows_are_sliced_after_last_shuffle(plan_of):
    plan = plan_of(windows.sliding_windows_per_source)
    assert plan.rindex("slice(") < plan.index("Exchange")


def test_scoring_uses_one_shuffle_and_one_python_udf_stage(plan_of):
    plan = plan_of(scoring.predict_windows)
    assert (plan.count(" Exchange "), plan.count("EvalPython")) == (
        1,
        1,
    ) and "SinglePartition" not in plan
