"""Every job with a DuckDB query of the same name must match that query's result exactly."""

from importlib import import_module

import pytest

from ebbcast.plans import stages, stages_sql
from tests.comparing import assert_matches_sql, run_sql

JOB_FAMILIES = (
    "profiling",
    "stages",
    "cleaning",
    "targets",
    "windows",
    "uploads",
    "datasets",
    "scoring",
    "evaluation",
)


def find_jobs_with_sql():
    for family in JOB_FAMILIES:
        statements = vars(import_module(f"ebbcast.plans.{family}_sql"))
        for name, job in vars(import_module(f"ebbcast.plans.{family}")).items():
            if callable(job) and name.upper() in statements:
                yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize("job, statement", list(find_jobs_with_sql()))
def test_job_matches_sql(spark, tables, job, statement, capsys):
    result_df = job(spark, tables)
    assert_matches_sql(result_df, statement, tables)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InArrow")
        if node in plan
    ]


def test_prune_columns_preserves_rows_and_column_order(spark, tables):
    decisions = run_sql(stages_sql.COLUMN_VERDICTS, tables).to_pylist()
    dropped = ", ".join(
        decision["column_name"] for decision in decisions if not decision["kept"]
    )
    assert_matches_sql(
        stages.prune_columns(spark, tables),
        f"select * exclude ({dropped}) from link_readings",
        tables,
    )
