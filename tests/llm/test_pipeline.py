import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ebbcast.llm import jobs
from ebbcast.llm.chat import format_windows
from ebbcast.llm.corpus import ARROW_BATCH_BYTES, read_corpus
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(99, 20)


@pytest.fixture
def folder(spark, tmp_path):
    create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_applies_and_output_is_clean(spark, folder):
    # The email address is synthetic test data.
    dirty_rows = [
        (10, "1234 5678", "xx", "a"),
        (11, generate_text(6, 90) + " tail", "xx", "a"),
        (12, f"{generate_text(12, 40)} {BENCHMARK_ITEM.upper()}", "xx", "a"),
        (13, f"{generate_text(13, 40)} kim@mail.example.com", "xx", "b"),
    ]
    input_df = create_edge_case_documents(spark).unionByName(
        create_small_dataframe(spark, dirty_rows, DOCUMENTS_SCHEMA),
        allowMissingColumns=True,
    )
    docs, ids_by_stage = input_df, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, folder))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert ids_by_stage == [
        {None, 1, 5, 6, 11, 12, 13},
        {1, 5, 6, 12, 13},
        {1, 5, 6, 13},
        {1, 5, 6, 13},
        {1, 5, 6, 13},
    ]
    assert (
        docs.where("text like '%@%'").count()
        > 0
        == docs.where("text like '%kim@%'").count()
    )
    assert (
        docs.where("n_chars != length(text)").isEmpty()
        and not docs.where("doc_id = 5 and taken < 60000").isEmpty()
    )
    assert spark.conf.get(ARROW_BATCH_BYTES, None) is None


def test_language_filter_retains_unlabelled_corpus(spark, folder):
    unlabelled_df = create_edge_case_documents(spark).withColumn(
        "lang", lit(None).cast("string")
    )
    with pytest.warns(UserWarning, match="No language was learned"):
        filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, folder)
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 1, 1, 5, 6]


def test_empty_corpus_produces_empty_mix(spark, folder):
    create_edge_case_documents(spark).limit(0).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_sql_only_operators_avoid_python_udfs_and_cross_joins(spark, tables):
    windows_df = format_windows(read_corpus(spark, tables, "conversations"))
    for result_df in (
        jobs.mix_sources(spark, tables),
        jobs.pseudonymise_documents(spark, tables),
        windows_df,
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
