import pytest

from ebbcast.llm import jobs, jobs_sql
from ebbcast.llm.__main__ import main
from ebbcast.llm.corpus import read_corpus
from ebbcast.sources.saved_table import Output
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.find_benchmark_passages,
        jobs.link_similar_documents,
        jobs.judge_quality,
        jobs.group_spellings,
    ],
)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(
        job(spark, tables), getattr(jobs_sql, job.__name__.upper()), tables
    )


def test_cli_archives_pages(spark, tables, tmp_path):
    main(
        [
            "archive_pages",
            tables,
            "--output",
            str(tmp_path),
            "--archives",
            f"{tmp_path}/archives",
        ]
    )
    assert_matches_sql(
        Output(spark, str(tmp_path)).table("result").read(),
        jobs_sql.ARCHIVE_PAGES,
        tables,
    )
    assert (
        next(tmp_path.glob("archives/part-*")).read_bytes().startswith(b"WARC/1.1\r\n")
    )


def test_fingerprints_uniquely_identify_distinct_texts(spark, tables):
    rows = (
        jobs.fingerprint_documents(spark, tables)
        .join(read_corpus(spark, tables), "doc_id")
        .collect()
    )
    assert (
        len({(row.text, row.fingerprint) for row in rows})
        == len({row.fingerprint for row in rows})
        < len(rows)
    )


def test_each_assistant_response_has_one_loss_span(spark, tables):
    responses_df = read_corpus(spark, tables, "conversations").where(
        "role = 'assistant' and text != ''"
    )
    assert (
        jobs.format_conversations(spark, tables)
        .selectExpr("sum(size(loss_spans))")
        .first()[0]
        == responses_df.count()
    )
