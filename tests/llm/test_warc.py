import base64
import gzip
import hashlib
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from ebbcast.llm import jobs, warc
from ebbcast.sources.tables import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: two\r\n lines\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


# Synthetic payloads that embed complete records, a header whose length points to a real record, and a gzipped record.
FORGED_RECORD = record(b"forged")
BLOCKS = [
    b"",
    FORGED_RECORD * 9,
    b"WARC/1.1\r\n" * 30,
    FORGED_RECORD[:-4],
    b"x" * 3000,
    gzip.compress(FORGED_RECORD),
    bytes(range(256)),
] * 3


@pytest.mark.parametrize("range_bytes", [97, 5000])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, range_bytes):
    uncompressed = [record(block) for block in BLOCKS]
    files = {
        "plain one.warc": uncompressed,
        "packed.warc.gz": [gzip.compress(data, 0) for data in uncompressed],
        "empty.warc": [],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(records))
    rows = warc.read_archives(spark, str(tmp_path), range_bytes).collect()
    assert len(rows) == 2 * len(BLOCKS) and {row.headers["x-note"] for row in rows} == {
        "two lines"
    }
    for name, records in files.items():
        actual = sorted(
            (row.offset, bytes(row.payload))
            for row in rows
            if row.file.endswith(name[-8:])
        )
        assert actual == list(
            zip(accumulate(map(len, records), initial=0), BLOCKS[: len(records)])
        )


def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(spark, tmp_path):
    # The third record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        record(b"a") + record(b"b" * 500) + record(FORGED_RECORD * 3)[:-9]
    )
    valid_df = warc.read_archives(spark, str(tmp_path), 300, strict=False)
    assert sorted(row.payload[:1] for row in valid_df.collect()) == [b"a", b"b"]
    with pytest.raises(PythonException, match="no whole WARC record"):
        warc.read_archives(spark, str(tmp_path), 300).collect()


@pytest.mark.parametrize("limits", ["default", "no_broadcasts"])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, request, limits
):
    if limits != "default":
        request.getfixturevalue(limits)
    htmls = [
        None,
        "",
        "<p>é€😀</p>",
        FORGED_RECORD.decode() * 2,
        "long " * 400_000,
        "\r\n\r\n",
        *["<p>same</p>"] * 30,
    ]
    pages = [
        (n, None if n % 2 else "http://a.example/\r\nContent-Length: 1", html)
        for n, html in enumerate(htmls, -1)
    ]
    pages_df = create_small_dataframe(
        spark, [*pages, (None, None, "no id")], PAGES_SCHEMA
    ).selectExpr("*", "0 as payload", "0 as copies")
    pages_df.repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert (
        sorted(map(tuple, jobs.archive_pages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_handles_small_payloads_duplicate_rows_and_empty_input(spark, tmp_path):
    pages_df = create_small_dataframe(
        spark,
        [(1, "u", "ab"), *[(2, "u", "ab")] * 2, (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages_df, f"{tmp_path}/some", min_revisit_bytes=3)
    warc.write_archives(pages_df.limit(0), f"{tmp_path}/none")
    record_types = [
        row.headers["warc-type"]
        for row in warc.read_archives(spark, f"{tmp_path}/some").collect()
    ]
    assert sorted(record_types) == ["response"] * 4 + ["revisit"]
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
