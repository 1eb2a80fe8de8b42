"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-archive cannot distinguish a record from one embedded in a payload. Tasks therefore only emit
*candidates*, each with the offset at which its successor would start, and a candidate is valid if it is reachable
from the start of the file. Pointer jumping follows the chain twice: within each byte range, to find every
candidate's exit offset, and then across ranges, in a logarithmic number of joins that carry only offsets.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbcast.functions.sql import aggregate
from ebbcast.limits import task_count
from ebbcast.llm.arrays import split_by_weight
from ebbcast.llm.warc_format import RECORD_END, GzipRange, PlainRange
from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage

RECORDS_SCHEMA = "file string, offset long, headers map<string, string>, payload binary"
CANDIDATES_SCHEMA = """
    file string, size long, start long, stop long, offsets array<long>, successors array<long>, exits array<long>"""

RECORD_ID_PREFIX = "urn:ebbcast:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 16
BATCH_BYTES = 2 << 20


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in upper-case Base32. Every ten hex digits convert to eight Base32 digits."""
    groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    b32hex_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    return translate(
        digits,
        b32hex_alphabet,
        base64.b32encode(base64.b32hexdecode(b32hex_alphabet)).decode(),
    )


def page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_archives``. Return null for any other id."""
    return regexp_extract(record_id, rf"^<{RECORD_ID_PREFIX}(-?\d+)>$", 1).try_cast(
        "long"
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the
    response record and the others get revisit records. Null html becomes an empty payload and a null URL becomes
    ``about:blank``. Duplicate rows are all written; rows with a null id are dropped. Spark commits the files, so a
    failed task leaves no partial output.
    """
    rows = pages.where("page_id is not null").select(
        "page_id",
        _escape_url(col("url")).alias("url"),
        expr("binary(nvl(html, '')) as payload"),
    )
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    eligible = rows.where(length("payload") >= min_revisit_bytes)
    duplicates = aggregate(
        eligible, ["content"], original="max(page_id)", copies="count(*)"
    ).where("copies > 1")
    with_originals = LookupTable.of(duplicates, ["content"]).join(
        rows, "left", rows_per_key="copies"
    )
    record = _format_record((date or datetime.now()).astimezone(timezone.utc))
    with_originals.select(record).write.text(
        path, compression="none", lineSep=RECORD_END.decode()
    )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read the ``file``, ``offset``, ``headers`` (lower-case keys) and ``payload`` of each valid record under ``path``.

    Files may be uncompressed or gzipped per record; tasks open them through PyArrow's file systems. An empty file
    has no records. If the record chain breaks before the end of a file, the read fails, or with ``strict=False``
    returns the records before the break.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path as file", "length as size")
    )
    files = files.where("size > 0").withColumn(
        "ranges", expr(f"(size - 1) div {range_bytes} + 1")
    )
    range_count, max_ranges = files.selectExpr(
        "nvl(sum(ranges), 0)", "nvl(max(ranges), 1)"
    ).first()
    partition_count = task_count(spark, range_count, 1, RANGES_PER_TASK)
    ranges = files.selectExpr(
        "file", "size", f"explode(sequence(0L, size - 1, {range_bytes}L)) as start"
    )
    ranges = ranges.withColumn("stop", expr(f"least(start + {range_bytes}, size)"))
    candidates = stage(
        ranges.repartition(partition_count).mapInArrow(
            _scan_candidates, CANDIDATES_SCHEMA
        )
    )
    entries = _find_entry_offsets(candidates, max_ranges).withColumn(
        "start", expr(f"entry - entry % {range_bytes}")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    reachable_ranges = (
        candidates.drop("exits")
        .join(entries, ["file", "start"])
        .repartition(partition_count)
    )
    return reachable_ranges.mapInArrow(
        lambda batches: _extract_records(batches, schema, strict), RECORDS_SCHEMA
    )


def _escape_url(url: Column) -> Column:
    """Percent-encode whitespace that would terminate a header line or be trimmed from it."""
    escaped = coalesce(url, lit("about:blank"))
    for character in "\r\n\t ":
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
    return escaped


def _format_record(date: datetime) -> Column:
    """Serialise a record without its trailing terminator. Null lines are omitted."""
    is_revisit = expr("nvl(original != page_id, false)")
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    block = concat(format_string(http_header, length("payload")), body)
    return concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        when(is_revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        format_string(f"WARC-Record-ID: <{RECORD_ID_PREFIX}%s>", "page_id"),
        lit(f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}"),
        concat(lit("WARC-Target-URI: "), "url"),
        concat(lit("WARC-Payload-Digest: sha1:"), payload_digest(col("payload"))),
        when(is_revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        when(
            is_revisit,
            format_string(f"WARC-Refers-To: <{RECORD_ID_PREFIX}%s>", "original"),
        ),
        lit("Content-Type: application/http;msgtype=response"),
        format_string("Content-Length: %d\r\n", octet_length(block)),
        block,
    )


def _find_entry_offsets(candidates: DataFrame, max_ranges: int) -> DataFrame:
    """Find the offsets at which each file's chain of valid records enters a byte range."""
    nodes = candidates.selectExpr(
        "file", "size", "inline(arrays_zip(offsets, exits)) as (offset, exit)"
    )
    starts = candidates.where("start = 0").selectExpr("file", "0L as offset")
    targets = candidates.selectExpr(
        "file", "explode(array_distinct(exits)) as offset"
    ).unionByName(starts)
    entries = nodes.join(targets, ["file", "offset"], "semi").selectExpr(
        "*", "exit as jump", "offset = 0 as reached"
    )
    for _ in range(max(max_ranges - 2, 0).bit_length()):
        entries = stage(entries)
        # Propagate reachability to the jump target of each reached entry, then double every jump's length.
        reached_targets = entries.where("reached").selectExpr(
            "file", "jump as offset", "true as landed"
        )
        next_hops = entries.selectExpr("file", "offset as jump", "jump as further")
        entries = (
            entries.join(reached_targets, ["file", "offset"], "left")
            .join(next_hops, ["file", "jump"], "left")
            .selectExpr(
                "file",
                "size",
                "offset",
                "exit",
                "further as jump",
                "nvl(landed, reached) as reached",
            )
        )
    exits = entries.where("reached and exit < size").selectExpr(
        "file", "exit as offset"
    )
    return exits.unionByName(starts).withColumnRenamed("offset", "entry")


@contextmanager
def _open_range(row: dict) -> Iterator[PlainRange]:
    file_system, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", row["file"]))
    with file_system.open_input_file(path) as file:
        reader_class = (
            GzipRange
            if file.read(len(GzipRange.magic)) == GzipRange.magic
            else PlainRange
        )
        yield reader_class(file, row["start"], row["stop"])


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own index if the chain exits the range or breaks."""
    return np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_range(row) as archive:
            offsets, successors = (
                np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T.copy()
            )
        chain_ends = _successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            chain_ends = chain_ends[chain_ends]
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[chain_ends],
        }
        yield pa.RecordBatch.from_pylist([row | candidates])


def _extract_records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        offsets, successors = (
            np.array(row[name], np.int64) for name in ("offsets", "successors")
        )
        reached = offsets == row["entry"]
        jump = _successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            reached[jump[reached]] = True
            jump = jump[jump]
        offsets = offsets[reached]
        successors = successors[reached]
        end = successors.max(initial=row["entry"])
        if strict and end < row["stop"]:
            raise ValueError(f"{row['file']} has no whole WARC record at offset {end}")
        with _open_range(row) as archive:
            for chunk in split_by_weight(successors - offsets, BATCH_BYTES):
                records = list(
                    map(
                        archive.record,
                        offsets[chunk].tolist(),
                        successors[chunk].tolist(),
                    )
                )
                headers, payloads = zip(
                    *((record.headers, record.payload) for record in records)
                )
                yield pa.record_batch(
                    [[row["file"]] * len(records), offsets[chunk], headers, payloads],
                    schema=schema,
                )
