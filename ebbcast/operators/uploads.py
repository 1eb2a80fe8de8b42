"""Validation, type inference, parsing and digests for uploaded CSV files stored as a table of raw lines.

All files are processed together, each with its own header. A file consists of an upload's non-empty lines in
``line_no`` order; the first is the header, and every line is one record.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.functions.csv_text import (
    cell_text_sql,
    double_sql,
    field_count_sql,
    split_fields_sql,
    type_flag_sql,
    inferred_type_sql,
    long_sql,
    unquote_sql,
)
from ebbcast.functions.digests import canonical_cell_sql, hash_sum_sql, table_digest_sql
from ebbcast.functions.sql import aggregate, sql_strings
from ebbcast.limits import task_count
from ebbcast.operators.groups import Groups
from ebbcast.operators.joins import build_id_range_filter
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import repartition_small_scan

_PARSERS = {"long": long_sql, "double": double_sql, "string": str}

# Selected lines are partitioned in ranges of this many line numbers, so a short file is aggregated by a single task.
RUN_LINES = 1024

# Bounds on the number of cells parsed per task.
MIN_TASK_CELLS, MAX_TASK_CELLS = 10_000, 8_000_000


def _with_field_count(lines_df: DataFrame) -> DataFrame:
    """Add each line's field count as ``width``, which is null if its quoting is invalid."""
    return lines_df.selectExpr("*", f"{field_count_sql('line_text')} as width")


def _drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where("octet_length(line_text) > 0").select(
        "upload_id", "line_no", "line_text"
    )


def _count_line_patterns(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by their field type flags (``forms``), which give both field counts and types."""
    texts_expr = (
        f"transform({split_fields_sql('line_text')}, field -> {cell_text_sql('field')})"
    )
    flagged_df = lines_df.selectExpr(
        "*", f"transform({texts_expr}, text -> {type_flag_sql('text')}) as forms"
    )
    first_line_aggs = {
        "line_no": "min(line_no)",
        "line_text": "min_by(line_text, line_no)",
    }
    return aggregate(
        flagged_df, ["upload_id", "forms"], lines="count(*)", **first_line_aggs
    )


def _infer_column_types(patterns_df: DataFrame) -> DataFrame:
    """Return the ``types`` and ``value_counts`` arrays for each file, excluding the header from the counts."""
    row_count_expr = (
        "lines - int(line_no = min(line_no) over (partition by upload_id)) as row_count"
    )
    columns_df = aggregate(
        patterns_df.selectExpr("upload_id", "forms", row_count_expr).selectExpr(
            "*", "posexplode(forms) as (place, form)"
        ),
        ["upload_id", "place"],
        type=inferred_type_sql("if(row_count > 0, form, null)"),
        value_count="sum(if(form is null, 0, row_count))",
    )
    schemas_df = aggregate(
        columns_df,
        ["upload_id"],
        found="sort_array(collect_list(struct(place, type, value_count)))",
    )
    return schemas_df.selectExpr(
        "upload_id", "found.type as types", "found.value_count as value_counts"
    )


def _summarize_files(field_counts_df: DataFrame) -> DataFrame:
    """Return each file's header and size, given rows that each count the ``lines`` of one ``width``.

    Headers are joined in afterwards, because aggregating a string column makes Spark sort all the lines.
    """
    readable_expr = "count(width) = count(*) and max(width) = min_by(width, line_no)"
    sizes_df = aggregate(
        field_counts_df,
        ["upload_id"],
        line_no="min(line_no)",
        row_count="sum(lines) - 1",
        readable=readable_expr,
    )
    sizes_df = stage(sizes_df)
    join_keys = ["upload_id", "line_no"]
    first_lines_df = sizes_df.join(
        field_counts_df.select(*join_keys, "line_text").where(
            build_id_range_filter(sizes_df, "line_no")
        ),
        join_keys,
        "left",
    )
    header_expr = (
        f"transform({split_fields_sql('line_text')}, field -> {unquote_sql('field')})"
    )
    # Deduplicate, since a line may have been delivered twice.
    return aggregate(
        first_lines_df, sizes_df.columns, line_text="min(line_text)"
    ).selectExpr(
        "upload_id",
        "line_no as header_line",
        f"{header_expr} as header",
        "row_count",
        "readable",
    )


def validate_files(uploads_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Classify each upload as 'empty', 'malformed' or 'readable', and report its first bad line.

    A line is bad if its quoting is invalid or it has more fields than the header, and short if it has fewer.
    Lines are pre-aggregated to one count per file and field count before the shuffle.
    """
    field_counts_df = (
        aggregate(
            _with_field_count(_drop_empty_lines(lines_df)),
            ["upload_id", "width"],
            lines="count(*)",
            first_line="min(line_no)",
        )
        .selectExpr(
            "*",
            "first(width) over (partition by upload_id order by first_line) as column_count",
        )
        .selectExpr("*", "coalesce(width > column_count, true) as bad")
    )
    files_df = aggregate(
        field_counts_df,
        ["upload_id", "column_count"],
        verdict="if(bool_or(bad), 'malformed', 'readable')",
        row_count="sum(lines) - 1",
        bad_lines="sum(if(bad, lines, 0))",
        short_lines="sum(if(width < column_count, lines, 0))",
        first_bad_line="min(if(bad, first_line, null))",
    )
    return (
        uploads_df.join(files_df, "upload_id", "left")
        .select(
            "upload_id",
            "verdict",
            "column_count",
            "row_count",
            "bad_lines",
            "short_lines",
            "first_bad_line",
        )
        .fillna({"verdict": "empty", "row_count": 0, "bad_lines": 0, "short_lines": 0})
    )


@dataclass(frozen=True)
class UploadedFiles:
    """A selection of uploaded files, with methods to filter and parse them.

    ``files`` has one row per upload: ``upload_id``, ``dataset_id``, ``received_at``, ``header_line``, the column
    names in ``header``, ``row_count`` and ``readable``. ``dealt`` is true if ``lines`` is already evenly partitioned.
    """

    files: DataFrame
    lines: DataFrame
    groups: Groups
    dealt: bool = False

    @classmethod
    def scan(cls, uploads_df: DataFrame, lines_df: DataFrame) -> UploadedFiles:
        """Compute the metadata of every upload in one pass over the lines."""
        lines_df = _drop_empty_lines(lines_df)
        return cls._catalogued(
            uploads_df,
            lines_df,
            _summarize_files(_with_field_count(lines_df).selectExpr("*", "1 as lines")),
        )

    @classmethod
    def scan_typed(cls, uploads_df: DataFrame, lines_df: DataFrame) -> UploadedFiles:
        """Like ``scan``, but also infer column types in the same pass, for jobs that need them for every file."""
        lines_df = _drop_empty_lines(lines_df)
        patterns_df = stage(_count_line_patterns(repartition_small_scan(lines_df)))
        summary_df = _summarize_files(
            patterns_df.selectExpr("*", "array_size(forms) as width")
        )
        return cls._catalogued(
            uploads_df,
            lines_df,
            summary_df.join(_infer_column_types(patterns_df), "upload_id", "left"),
        )

    @classmethod
    def _catalogued(
        cls, uploads_df: DataFrame, lines_df: DataFrame, summary_df: DataFrame
    ) -> UploadedFiles:
        joined_df = uploads_df.select("upload_id", "dataset_id", "received_at").join(
            summary_df, "upload_id", "full"
        )
        metadata_df = stage(joined_df.fillna({"readable": False, "row_count": 0}))
        # Size files by cell count. Include the lines of unknown uploads, since joins still have to process them.
        sizes_df = metadata_df.selectExpr(
            "upload_id", "row_count * coalesce(array_size(header), 1) as row_count"
        )
        return cls(
            metadata_df.where("dataset_id is not null"),
            lines_df,
            Groups.of_sizes(sizes_df, ["upload_id"]),
        )

    def where(self, condition: Column | str) -> UploadedFiles:
        return replace(self, files=self.files.where(condition))

    def among(self, upload_ids_df: DataFrame) -> UploadedFiles:
        return self._narrowed(self.files.join(upload_ids_df, "upload_id", "left_semi"))

    def readable(self) -> UploadedFiles:
        return self.where("readable")

    def unreadable(self) -> DataFrame:
        """Return the unreadable uploads, with the reason in ``verdict``."""
        return self.files.where("not readable").selectExpr(
            "upload_id",
            "dataset_id",
            "if(header_line is null, 'empty', 'malformed') as verdict",
        )

    def latest(self) -> UploadedFiles:
        """Select the latest readable file of each dataset, ordered by ``received_at`` and then ``upload_id``."""
        latest_expr = f"max_by(struct({', '.join(self.files.columns)}), struct(received_at, upload_id))"
        latest_df = aggregate(self.readable().files, ["dataset_id"], file=latest_expr)
        return self._narrowed(latest_df.select("file.*"))

    def records(self, *file_columns: str) -> DataFrame:
        """Return the lines after each header, with their raw ``fields`` and the given columns of ``files``."""
        headers_df = self.files.select("upload_id", "header_line", *file_columns)
        # If no file is large, partitioning by file also avoids downstream shuffles.
        lines_df = (
            self._even_lines()
            if self.groups.large
            else repartition_small_scan(self.lines, "upload_id")
        )
        data_lines_df = self.groups.join(lines_df, headers_df).where(
            "line_no > header_line"
        )
        return data_lines_df.selectExpr(
            "*", f"{split_fields_sql('line_text')} as fields"
        )

    def columns(self) -> DataFrame:
        """Return one row per column of each readable file, with its inferred type and ``null_count``."""
        columns_df = self._with_types().selectExpr(
            "*", "posexplode(header) as (place, column_name)"
        )
        return columns_df.selectExpr(
            "upload_id",
            "place + 1 as column_no",
            "column_name",
            "types[place] as column_type",
            "row_count - value_counts[place] as null_count",
        )

    def typed(self) -> UploadedFiles:
        """Return the readable files, with ``types`` and ``value_counts`` arrays aligned with each header."""
        return (
            self.readable()
            if self._is_typed
            else replace(self, files=stage(self._with_types()))
        )

    def digests(self) -> DataFrame:
        """Return one row per typed file, with an order-sensitive ``digest`` of its header and row values.

        The digest ignores quoting, empty lines, line numbers and the formatting of numbers and missing values.
        """
        texts_expr = f"transform({split_fields_sql('line_text')}, field -> {cell_text_sql('field')})"
        cells_expr = f"zip_with({texts_expr}, types, (text, type) -> {canonical_cell_sql('text', 'type')})"
        indexed_df = self.groups.apply(
            self.records("types"),
            lambda df, steps: steps.with_position(df, ["line_no"]),
            lambda df, _: df.selectExpr(
                "upload_id", "line_no", f"array_join({cells_expr}, ',') as content"
            ),
        )
        hashed_df = indexed_df.selectExpr(
            "upload_id", "sha2(pos || ',' || content, 256) as row_hash"
        )
        hash_sums_df = aggregate(
            hashed_df, ["upload_id"], hash_sum=hash_sum_sql("row_hash")
        )
        digest_expr = table_digest_sql("header", "row_count", "hash_sum")
        return self.files.join(hash_sums_df, "upload_id", "left").selectExpr(
            "upload_id",
            "dataset_id",
            "received_at",
            "row_count",
            f"{digest_expr} as digest",
        )

    def load(self, layout: Mapping[str, tuple[str, str]]) -> DataFrame:
        """Parse every file whose header matches the keys of ``layout``, ignoring ASCII case, into typed columns.

        ``layout`` maps each header field to a column name and type. A line's ``outcome`` is 'malformed', 'bad_number'
        or 'loaded'. Loaded lines have values, padded with nulls if short; rejected lines keep ``line_text``.
        """
        header_patterns = sql_strings(rf"\A(?i)\Q{field}\E\z" for field in layout)
        matching_files = self.where(
            f"forall(zip_with(header, {header_patterns}, (name, form) -> name rlike form), same -> same)"
        )
        parse_exprs = {
            name: _PARSERS[data_type](name) for name, data_type in layout.values()
        }
        text_exprs = (
            f"{cell_text_sql(f'get(fields, {index})')} as {name}"
            for index, name in enumerate(parse_exprs)
        )
        parse_failed_expr = " or ".join(
            f"({name} is not null and {expr} is null)"
            for name, expr in parse_exprs.items()
        )
        outcome_expr = f"""case
            when fields is null or size(fields) > {len(layout)} then 'malformed'
            when {parse_failed_expr} then 'bad_number'
            else 'loaded' end"""
        validated_df = (
            matching_files.records()
            .selectExpr("*", *text_exprs)
            .selectExpr("*", f"{outcome_expr} as outcome")
        )
        typed_exprs = (
            f"if(outcome = 'loaded', {expr}, null) as {name}"
            for name, expr in parse_exprs.items()
        )
        rejected_text_expr = "if(outcome = 'loaded', null, line_text) as line_text"
        return validated_df.selectExpr(
            "upload_id", "line_no", "outcome", *typed_exprs, rejected_text_expr
        )

    def _narrowed(self, files_df: DataFrame) -> UploadedFiles:
        """Stage the given files and their lines, so later passes skip the other files and avoid a shuffle."""
        files_df = stage(files_df)
        lines_df = self.groups.join(
            self.lines, files_df.select("upload_id"), "left_semi"
        )
        num_partitions = task_count(
            lines_df.sparkSession, self.groups.row_count, MIN_TASK_CELLS, MAX_TASK_CELLS
        )
        repartitioned_df = lines_df.repartition(
            num_partitions, "upload_id", F.expr(f"line_no div {RUN_LINES}")
        )
        return replace(self, files=files_df, lines=stage(repartitioned_df), dealt=True)

    def _even_lines(self) -> DataFrame:
        return self.lines if self.dealt else repartition_small_scan(self.lines)

    def _with_types(self) -> DataFrame:
        files_df = self.readable().files
        return (
            files_df
            if self._is_typed
            else files_df.join(
                _infer_column_types(_count_line_patterns(self._even_lines())),
                "upload_id",
            )
        )

    @property
    def _is_typed(self) -> bool:
        return "types" in self.files.columns
