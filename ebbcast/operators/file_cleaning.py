"""Run all six automatic cleaning stages on a batch of uploaded files, treating each file independently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ebbcast.functions.csv_text import cell_text_sql
from ebbcast.functions.numbers import MEDIAN, QUARTILES, min_max_scale_sql
from ebbcast.functions.roles import TIME_KEYWORDS, contains_keyword_sql
from ebbcast.functions.sql import aggregate, sql_double, sql_string, sql_strings
from ebbcast.functions.times import CALENDAR_PARTS, calendar_sql, parse_time_sql
from ebbcast.operators.grouped_cleaning import with_first_outlier_step
from ebbcast.operators.groups import Groups, GroupSteps, LargeGroups
from ebbcast.operators.imputation import DEFAULT_NUMERIC_FILL, DEFAULT_TEXT_FILL
from ebbcast.operators.profiling import profile_cells, is_high_missing
from ebbcast.operators.pruning import PruningRules
from ebbcast.operators.targets import rank_targets, score_cells
from ebbcast.operators.uploads import UploadedFiles
from ebbcast.operators.windows import Windowing
from ebbcast.sources.scratch import stage

_COLUMN_KEYS = ["upload_id", "place"]

# Parse a cell's text as a finite number or a label, depending on its column type.
_TYPED_CELL = """struct(
    type in ('long', 'double') as is_number,
    if(type in ('long', 'double') and abs(double(text)) < double('inf'), double(text), null) as number,
    if(type = 'long', bigint(text), 0L) as whole,
    case type when 'string' then text when 'boolean' then string(boolean(text)) end as text)"""


@dataclass(frozen=True)
class FileCleaning:
    """Fitted cleaning state: typed ``rows``, keep/drop decisions for ``columns``, and pruning/imputation ``layouts``.

    ``small_width`` and ``large_width`` are the maximum number of retained numeric columns in a small and a large file.
    """

    uploaded: UploadedFiles
    columns: DataFrame
    rows: DataFrame
    layouts: DataFrame
    small_width: int
    large_width: int

    @classmethod
    def fit(
        cls, uploaded: UploadedFiles, rules: PruningRules = PruningRules()
    ) -> FileCleaning:
        cells_sql = f"zip_with(transform(fields, field -> {cell_text_sql('field')}), types, (text, type) -> {_TYPED_CELL})"
        records_df = uploaded.records("dataset_id", "types")
        typed_df = stage(
            records_df.selectExpr(
                "dataset_id", "upload_id", "line_no", f"{cells_sql} as cells"
            )
        )
        columns_df = stage(_build_column_decisions(typed_df, uploaded, rules))
        # A layout lists a file's retained columns and their fill values in feature order.
        layouts_df = aggregate(
            columns_df.where("kept"),
            ["upload_id"],
            layout="sort_array(collect_list(entry))",
        )
        widths_df = aggregate(
            columns_df, ["upload_id"], width="count_if(kept and entry.is_number)"
        )
        max_widths = dict(
            aggregate(
                uploaded.groups.with_is_large(widths_df),
                ["is_large"],
                width="max(width)",
            ).collect()
        )
        return cls(
            uploaded,
            columns_df,
            typed_df,
            layouts_df,
            small_width=max_widths.get(False, 0),
            large_width=max_widths.get(True, 0),
        )

    def features(self) -> DataFrame:
        """Return one row per retained line and feature.

        The output columns are ``dataset_id``, ``upload_id``, ``pos``, ``line_no``, ``feature_no``, ``feature_name``,
        ``is_calendar`` and ``scaled``.
        """

        def clean(df: DataFrame, steps: GroupSteps) -> DataFrame:
            inliers_df = (
                self._fenced(df, steps).where("failed_step is null").drop("failed_step")
            )
            return _scale_cells(steps.with_position(inliers_df, ["line_no"]), steps)

        return self.uploaded.groups.apply(self.rows, clean, self._filled)

    def report(self) -> DataFrame:
        """Return one row per header field: its keep/drop reason, outcome (``fate``), and null, row and label counts.

        An outlier row is attributed to the first column that fails the IQR check. Files without data rows are omitted.
        """
        cells_df = self.uploaded.groups.apply(
            self.rows, self._fenced, self._filled
        ).selectExpr(
            "upload_id",
            "failed_step is null as survives",
            "get(filter(cells, cell -> cell.number is not null), failed_step).place as failed_place",
            "inline(cells)",
        )
        column_stats_df = aggregate(
            cells_df,
            _COLUMN_KEYS,
            removed="count_if(failed_place = place)",
            labels="count(distinct if(survives and not is_time, text, null))",
            unparsed=f"count_if(survives and is_time and {parse_time_sql('text')} is null)",
        )
        outcome_sql = """case
            when not kept then 'pruned'
            when entry.is_number then 'numeric'
            when entry.is_time then if(unparsed = 0, 'expanded', 'unparsed_time')
            else 'coded' end"""
        return (
            self.columns.join(column_stats_df, _COLUMN_KEYS, "left")
            .join(
                self.uploaded.files.select("upload_id", "dataset_id", "value_counts"),
                "upload_id",
            )
            .withColumns(
                {
                    "fate": expr(outcome_sql),
                    "null_count": expr("row_count - value_counts[place]"),
                }
            )
            .withColumn("high_missing", col("kept") & is_high_missing())
            .selectExpr(
                *(
                    "dataset_id",
                    "upload_id",
                    "place + 1 as column_no",
                    "entry.column_name",
                    "reason",
                    "fate",
                ),
                "row_count as rows_loaded",
                "row_count - sum(nvl(removed, 0)) over (partition by upload_id) as rows_kept",
                "null_count",
                "high_missing",
                "if(fate = 'numeric', removed, null) as outliers_removed",
                "if(fate = 'coded', labels, null) as label_count",
            )
        )

    def _filled(self, df: DataFrame, file_groups: Groups) -> DataFrame:
        line_keys = ["dataset_id", "upload_id", "line_no"]
        values_df = df.selectExpr(
            *line_keys, "cells.number as numbers", "cells.text as texts"
        )
        imputed_df = file_groups.join(values_df, self.layouts).selectExpr(
            *line_keys,
            """transform(layout, entry -> struct(
                   entry.place, entry.column_name, entry.is_time,
                   coalesce(numbers[entry.place], entry.number) as number,
                   coalesce(texts[entry.place], entry.text) as text)) as cells""",
        )
        return imputed_df.withColumn("numbers", expr("array_compact(cells.number)"))

    def _fenced(self, df: DataFrame, steps: GroupSteps) -> DataFrame:
        # Each step rescans the large files, so a wide but small file must not increase their step count.
        width = self.large_width if isinstance(steps, LargeGroups) else self.small_width
        return with_first_outlier_step(
            df, steps, [f"get(numbers, {step})" for step in range(width)]
        ).drop("numbers")


@dataclass(frozen=True)
class CleanFiles:
    """The materialized output of ``FileCleaning.features`` (``cells``) and the tables derived from it."""

    uploaded: UploadedFiles
    cells: DataFrame

    @classmethod
    def of(
        cls, uploaded: UploadedFiles, rules: PruningRules = PruningRules()
    ) -> CleanFiles:
        return cls(uploaded, stage(FileCleaning.fit(uploaded, rules).features()))

    def vectors(self) -> DataFrame:
        """Return one row per file and ``pos``, with its feature vector in the ``scaled`` array."""
        vector_sql = "sort_array(collect_list(struct(feature_no, scaled))).scaled"
        return aggregate(self.cells, ["upload_id", "pos"], scaled=vector_sql)

    def summary(self) -> DataFrame:
        """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each file's features."""
        keys = ["upload_id", "feature_no"]
        values_df = self.cells.withColumnRenamed("scaled", "number")
        stats_df = aggregate(
            values_df,
            [*keys, "dataset_id", "feature_name"],
            value_count="count(number)",
            mean_value="avg(number)",
            std_value="stddev_samp(number)",
            min_value="min(number)",
            max_value="max(number)",
        )
        quartiles_df = self.uploaded.groups.quantiles(
            values_df.select(*keys, "number"), keys, QUARTILES
        )
        quartile_exprs = (
            f"quantiles[{index}] as q{index + 1}" for index in range(len(QUARTILES))
        )
        return stats_df.join(quartiles_df, keys).selectExpr(
            *stats_df.columns[:-1], *quartile_exprs, "max_value"
        )

    def ranking(self) -> DataFrame:
        """Return the ``score`` and ``rank_no`` of each file's candidate targets, excluding calendar features."""
        candidates_df = self.cells.where("not is_calendar").selectExpr(
            "upload_id",
            "feature_no as column_no",
            "feature_name as column_name",
            "scaled as number",
            "0L as whole",
        )
        ranked_df = rank_targets(
            score_cells(candidates_df, ["upload_id"]), ["upload_id"]
        )
        return ranked_df.selectExpr(
            "upload_id", "column_no as feature_no", "score", "rank_no"
        )

    def outlines(self, windowing: Windowing) -> DataFrame:
        """Return one row per file with its features, target, window count and whether it is usable for training."""
        targets_df = (
            self.ranking()
            .where("rank_no = 1")
            .selectExpr("upload_id", "feature_no - 1 as target_no")
        )
        names_sql = "sort_array(collect_list(if(pos = 0, struct(feature_no, feature_name), null))).feature_name"
        boundary_cells_df = self.cells.where("pos = 0 or feature_no = 1")
        shapes_df = aggregate(
            boundary_cells_df,
            ["upload_id"],
            series_rows="max(pos) + 1",
            feature_names=names_sql,
        )
        return (
            self.uploaded.files.select("dataset_id", "upload_id")
            .join(shapes_df.join(targets_df, "upload_id"), "upload_id", "left")
            .selectExpr(
                "*",
                "feature_names[target_no] as target_name",
                f"greatest(series_rows - {windowing.look_back}, 0L) as window_count",
                f"""case when target_no is null then 'no_target'
                         when series_rows < {windowing.min_rows} then 'too_short'
                         else 'trained' end as outcome""",
            )
        )


def _build_column_decisions(
    df: DataFrame, uploaded: UploadedFiles, rules: PruningRules
) -> DataFrame:
    """Return one row per column of each non-empty file, with its ``kept`` flag, ``reason`` and layout ``entry``."""
    cells_df = df.selectExpr(
        "upload_id", "posexplode(cells) as (place, cell)"
    ).selectExpr(*_COLUMN_KEYS, "cell.*")
    numeric_df = cells_df.where("is_number")
    names_df = uploaded.files.selectExpr(
        "upload_id", "posexplode(header) as (place, column_name)"
    )
    profile_df = profile_cells(
        numeric_df, cells_df.where("not is_number"), _COLUMN_KEYS, with_labels=True
    ).join(names_df, _COLUMN_KEYS)
    decisions_df = rules.judge(profile_df).join(
        uploaded.groups.quantiles(numeric_df, _COLUMN_KEYS, MEDIAN),
        _COLUMN_KEYS,
        "left",
    )
    entry_sql = f"""struct(
        column_kind = 'text' and {contains_keyword_sql("column_name", TIME_KEYWORDS)} as is_time,
        place,
        column_name,
        column_kind = 'numeric' as is_number,
        if(column_kind = 'numeric', coalesce(quantiles[0], {sql_double(DEFAULT_NUMERIC_FILL)}), null) as number,
        if(column_kind = 'text', coalesce(commonest, {sql_string(DEFAULT_TEXT_FILL)}), null) as text)"""
    return decisions_df.selectExpr(
        *_COLUMN_KEYS, "row_count", "reason", "kept", f"{entry_sql} as entry"
    )


def _scale_cells(inliers_df: DataFrame, steps: GroupSteps) -> DataFrame:
    """Explode to one row per cell, expand timestamps into calendar features, encode labels and min-max scale."""
    line_keys = ["dataset_id", "upload_id", "pos", "line_no"]
    cells_df = inliers_df.selectExpr(
        *line_keys, "posexplode_outer(cells) as (column_no, cell)"
    ).selectExpr(
        *line_keys,
        "column_no",
        "cell.column_name",
        "cell.is_time",
        "cell.number",
        "if(cell.is_time, null, cell.text) as label",
        f"if(cell.is_time, {parse_time_sql('cell.text')}, null) as time",
    )
    column_steps = steps.within("column_no")
    cells_df = column_steps.with_code(cells_df, "code", "label")
    cells_df = column_steps.with_totals(
        cells_df, unparsed=expr("count_if(is_time and time is null)")
    ).where("unparsed = 0")

    calendar_array_sql = (
        f"cast(array({', '.join(calendar_sql('time'))}) as array<double>)"
    )
    values_sql = f"posexplode(if(is_time, {calendar_array_sql}, array(coalesce(number, code)))) as (part, value)"
    features_df = cells_df.selectExpr(
        *line_keys, "column_no", "column_name", "is_time", values_sql
    )
    features_df = features_df.selectExpr(
        "*", f"column_no * {len(CALENDAR_PARTS)} + part as slot"
    )
    features_df = steps.with_code(features_df, "feature_no", "slot")
    features_df = steps.within("slot").with_totals(
        features_df, low=F.min("value"), high=F.max("value")
    )
    return features_df.selectExpr(
        *line_keys,
        "int(feature_no + 1) as feature_no",
        f"concat_ws('_', column_name, if(is_time, {sql_strings(CALENDAR_PARTS)}[part], null)) as feature_name",
        "is_time as is_calendar",
        f"{min_max_scale_sql('value', 'low', 'high')} as scaled",
    )
