"""Measure per-column distribution drift between old and new data.

Cells are pre-aggregated to a count per distinct value before the shuffle. Distances are exact. For a column
with too many distinct values for a single task, cumulative counts are computed in slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ebbcast.functions.csv_text import cell_text_sql
from ebbcast.functions.sql import aggregate
from ebbcast.operators.groups import Groups, GroupSteps
from ebbcast.operators.uploads import UploadedFiles
from ebbcast.sources.scratch import stage


def measure_drift(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``unseen_count`` and ``distance`` for each column (identified by ``keys``) with both old and new values.

    Each cell has a ``number`` or a ``text``, or neither if it is missing, plus the flags ``is_old`` and ``is_new``.
    Numeric columns use the Kolmogorov-Smirnov statistic (the maximum difference between the empirical CDFs), and
    new values outside the old range count as unseen. Text columns use the total variation distance between label
    frequencies, and new values absent from the old data count as unseen. Both distances lie between 0 and 1.
    """
    non_null_df = cells_df.where("number is not null or text is not null")
    counts_df = stage(
        aggregate(
            non_null_df,
            [*keys, "number", "text"],
            old="count_if(is_old)",
            new="count_if(is_new)",
        )
    )

    def compute_distribution_diffs(df: DataFrame, steps: GroupSteps) -> DataFrame:
        df = steps.with_totals(df, old_total=F.sum("old"), new_total=F.sum("new"))
        df = df.where("old_total > 0 and new_total > 0")
        ranked_df = steps.with_position(df.where("number is not null"), ["number"])
        cumulative_df = steps.with_earlier(
            ranked_df, old_below=(F.sum, col("old")), new_below=(F.sum, col("new"))
        )
        numeric_diffs_df = cumulative_df.fillna(
            {"old_below": 0, "new_below": 0}
        ).selectExpr(
            *keys,
            "if(old_below + old = 0 or old_below = old_total, new, 0) as unseen",
            "abs(old_below / old_total - new_below / new_total) as cumulative_gap",
        )
        label_diffs_df = df.where("number is null").selectExpr(
            *keys,
            "if(old = 0, new, 0) as unseen",
            "abs(old / old_total - new / new_total) as share_gap",
        )
        return numeric_diffs_df.unionByName(label_diffs_df, allowMissingColumns=True)

    diffs_df = Groups.measure(counts_df, keys).apply(
        counts_df, compute_distribution_diffs
    )
    distance_sql = "least(nvl(max(cumulative_gap), sum(share_gap) / 2), 1)"
    return aggregate(diffs_df, keys, unseen_count="sum(unseen)", distance=distance_sql)


def compare_files(uploads: UploadedFiles, pairs_df: DataFrame) -> DataFrame:
    """Compare each ``dataset_id``'s readable ``old_id`` and ``new_id`` files, returning one row per column in either.

    ``column_status`` is 'added', 'removed', 'retyped' (numeric in only one file) or 'shared'. ``old_count`` and
    ``new_count`` count the column's values, and shared columns also get the metrics from ``measure_drift``.
    For duplicate column names, the first occurrence is used. Numbers are compared as doubles and booleans as
    lowercase text. If both IDs refer to the same file, it is read only once.
    """
    upload_flags_df = pairs_df.withColumn(
        "upload_id", expr("explode(array_distinct(array(old_id, new_id)))")
    )
    upload_flags_df = upload_flags_df.selectExpr(
        "upload_id", "upload_id = old_id as is_old", "upload_id = new_id as is_new"
    )
    typed_files = uploads.among(upload_flags_df.select("upload_id")).typed()
    dedup_names_sql = "transform(header, (name, place) -> if(array_position(header, name) = place + 1, name, null))"
    typed_files = replace(
        typed_files,
        files=typed_files.files.join(upload_flags_df, "upload_id").withColumn(
            "names", expr(dedup_names_sql)
        ),
    )
    is_number = "types[place] in ('long', 'double')"
    keys = ["dataset_id", "column_name"]

    file_columns_df = typed_files.files.selectExpr(
        "*", "posexplode(names) as (place, column_name)"
    ).where("column_name is not null")
    schema_diff_df = aggregate(
        file_columns_df,
        keys,
        column_status=f"""case
            when not bool_or(is_old) then 'added'
            when not bool_or(is_new) then 'removed'
            when bool_or({is_number}) != bool_and({is_number}) then 'retyped'
            else 'shared' end""",
        old_count="max(if(is_old, value_counts[place], null))",
        new_count="max(if(is_new, value_counts[place], null))",
    )
    records_df = typed_files.records("dataset_id", "names", "types", "is_old", "is_new")
    fields_df = records_df.selectExpr(
        "*", "posexplode(fields) as (place, field)"
    ).where("names[place] is not null")
    cells_df = fields_df.withColumn("cell", expr(cell_text_sql("field"))).selectExpr(
        *(
            "dataset_id",
            "names[place] as column_name",
            f"{is_number} as is_number",
            "is_old",
            "is_new",
        ),
        f"if({is_number}, double(cell), null) as number",
        "case types[place] when 'string' then cell when 'boolean' then lower(cell) end as text",
    )
    # Grouping by is_number separates a retyped column's old and new values, so it gets no drift metrics.
    return schema_diff_df.join(
        measure_drift(cells_df, [*keys, "is_number"]).drop("is_number"), keys, "left"
    )
