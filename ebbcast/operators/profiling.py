"""Column-level data profiling.

Wide tables are first unpivoted into cells, one row per value. A single aggregation then handles any number of
columns, and the same code can profile many files with different schemas at once. Duplicate values are
pre-aggregated before the shuffle, and patterns are matched once per distinct short value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct
from pyspark.sql.types import LongType

from ebbcast.concurrency import run_concurrently
from ebbcast.functions.numbers import QUARTILES, finite_sql
from ebbcast.functions.patterns import (
    ANY_STRUCTURE_PATTERN,
    STRUCTURE_CHAR_PATTERN,
    STRUCTURE_PATTERNS,
)
from ebbcast.functions.roles import (
    columns_of_type,
    numeric_columns,
    text_columns,
    text_sql,
)
from ebbcast.functions.sql import (
    aggregate,
    quoted,
    replace_columns,
    sql_string,
    sql_strings,
)
from ebbcast.functions.times import parse_time_sql
from ebbcast.operators.groups import TEXT_MODE_SQL
from ebbcast.operators.quantiles import compute_column_quantiles
from ebbcast.sources.tables import create_small_dataframe

# When computing mean text length, nulls count as the three characters of "nan".
NULL_TEXT_LENGTH = 3

LONG_TEXT_BYTES = 128

HIGH_MISSING_PCT = 10
HIGH_CARDINALITY = 50
ID_LIKE_RATIO = 0.95

# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6 percent.
SKETCH_BITS = 15

SUMMARY_SCHEMA = """
    column_name string, value_count bigint, mean_value double, std_value double,
    min_value double, q1 double, q2 double, q3 double, max_value double"""


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, ``column_no``, ``column_name``, ``number`` (finite or null) and ``whole``.

    ``whole`` holds the exact value for 64-bit integer columns, which can lose precision when cast to
    double, and is 0 otherwise.
    """
    long_cols = columns_of_type(df, LongType, columns)
    long_exprs = (
        f"coalesce({quoted(name)}, 0L)" if name in long_cols else "0L"
        for name in columns
    )
    value_exprs = [
        f"{finite_sql(name)}, {long_expr}"
        for name, long_expr in zip(columns, long_exprs)
    ]
    return _unpivot(df, columns, value_exprs or ["0D, 0L"], "number, whole", id_cols)


def unpivot_text_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, ``column_no``, ``column_name`` and ``text``."""
    return _unpivot(
        df, columns, [text_sql(df, name) for name in columns] or ["''"], "text", id_cols
    )


def _unpivot(
    df: DataFrame,
    columns: Sequence[str],
    value_exprs: list[str],
    fields: str,
    id_cols: Sequence[str],
) -> DataFrame:
    name_literals = map(sql_string, columns or [""])
    stack_args = ", ".join(
        f"{i}, {name}, {expr}"
        for i, (name, expr) in enumerate(zip(name_literals, value_exprs))
    )
    cells_df = df.selectExpr(
        *id_cols,
        f"stack({len(value_exprs)}, {stack_args}) as (column_no, column_name, {fields})",
    )
    return cells_df if columns else cells_df.limit(0)


def profile_numeric_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        cells_df,
        keys,
        column_kind="'numeric'",
        row_count="count(*)",
        null_count="count_if(number is null)",
        distinct_count="count(distinct number, whole)",
        value_range="max(number) - min(number)",
        std_over_range="try_divide(stddev_samp(number), max(number) - min(number))",
    )


def profile_text_cells(
    cells_df: DataFrame, keys: Sequence[str], with_labels: bool = False
) -> DataFrame:
    """Profile unpivoted text values. ``with_labels`` adds the mode (``commonest``) and ``label_bytes``.

    Without ``with_labels``, long strings are measured map-side and only their hashes are shuffled.
    """
    is_long_sql = "false" if with_labels else f"octet_length(text) > {LONG_TEXT_BYTES}"
    stats_sql = f"struct(length(text) as length, {_matches_pattern_sql(ANY_STRUCTURE_PATTERN)} as structured)"
    hashed_df = cells_df.selectExpr(
        *keys,
        f"if({is_long_sql}, {stats_sql}, null) as traits",
        f"if({is_long_sql}, sha2(text, 256), text) as text",
    )
    counts_df = count_text_values(hashed_df, [*keys, "traits"]).withColumn(
        "traits", F.expr(f"nvl(traits, {stats_sql})")
    )
    label_aggs = {
        "commonest": TEXT_MODE_SQL,
        "label_bytes": "coalesce(sum(octet_length(text)), 0)",
    }
    return aggregate(
        counts_df,
        keys,
        column_kind="'text'",
        row_count="sum(count)",
        null_count=_count_where_sql("text is null"),
        distinct_count="count(text)",
        mean_length=f"sum(count * coalesce(traits.length, {NULL_TEXT_LENGTH})) / sum(count)",
        structured_share=f"try_divide({_count_where_sql('traits.structured')}, {_count_where_sql('text is not null')})",
        **(label_aggs if with_labels else {}),
    )


def count_text_values(
    cells_df: DataFrame, keys: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Return the ``count`` of each distinct ``text`` value per column."""
    return cells_df.groupBy(*keys, "text").count()


def _count_where_sql(condition: str) -> str:
    return f"sum(if({condition}, count, 0))"


def _matches_pattern_sql(pattern: str) -> str:
    return f"(text rlike {sql_string(STRUCTURE_CHAR_PATTERN)} and text rlike {sql_string(pattern)})"


def profile_cells(
    numeric_df: DataFrame,
    text_df: DataFrame,
    keys: Sequence[str],
    with_labels: bool = False,
) -> DataFrame:
    """Profile numeric and text cells and union the results. Both ratios are relative to the total row count."""
    text_profile_df = profile_text_cells(text_df, keys, with_labels)
    profile_df = profile_numeric_cells(numeric_df, keys).unionByName(
        text_profile_df, allowMissingColumns=True
    )
    return profile_df.selectExpr(
        "*",
        "null_count / row_count as null_ratio",
        "distinct_count / row_count as distinct_ratio",
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric or text column with the statistics used for pruning."""
    numeric_cols = numeric_columns(df, columns)
    text_cols = text_columns(df, columns)
    profile_df = profile_cells(
        unpivot_numeric_columns(df, numeric_cols),
        unpivot_text_columns(df, text_cols),
        ["column_name"],
    )
    report_df = _include_empty_columns(
        profile_df,
        [*numeric_cols, *text_cols],
        "row_count",
        "null_count",
        "distinct_count",
    )
    kind_sql = f"if(array_contains({sql_strings(numeric_cols)}, column_name), 'numeric', 'text')"
    return replace_columns(report_df, {"column_kind": kind_sql})


def profile_labels(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return only the text statistics needed for imputation and encoding, keyed by column name."""
    if not columns:
        return {}
    profile_df = profile_text_cells(
        unpivot_text_columns(df, columns), ["column_name"], with_labels=True
    )
    stats_df = profile_df.selectExpr(
        "column_name",
        "commonest",
        "row_count",
        "null_count",
        "distinct_count",
        "label_bytes",
    )
    return {row.column_name: row for row in stats_df.collect()}


def _include_empty_columns(
    report_df: DataFrame, columns: Sequence[str], *count_cols: str
) -> DataFrame:
    """Ensure every column has a report row even if the input is empty, defaulting ``count_cols`` to zero."""
    names_df = report_df.sparkSession.sql(
        f"select explode({sql_strings(columns)}) as column_name"
    )
    # Safe to broadcast: the report has at most one row per column.
    joined_df = names_df.join(broadcast(report_df), "column_name", "left")
    return replace_columns(
        joined_df, {name: f"coalesce({quoted(name)}, 0)" for name in count_cols}
    )


def scan_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the count and share of non-null values matching each pattern, and 'any' pattern, per text column."""
    patterns = {**STRUCTURE_PATTERNS, "any": ANY_STRUCTURE_PATTERN}
    match_counts_df = aggregate(
        count_text_values(unpivot_text_columns(df, columns)),
        ["column_name"],
        value_count=_count_where_sql("text is not null"),
        **{
            name: _count_where_sql(_matches_pattern_sql(pattern))
            for name, pattern in patterns.items()
        },
    )
    return (
        _include_empty_columns(match_counts_df, columns, *patterns)
        .unpivot(
            ["column_name", "value_count"],
            list(patterns),
            "pattern_name",
            "match_count",
        )
        .selectExpr(
            "column_name",
            "pattern_name",
            "match_count",
            "try_divide(match_count, value_count) as match_share",
        )
    )


def sample_patterns(
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
    sample_size: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Check a uniform sample of ``sample_size`` values per column for patterns, and list the sampled ``row_ids``.

    Sampling takes the rows with the smallest seeded hash of their unique ID, so it is independent of partitioning.
    """

    def sample_column(name: str) -> DataFrame:
        non_null_df = unpivot_text_columns(
            df, [name], [f"{quoted(id_col)} as id"]
        ).where("text is not null")
        return non_null_df.orderBy(
            F.expr(f"xxhash64({seed}, column_name, id)"), "id"
        ).limit(sample_size)

    sample_stats_df = aggregate(
        reduce(DataFrame.unionByName, map(sample_column, columns)),
        ["column_name"],
        sample_count="int(count(*))",
        row_ids="sort_array(collect_list(id))",
        flagged=f"bool_or({_matches_pattern_sql(ANY_STRUCTURE_PATTERN)})",
    )
    report_df = _include_empty_columns(sample_stats_df, columns, "sample_count")
    return replace_columns(
        report_df,
        {"row_ids": "coalesce(row_ids, array())", "flagged": "flagged is true"},
    )


def _non_finite_to_null_sql(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for each column that replaces NaN and infinite values with null, preserving the data type."""
    numeric_cols = numeric_columns(df, columns)
    return {
        name: (
            f"if({finite_sql(name)} is null, null, {quoted(name)})"
            if name in numeric_cols
            else quoted(name)
        )
        for name in columns
    }


def report_missing(
    df: DataFrame, columns: Sequence[str], threshold_pct: float = HIGH_MISSING_PCT
) -> DataFrame:
    """Return one row per column with null, NaN or infinite values, including the total across all columns."""
    null_counts_sql = ", ".join(
        f"struct({sql_string(name)} as column_name, count(*) - count({expr}) as null_count)"
        for name, expr in _non_finite_to_null_sql(df, columns).items()
    )
    counts_df = df.selectExpr(
        "count(*) as row_count", f"array({null_counts_sql}) as counts"
    ).selectExpr(
        "inline(counts)",
        "row_count",
        "aggregate(counts.null_count, 0L, (sum, count) -> sum + count) as total_missing",
    )
    return counts_df.where("null_count > 0").select(
        "column_name",
        "null_count",
        F.expr("100D * null_count / row_count as null_pct"),
        is_high_missing(threshold_pct).alias("high_missing"),
        "total_missing",
    )


def is_high_missing(threshold_pct: float = HIGH_MISSING_PCT) -> Column:
    return col("null_count") * 100 > col("row_count") * threshold_pct


def report_cardinality(
    df: DataFrame, columns: Sequence[str], threshold: int = HIGH_CARDINALITY
) -> DataFrame:
    """Report exact distinct counts, flagging columns whose cardinality is too high for label encoding."""
    counts_df = (
        unpivot_text_columns(df, columns)
        .groupBy("column_name")
        .agg(count_distinct("text").alias("distinct_count"))
    )
    report_df = _include_empty_columns(counts_df, columns, "distinct_count")
    return report_df.withColumn("high_cardinality", col("distinct_count") > threshold)


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts with HyperLogLog in one scan, without shuffling values. Other statistics are exact."""
    summaries_sql = ", ".join(
        f"""struct(
            {sql_string(name)} as column_name,
            count({expr}) as value_count,
            hll_sketch_estimate(hll_sketch_agg(if({expr} is null, null, xxhash64({expr})), {SKETCH_BITS})) as guess,
            min({expr}) <=> max({expr}) as is_constant)"""
        for name, expr in _non_finite_to_null_sql(df, columns).items()
    )
    return (
        df.selectExpr("count(*) as row_count", f"array({summaries_sql}) as summaries")
        .selectExpr("row_count", "inline(summaries)")
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - value_count as null_count",
            "least(guess, value_count) as distinct_estimate",
            "is_constant",
        )
        .selectExpr(
            "*",
            f"(try_divide(distinct_estimate, row_count) > {ID_LIKE_RATIO}D) is true as id_like",
        )
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    agg_exprs = (
        f"array(avg({x}), stddev_samp({x}), min({x}), max({x}))"
        for x in map(finite_sql, columns)
    )
    stats, quartiles = run_concurrently(
        df.sparkSession,
        lambda: df.selectExpr("count(*)", *agg_exprs).first()[1:],
        lambda: compute_column_quantiles(df, columns, QUARTILES),
    )
    summary = [
        (
            name,
            quartiles[name].value_count,
            mean,
            stddev,
            min_value,
            *quartiles[name].values,
            max_value,
        )
        for name, (mean, stddev, min_value, max_value) in zip(columns, stats)
    ]
    return create_small_dataframe(df.sparkSession, summary, SUMMARY_SCHEMA)


def report_time_parsing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values in each text column that parse as timestamps. A column is ``kept`` only if none fail."""
    timestamp_sql = parse_time_sql("text")
    stats_df = aggregate(
        count_text_values(unpivot_text_columns(df, columns)).selectExpr(
            "*", f"{timestamp_sql} as time"
        ),
        ["column_name"],
        null_count=_count_where_sql("text is null"),
        parsed_count=_count_where_sql("time is not null"),
        failed_count=_count_where_sql("text is not null and time is null"),
        earliest="min(time)",
        latest="max(time)",
    )
    count_cols = ("null_count", "parsed_count", "failed_count")
    report_df = _include_empty_columns(stats_df, columns, *count_cols)
    return report_df.selectExpr(
        "column_name", *count_cols, "failed_count = 0 as kept", "earliest", "latest"
    )
