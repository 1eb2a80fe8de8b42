"""Score columns as forecast targets based on their names and cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, posexplode, sort_array

from ebbcast.functions.roles import TARGET_KEYWORD_SCORES, contains_keyword_sql
from ebbcast.functions.sql import sql_strings
from ebbcast.operators.profiling import unpivot_numeric_columns, profile_numeric_cells
from ebbcast.sources.tables import create_small_dataframe

# A nearly unique column is treated as a measurement, not an identifier, if its name contains one of these keywords.
MEASUREMENT_WORDS = (
    "rate",
    "volume",
    "count",
    "bytes",
    "packet",
    "traffic",
    "bandwidth",
    "latency",
)

NON_CONSTANT_BONUS = 100
SHORTLIST_MARGIN = 5

RANKING_SCHEMA = """
    feature_name string, score int, distinct_count bigint, rank_no int, shortlisted boolean, selected boolean"""


def score_cells(
    cells_df: DataFrame,
    keys: Sequence[str] = (),
    keyword_scores: Mapping[str, int] = TARGET_KEYWORD_SCORES,
) -> DataFrame:
    """Return ``distinct_count``, ``keyword_score``, ``variety_score`` and ``score`` for each group and column.

    Null counts as one additional distinct value.
    """
    group_cols = [*keys, "column_no", "column_name"]
    profile_df = profile_numeric_cells(cells_df, group_cols).selectExpr(
        *group_cols,
        "row_count",
        "distinct_count > 1 as varies",
        "distinct_count + least(null_count, 1) as distinct_count",
    )
    weights_expr = f"""zip_with({sql_strings(keyword_scores)}, array({", ".join(map(str, keyword_scores.values()))}),
        (word, weight) -> if(contains(lower(column_name), word), weight, 0))"""
    variety_score_expr = f"""case
        when distinct_count < 20 then -2000
        when distinct_count / row_count between 0.1D and 0.7D then 200
        when distinct_count / row_count > 0.95D then if({contains_keyword_sql("column_name", MEASUREMENT_WORDS)}, 200, -1000)
        else 50 end"""
    return profile_df.selectExpr(
        *group_cols,
        "distinct_count",
        f"aggregate({weights_expr}, 0, (total, weight) -> total + weight) as keyword_score",
        f"{variety_score_expr} as variety_score",
        f"keyword_score + variety_score + if(varies, {NON_CONSTANT_BONUS}, 0) as score",
    )


def score_targets(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    keyword_scores: Mapping[str, int] = TARGET_KEYWORD_SCORES,
) -> DataFrame:
    """Score the numeric ``columns`` of a table, either overall or grouped by ``keys``."""
    if not columns:
        raise ValueError("There is no numeric column to forecast")
    return score_cells(unpivot_numeric_columns(df, columns, keys), keys, keyword_scores)


def rank_targets(
    scores_df: DataFrame, keys: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Add ``rank_no``, ``shortlisted`` and ``selected``. Ties are broken by column order, so ranks are unique.

    The selected column is ``target`` if given, otherwise the top-ranked column.
    """
    candidate = expr(
        "struct(-score as cost, column_no, column_name, distinct_count, score)"
    )
    ranked_df = (
        scores_df.groupBy(*keys)
        .agg(
            sort_array(collect_list(candidate)).alias("candidates"),
            F.max("score").alias("best"),
        )
        .select(*keys, "best", posexplode("candidates").alias("place", "candidate"))
        .select(*keys, "best", "candidate.*", expr("place + 1 as rank_no"))
    )
    is_selected = (
        col("rank_no") == 1 if target is None else col("column_name") == target
    )
    flags = {
        "shortlisted": expr(f"score >= best - {SHORTLIST_MARGIN}"),
        "selected": is_selected,
    }
    return ranked_df.withColumns(flags).drop("best", "cost")


@dataclass(frozen=True)
class TargetChoice:
    """The selected ``target`` of a table, with one row per candidate in rank order."""

    target: str
    ranking: Sequence[Row]

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.ranking, RANKING_SCHEMA)

    def report(self, top_n: int = 10) -> dict[str, Any]:
        return {
            "target": self.target,
            "best_features": [row.asDict() for row in self.ranking[:top_n]],
        }


def choose_target(
    df: DataFrame, candidates: Sequence[str], target: str | None = None
) -> TargetChoice:
    """Rank the ``candidates`` of a table and select ``target``, defaulting to the top-ranked column."""
    if target is not None and target not in candidates:
        raise ValueError(
            f"The target {target!r} is not among the features {list(candidates)}"
        )
    ranked_df = rank_targets(score_targets(df, candidates), target=target).selectExpr(
        "column_name as feature_name",
        "score",
        "distinct_count",
        "rank_no",
        "shortlisted",
        "selected",
    )
    ranking = sorted(ranked_df.collect(), key=lambda row: row.rank_no)
    if not ranking:
        raise ValueError("The table has no rows to choose a target from")
    return TargetChoice(target or ranking[0].feature_name, ranking)
