"""Detect person names among capitalised words, in pure Spark SQL.

A name starts after a title, at a known given name, or before a middle initial or a likely family name. It extends
through all linked capitalised words. A word that is mostly lower case in the corpus is flagged as ``ordinary``:
it requires stronger evidence and is replaced only where it occurs within a name. Any other word of a name is
replaced throughout its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    length,
    lit,
    regexp_extract_all,
    when,
)

from ebbcast.functions.sql import aggregate, sql_string
from ebbcast.llm.name_lists import (
    FAMILY_SUFFIX_PATTERN,
    FAMILY_NAMES,
    FAMILY_PREFIX_PATTERN,
    FUNCTION_WORDS,
    GIVEN_NAMES,
    TITLES,
)
from ebbcast.llm.pii_patterns import LOWER_CASE_WORD
from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage

ROW_KEYS = ("doc_id", "text_hash")


def detect_person_names(
    words: DataFrame, capitalised_counts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the ``words`` that are part of a name, each with a ``role`` inferred from its context.

    Each word has its row keys, its position (``place``) among the row's candidates, its ``lead`` and its lower-case
    ``value``. ``capitalised_counts`` has ``uses`` per value. Roles are 'female' or 'male' (given name), 'family' or null.
    """
    features = words.withColumns(_name_features())
    likely_names = features.where(
        "titled or given is not null or linked and initialled or (linked or initialled) and family"
    )
    candidate_keys = LookupTable.of(likely_names.select(*ROW_KEYS).distinct(), ROW_KEYS)
    if not candidate_keys.size_bytes:
        return words.limit(0).withColumn("role", lit(None).cast("string"))
    candidates = stage(candidate_keys.join(features, "left_semi").distinct())
    tagged = _find_common_words(
        candidates.select("value").distinct().join(capitalised_counts, "value"),
        documents,
    ).join(candidates, "left")

    word_window = Window.partitionBy(*ROW_KEYS).orderBy("place")
    running_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tagged = tagged.withColumn(
        "rare", expr("ordinary is null and not is_function_word")
    )
    prev_word = lag(expr("struct(place, value)")).over(word_window)
    is_linked = expr("linked and not titled and not is_function_word") & (
        prev_word["place"] == col("place") - 1
    )
    tagged = tagged.withColumn(
        "linked", (is_linked & (prev_word["value"] != col("value"))).eqNullSafe(True)
    )
    ends_name = expr("linked and (listed_family or rare and (family or initialled))")
    starts_name = """not is_function_word and (
        titled
        or rare and (given is not null or initialled and family)
        or (rare or given is not null) and before_end)"""
    tagged = tagged.withColumn(
        "before_end", F.lead(ends_name, 1, False).over(word_window)
    )
    tagged = tagged.withColumn("opens", expr(starts_name))
    follows_name_start = lag("opens", 1, False).over(word_window)
    joins_previous = col("linked") & (
        expr("rare or listed_family or given is not null") | follows_name_start
    )
    tagged = tagged.withColumn("joins", joins_previous)

    def last_position_where(condition: str) -> Column:
        return F.max(expr(f"if({condition}, place, null)")).over(running_window)

    tagged = tagged.withColumns(
        {
            "in_name": (
                last_position_where("opens") >= last_position_where("not joins")
            ).eqNullSafe(True),
            "is_last": ~F.lead("joins", 1, False).over(word_window),
        }
    )
    continues_name = col("joins") & lag("in_name", 1, False).over(word_window)
    role = coalesce(
        "given",
        when(col("family") | continues_name & col("is_last"), "family"),
        "title_gender",
    )
    propagates = F.max(expr("in_name and rare")).over(
        Window.partitionBy(*ROW_KEYS, "value")
    )
    name_words = (
        tagged.withColumn("role", role)
        .withColumn("spreads", propagates)
        .where("in_name or spreads")
    )
    return name_words.select(*words.columns, "role")


def _listed(names: str) -> Column:
    return expr(f"value in ({', '.join(map(sql_string, names.lower().split()))})")


def _name_features() -> dict[str, Column]:
    """Build the feature columns that depend only on a word's ``value`` and ``lead``."""
    lead, value = col("lead"), col("value")

    def has_title(*titles: str) -> Column:
        return (length(lead) > 2) & lead.rlike(rf"(?i)\b(?:{'|'.join(titles)})\b")

    return {
        "linked": lead.startswith(" ") | lead.startswith("-"),
        "initialled": lead.contains(".") & lead.rlike(r"(?<!\p{L})\p{Lu}\."),
        "titled": has_title(*(title for titles in TITLES.values() for title in titles)),
        "title_gender": coalesce(
            *(when(has_title(*TITLES[gender]), gender) for gender in ("female", "male"))
        ),
        "given": coalesce(
            *(
                when(_listed(names), gender)
                for (_, gender), names in GIVEN_NAMES.items()
            )
        ),
        "listed_family": _listed(FAMILY_NAMES),
        "family": _listed(FAMILY_NAMES)
        | value.rlike(f"{FAMILY_PREFIX_PATTERN}...|...{FAMILY_SUFFIX_PATTERN}"),
        "is_function_word": _listed(FUNCTION_WORDS),
    }


def _find_common_words(candidates: DataFrame, documents: DataFrame) -> LookupTable:
    """Return the candidates whose lower-case count in ``documents`` exceeds their capitalised count (``uses``)."""
    lookup = LookupTable.of(candidates, ["value"])
    words = documents.select(
        explode(regexp_extract_all("text", lit(LOWER_CASE_WORD), 0)).alias("value")
    )
    # If the words cannot be pre-filtered with a broadcast semi-join, aggregate them before joining.
    counts = aggregate(
        lookup.join(words, "left_semi") if lookup.may_broadcast else words,
        ["value"],
        lower="count(*)",
    )
    common_words = counts.join(lookup.table, "value").where("lower > uses")
    return LookupTable.of(
        common_words.selectExpr("value", "true as ordinary"), ["value"]
    )
