"""Pseudonymise PII with keyed surrogates, using only Spark SQL.

Email and network addresses, IBANs, card, social security and phone numbers, and secrets are detected by regex.
Person names are detected among capitalised words (see ``people``); titles, initials and particles are preserved.

Each entity maps to one surrogate across the corpus, regardless of formatting, which preserves referential integrity.
Surrogates are unique per entity and never collide with a real value or capitalised word in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ebbcast.functions.sql import aggregate
from ebbcast.llm.people import ROW_KEYS, detect_person_names
from ebbcast.llm.pii_patterns import (
    CANDIDATE,
    PREFIXED_NAME_WORD,
    NAME_CONNECTOR,
    PII_PATTERNS,
)
from ebbcast.llm.surrogates import assign, canonicalise, format_like_mention
from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage, staging_scope

# Expands a row's edits into an array indexed by candidate position, with null for unchanged candidates.
_EDITS_BY_POSITION_SQL = """flatten(transform(edits, (edit, number) -> array_append(
    array_repeat(string(null), edit.place - nvl(get(edits, number - 1).place, -1) - 1), edit.text)))"""


@dataclass(frozen=True)
class Pseudonyms:
    """The PII detected in a corpus and its replacements. Both tables are as sensitive as the corpus itself.

    - ``mentions``: ``doc_id``, ``place`` (candidate index within the text), ``kind``, ``mention`` and ``replacement``.
    - ``entities``: one row per ``kind`` and canonical ``value``, with its ``surrogate``.
    """

    documents: DataFrame
    mentions: DataFrame
    entities: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, secret_key: str) -> Pseudonyms:
        """Detect PII in ``text`` and assign surrogates, deterministically for a given ``secret_key`` and corpus.

        A name token that ever ends a multi-word name is a family name. Otherwise it is a given name, with its gender
        inferred from the name lists or a majority of its titles. With no majority, it is treated as a family name.
        """
        if not secret_key:
            raise ValueError("Surrogates need a secret key")
        with staging_scope() as stage_output:
            candidates = stage(_extract_candidates(documents))
            corpus_values = stage(aggregate(candidates, ["value"], uses="count(*)"))
            names = detect_person_names(
                candidates.where("kind = 'name'"), corpus_values, documents
            )
            detected = stage(
                candidates.where("kind != 'name'").unionByName(
                    names, allowMissingColumns=True
                )
            )
            role_sql = """case when count_if(role = 'family') > 0 then 'family'
                           when count_if(role = 'female') > count_if(role = 'male') then 'female'
                           when count_if(role = 'female') < count_if(role = 'male') then 'male' end"""
            entities = aggregate(
                detected, ["kind", "value"], uses="count(*)", role=role_sql
            )
            entities = stage_output(
                assign(entities, corpus_values, secret_key.encode())
            )
            assigned = LookupTable.of(entities, ["kind", "value"]).join(
                detected, rows_per_key="uses"
            )
            replacement = format_like_mention(
                *map(col, ("kind", "mention", "value", "surrogate"))
            ).alias("replacement")
            mentions = stage_output(
                assigned.select(
                    *ROW_KEYS, "place", "kind", "lead", "mention", replacement
                )
            )
        return cls(documents, mentions, entities)

    def rewritten(self, count_column: str | None = None) -> DataFrame:
        """Return all rows with the PII in ``text`` replaced, optionally counting replacements in ``count_column``.

        Other columns, and null, empty or PII-free texts, are unchanged. IDs may be null or duplicated.
        """
        sorted_edits_sql = (
            "sort_array(collect_set(struct(place, concat(lead, replacement) as text)))"
        )
        edits = LookupTable.of(
            aggregate(self.mentions, ROW_KEYS, edits=sorted_edits_sql), ROW_KEYS
        )
        keyed_docs = self.documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
        )
        candidates = regexp_extract_all("row.text", lit(CANDIDATE), 0)
        replaced = zip_with(
            expr(_EDITS_BY_POSITION_SQL),
            candidates,
            lambda new, old: coalesce(new, old),
        )
        interleaved = zip_with(
            split("row.text", CANDIDATE),
            replaced,
            lambda gap, new: concat_ws("", gap, new),
        )
        text = when(isnull("edits"), col("row.text")).otherwise(
            array_join(interleaved, "")
        )
        row = col("row").withField("text", text)
        if count_column:
            row = row.withField(count_column, expr("bigint(nvl(array_size(edits), 0))"))
        return (
            edits.join(keyed_docs, "left", rows_per_key="1")
            .select(row.alias("row"))
            .select("row.*")
        )


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """Extract every PII pattern match, plus every capitalised word as a 'name' candidate."""
    match_array = regexp_extract_all("text", lit(CANDIDATE), 0)
    keyed_docs = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    matches = keyed_docs.select(
        *ROW_KEYS, posexplode(match_array).alias("place", "match")
    )
    matches = matches.withColumn("word", regexp_extract("match", PREFIXED_NAME_WORD, 1))
    is_word = col("word") != ""
    mention = col("mention")
    without_connector = regexp_replace("match", f"^{NAME_CONNECTOR}", "")
    matches = matches.withColumn(
        "mention", when(is_word, col("word")).otherwise(without_connector)
    )
    kind_cases = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    ]
    # A candidate that matches no pattern is a secret detected by its preceding label.
    matches = matches.withColumn(
        "kind", coalesce(when(is_word, "name"), *kind_cases, lit("secret"))
    )
    prefix = expr("left(match, length(match) - length(mention)) as lead")
    return matches.select(
        *ROW_KEYS,
        "place",
        prefix,
        "mention",
        "kind",
        canonicalise(col("kind"), mention).alias("value"),
    )
