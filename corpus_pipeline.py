"""Build a training mix from raw documents: language filtering, deduplication, decontamination, PII removal, mixing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Extra columns pass
through, and empty input produces empty output. The first stage drops texts that are null or contain no letters, and
the second drops rows without a ``doc_id``. Rows with the same id are kept or dropped together, and count once in the
mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.decontamination import drop_contaminated
from ebbcast.llm.jaccard_join import drop_near_duplicates
from ebbcast.llm.jobs import SOURCE_WEIGHTS, surrogate_key
from ebbcast.llm.language import fit_languages, filter_by_language_score
from ebbcast.llm.mixing import MixPlan, round_robin_weights
from ebbcast.llm.pii import Pseudonyms
from ebbcast.sources.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those with no confident language match.

    Texts in a script that no label covers are also dropped. If there are no labels, every text containing a letter
    is kept.
    """
    return filter_by_language_score(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table under ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No documents are dropped."""
    return _recompute_char_counts(Pseudonyms.of(docs, surrogate_key(spark)).rewritten())


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``shard``, ``epoch`` and word count ``taken``.

    A text that overruns a quota is truncated to ``taken`` words, and ``n_chars`` reflects the truncated text.
    """
    return _recompute_char_counts(
        MixPlan.plan(docs, round_robin_weights(SOURCE_WEIGHTS)).apply(docs)
    )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
