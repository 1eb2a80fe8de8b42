"""Predefined jobs that run each corpus operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from ebbcast.functions.sql import aggregate
from ebbcast.llm import warc
from ebbcast.llm.chat import format_windows
from ebbcast.llm.corpus import in_fold, read_corpus
from ebbcast.llm.decontamination import measure_contamination
from ebbcast.llm.fingerprints import fingerprint
from ebbcast.llm.jaccard_join import JaccardJoin
from ebbcast.llm.language import fit_languages
from ebbcast.llm.licenses import LicenseModel
from ebbcast.llm.manifest import Manifest
from ebbcast.llm.mixing import MixPlan, round_robin_weights
from ebbcast.llm.pii import Pseudonyms
from ebbcast.llm.positional_index import PositionalIndex
from ebbcast.llm.quality import REPEATED_WORDS, TOO_SHORT, QualityRules
from ebbcast.llm.scoring import TextModel
from ebbcast.llm.variants import VariantRules
from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage, create_temporary_folder
from ebbcast.sources.tables import repartition_small_scan

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

SURROGATE_SECRET = "spark.ebbcast.surrogateSecret"


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates. The default is public: override it before releasing a corpus."""
    secret = spark.conf.get(SURROGATE_SECRET, None)
    if secret is None:
        warnings.warn(
            f"{SURROGATE_SECRET} is not set, so anyone can test guesses at the surrogates",
            stacklevel=2,
        )
    return "ebbcast" if secret is None else secret


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A quarter of the labels are held out from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_languages(documents.where(~held_out))
    predictions = repartition_small_scan(documents.select("doc_id", "text")).withColumn(
        "verdict", model.identify("text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.spans",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a data mix the same size as the corpus."""
    return MixPlan.plan(
        read_corpus(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    ).report()


def archive_pages(
    spark: SparkSession, data_dir: str, archives: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and list each page with revisit records resolved.

    If ``archives`` is not set, they are written to a temporary directory that is removed when the application ends.
    """
    path = archives or f"{create_temporary_folder(spark, 'archives')}/pages"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), path)
    records = stage(
        warc.read_archives(spark, path).select(
            warc.page_id(col("headers")["warc-record-id"]).alias("page_id"),
            struct(
                length("payload").cast("long").alias("payload_bytes"),
                warc.payload_digest(col("payload")).alias("payload_digest"),
            ).alias("stored"),
            col("headers")["warc-type"].alias("record_type"),
            warc.page_id(col("headers")["warc-refers-to"]).alias("refers_to"),
        )
    )
    responses = records.where("refers_to is null")
    revisits = records.where("refers_to is not null")
    originals = aggregate(
        responses, ["page_id"], stored="first(stored)"
    ).withColumnRenamed("page_id", "refers_to")
    revisit_targets = originals.join(revisits.groupBy("refers_to").count(), "refers_to")
    resolved = LookupTable.of(revisit_targets, ["refers_to"]).join(
        revisits.drop("stored"), "left", rows_per_key="count"
    )
    return responses.unionByName(resolved.drop("count")).select(
        "page_id", "stored.*", "record_type", "refers_to"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a context-mixing model and a unigram baseline.

    A tenth of the documents are held out from both models. Every row is counted and scored independently, even if
    its id is null or duplicated.
    """
    documents = repartition_small_scan(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    held_out = in_fold(0, 10)
    scores = TextModel.fit(documents, learns=~held_out).scores()
    return scores.select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens"),
        col("unigram_log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
        *("n_bytes", "bits_per_byte"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license family and return it with the supporting paragraphs."""
    documents = read_corpus(spark, data_dir)
    return LicenseModel.fit(documents).scan(documents)


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return Pseudonyms.of(documents, surrogate_key(spark)).rewritten("n_replaced")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each document for detecting duplicates and shared prefixes or suffixes."""
    return read_corpus(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training windows, each with the text spans that contribute to the loss."""
    return format_windows(read_corpus(spark, data_dir, "conversations"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination by word 10-gram overlap, and summarize the matched items."""
    index = PositionalIndex.build(
        repartition_small_scan(read_corpus(spark, data_dir).select("doc_id", "text"))
    )
    return measure_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin.of(
        repartition_small_scan(read_corpus(spark, data_dir).select("doc_id", "text"))
    ).classes()


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, failed quality rules, and whether it passes the filter."""
    rules = QualityRules()
    evaluated = rules.judge(
        repartition_small_scan(read_corpus(spark, data_dir).select("doc_id", "text"))
    )
    return evaluated.select("doc_id", "quality.*").selectExpr(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines"),
        f"ngrams[{rules.repeat_window - 1}].dup_words as n_repeat_words",
        f"arrays_overlap(failed_rules, array('{TOO_SHORT}', '{REPEATED_WORDS}')) as base_failed",
        "size(failed_rules) = 0 as kept",
        "array_join(failed_rules, ',') as failed_rules",
    )


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to the much more frequent spelling it is a variant of."""
    rules = VariantRules()
    return rules.group(
        rules.words(
            repartition_small_scan(
                read_corpus(spark, data_dir).select("doc_id", "text")
            )
        )
    )


def write_manifest(spark: SparkSession, data_dir: str, manifest: str) -> DataFrame:
    """Save a Merkle manifest of the documents, and return its root with each source's subroot."""
    return _select_manifest_roots(
        Manifest.build(read_corpus(spark, data_dir)), manifest
    )


def update_manifest(
    spark: SparkSession, data_dir: str, manifest: str, removed: str | None = None
) -> DataFrame:
    """Upsert a batch of new and changed documents into a saved manifest, without reading the rest of the corpus.

    ``removed`` is the path of a Parquet table with the source and doc_id of each document to delete.
    """
    deletions = spark.read.parquet(removed) if removed else None
    return _select_manifest_roots(
        Manifest.load(spark, manifest).updated(read_corpus(spark, data_dir), deletions),
        manifest,
    )


def verify_documents(
    spark: SparkSession, data_dir: str, manifest: str, root: str | None = None
) -> DataFrame:
    """Verify documents against a saved manifest, reporting each as intact, altered, unlisted, missing or unproven."""
    verified = Manifest.load(spark, manifest, root).verify(read_corpus(spark, data_dir))
    return verified.select("source", "doc_id", "status")


def _select_manifest_roots(manifest: Manifest, path: str) -> DataFrame:
    manifest.save(path)
    return manifest.sources.select(
        lit(manifest.root).cast("string").alias("root"),
        "source",
        "documents",
        "subroot",
    )
