"""Licence detection with a trained paragraph classifier. Scanning uses only Spark SQL.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a licence family or ``unknown``.
Its temperature and the ``unknown`` bias are calibrated on examples held out from a separate calibration fit. A
prediction is *confirmed* if the paragraph also contains most of one of that family's templates.

The vocabulary comes only from the built-in texts, so the model's size is independent of the corpus, and it is
embedded in the query plan as a literal. Paragraphs are classified map-side; only findings are shuffled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import Any, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from ebbcast.concurrency import run_concurrently
from ebbcast.functions.sql import aggregate
from ebbcast.llm.corpus import select_texts_with_id
from ebbcast.llm.license_texts import (
    BOILERPLATE,
    SENTENCE_TEMPLATES,
    LICENSE_NAMES,
    HARD_NEGATIVES,
    NOTICES,
    OTHER_TERMS,
    RIGHTS_RESERVED_PHRASES,
)
from ebbcast.sources.scratch import stage, staging_scope

UNKNOWN, PROPRIETARY = "unknown", "proprietary"
FAMILIES = (UNKNOWN, *LICENSE_NAMES)
CLAUSES = {**NOTICES, PROPRIETARY: (*NOTICES[PROPRIETARY], *RIGHTS_RESERVED_PHRASES)}
TEMPLATES = {
    family: (*LICENSE_NAMES.get(family, ()), *CLAUSES.get(family, ()))
    for family in FAMILIES
}

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Split after a line that ends a sentence or before a line with no words. Other line breaks are treated as wrapping.
PARAGRAPH_END_PATTERN = r"""\n(?:[^\p{L}\p{N}\n]*+\n|(?<=[.!?。]["')\x20\r]{0,3}\n))"""


@dataclass(frozen=True)
class LicenseTrainingConfig:
    """Training settings for the licence classifier.

    Up to ``background_paragraphs`` unlabelled corpus paragraphs are used as negative examples. Those whose similarity
    to any template is at least ``suspect_similarity`` may state a licence and are excluded, so that common notices
    are not learned as ``unknown``.
    """

    background_paragraphs: int = 2000
    suspect_similarity: float = 0.6
    penalty: float = 0.0001
    iterations: int = 60
    seed: int = 42


class HeldOutScores(NamedTuple):
    """Held-out metrics after calibration. A well-calibrated model has ``confidence`` close to ``accuracy``."""

    accuracy: float
    confidence: float
    log_loss: float


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated licence classifier. Each term's ``weights`` and the ``intercepts`` are in ``FAMILIES`` order."""

    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    held_out: HeldOutScores
    separator: str

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        config: LicenseTrainingConfig = LicenseTrainingConfig(),
        separator: str = PARAGRAPH_END_PATTERN,
    ) -> LicenseModel:
        """Fit on the built-in texts and ``documents``, which may be empty. The ``separator`` regex splits paragraphs."""
        spark = documents.sparkSession
        labelled_examples = _build_labelled_examples(spark)
        vocabulary = sorted(
            row[0]
            for row in labelled_examples.select(explode("terms")).distinct().collect()
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=config.penalty,
            maxIter=config.iterations,
            standardization=False,
        )
        with staging_scope():
            examples = labelled_examples.unionByName(
                stage(_sample_background_paragraphs(documents, separator, config))
            )
            vectors = stage(
                vectorizer.transform(examples).coalesce(1).sortWithinPartitions("draw")
            )
            calibration_model, final_model = run_concurrently(
                spark,
                lambda: estimator.copy().fit(vectors.where("not held_out")),
                lambda: estimator.fit(vectors),
            )
            held_out_predictions = calibration_model.transform(
                vectors.where("held_out")
            )
            scale, bias, scores = calibrate(
                held_out_predictions.select(
                    "label", vector_to_array("rawPrediction").alias("raw")
                )
            )
        intercepts = (scale * final_model.interceptVector.toArray()).tolist()
        intercepts[0] += bias
        weights = (scale * final_model.coefficientMatrix.toArray().T).round(3).tolist()
        return cls(dict(zip(vocabulary, weights)), intercepts, scores, separator)

    def findings(self, documents: DataFrame, min_similarity: float = 0.75) -> DataFrame:
        """Return one row per paragraph not classified as ``unknown``. Ties go to the earlier entry in ``FAMILIES``.

        The columns are ``doc_id``, the zero-based ``paragraph`` index, the predicted ``family``, its ``probability``,
        ``similarity`` (the highest fraction of a template's bigrams matched), ``confirmed`` (whether that reaches
        ``min_similarity``) and ``evidence``. Evidence is the probability times the highest matched bigram count
        among confirming templates; rights-reserved phrases contribute none.
        """
        paragraphs = select_texts_with_id(documents).select(
            "doc_id",
            posexplode(split("text", self.separator)).alias("paragraph", "text"),
        )
        df = _with_columns_evaluated_once(paragraphs, words=_tokenise(col("text")))
        df = _with_columns_evaluated_once(
            _with_columns_evaluated_once(df, terms=_unigrams_and_bigrams(col("words"))),
            logits=self._logits(col("terms")),
        )
        predictions = df.withColumn(
            "best", expr("int(array_position(logits, array_max(logits))) - 1")
        )
        matches = transform(
            _template_terms()[col("best")],
            lambda template: _match_template(template, col("terms")),
        )
        with_matches = _with_columns_evaluated_once(
            predictions.where("best > 0"), matches=matches
        )
        confirming_matches = F.filter(
            "matches", lambda match: match["share"] >= min_similarity
        )
        probability = expr(
            "1 / aggregate(logits, 0d, (total, logit) -> total + exp(logit - logits[best]))"
        )
        return with_matches.select(
            *("doc_id", "paragraph", lit(list(FAMILIES))[col("best")].alias("family")),
            probability.alias("probability"),
            array_max("matches.share").alias("similarity"),
            (size(confirming_matches) > 0).alias("confirmed"),
            (
                probability * coalesce(array_max(confirming_matches["weight"]), lit(0))
            ).alias("evidence"),
        )

    def scan(self, documents: DataFrame, min_similarity: float = 0.75) -> DataFrame:
        """Return the ``license``, its highest paragraph-level ``probability`` and all ``findings`` per ``doc_id``.

        The licence is the confirmed family with the highest total evidence, so any grant outranks a rights-reserved
        phrase. Ties go to the higher probability, then to the last name in code-point order. A document with no
        confirmed findings, such as a null or empty one, is ``unknown`` with a null probability. Rows that share an
        id are treated as one document, with identical findings deduplicated. Rows with a null id are dropped.
        """
        finding_expr = (
            "struct(paragraph, family, probability, similarity, confirmed, evidence)"
        )
        findings = self.findings(documents, min_similarity)
        per_family = aggregate(
            findings,
            ["doc_id", "family"],
            own=f"sort_array(collect_set({finding_expr}))",
        ).selectExpr(
            "*",
            "aggregate(own.evidence, 0d, (total, evidence) -> total + evidence) as evidence",
            "array_max(filter(own, finding -> finding.confirmed).probability) as probability",
        )
        per_document = aggregate(
            per_family,
            ["doc_id"],
            best="max(nvl2(probability, struct(evidence, probability, family), null))",
            findings="sort_array(flatten(collect_list(own)))",
        )
        doc_ids = select_texts_with_id(documents).select("doc_id").distinct()
        return doc_ids.join(per_document, "doc_id", "left").selectExpr(
            "doc_id",
            f"nvl(best.family, '{UNKNOWN}') as license",
            "best.probability as probability",
            "nvl(findings, array()) as findings",
        )

    def _logits(self, terms: Column) -> Column:
        """Compute per-family logits. Spark map lookups are linear, so terms are hash-bucketed into many small maps."""
        buckets: list[dict[str, int]] = [{} for _ in self.weights]
        for index, term in enumerate(self.weights):
            buckets[zlib.crc32(term.encode()) % len(buckets)][term] = index
        index_lookup = _json_literal(buckets, "array<map<string, int>>")
        weights = _json_literal(list(self.weights.values()), "array<array<double>>")
        term_indices = transform(
            terms,
            lambda term: try_element_at(index_lookup[crc32(term) % len(buckets)], term),
        )

        def add_term_weights(logits: Column, term_index: Column) -> Column:
            return zip_with(
                logits, weights[term_index], lambda logit, weight: logit + weight
            )

        return F.aggregate(
            array_compact(array_distinct(term_indices)),
            lit(list(self.intercepts)),
            add_term_weights,
        )


def calibrate(held_out: DataFrame) -> tuple[float, float, HeldOutScores]:
    """Grid-search the ``raw`` logit scale and ``unknown`` bias that minimise log loss; return both and their metrics."""
    grid = (
        held_out.withColumn(
            "scale", expr("explode(transform(sequence(5, 15), step -> step / 10d))")
        )
        .withColumn(
            "bias", expr("explode(transform(sequence(-4, 4), step -> step / 2d))")
        )
        .withColumn(
            "odds",
            expr(
                "transform(raw, (logit, family) -> exp(scale * logit + if(family = 0, bias, 0)))"
            ),
        )
        .withColumn("total", expr("aggregate(odds, 0d, (total, odds) -> total + odds)"))
    )
    scores = aggregate(
        grid,
        ["scale", "bias"],
        accuracy="avg(int(odds[label] = array_max(odds)))",
        confidence="avg(array_max(odds) / total)",
        log_loss="avg(ln(total / odds[label]))",
    )
    scale, bias, *best_scores = scores.orderBy("log_loss", "scale", "bias").first()
    return scale, bias, HeldOutScores(*best_scores)


def _json_literal(value: Any, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add each column by exploding a one-element array, so the optimiser does not recompute it at every reference."""
    return df.withColumns(
        {name: explode(array(value)) for name, value in columns.items()}
    )


def _tokenise(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licence"), lit("license")), lit(WORD_PATTERN), 0
    )


def _bigrams(words: Column) -> Column:
    return transform(
        F.slice(words, 2, size(words)),
        lambda word, index: concat_ws(" ", words[index], word),
    )


def _unigrams_and_bigrams(words: Column) -> Column:
    return concat(words, _bigrams(words))


def _template_terms() -> Column:
    """Return, by family, each template's distinct bigrams (or its only word) and whether it counts as evidence."""

    def extract_terms(text: str) -> list[str]:
        words = re.findall(r"[^\W_]+", text.lower())
        return sorted(set(map(" ".join, pairwise(words)))) or words

    terms_by_family = [
        [
            dict(parts=extract_terms(text), counts=text not in RIGHTS_RESERVED_PHRASES)
            for text in templates
        ]
        for templates in TEMPLATES.values()
    ]
    return _json_literal(
        terms_by_family, "array<array<struct<parts array<string>, counts boolean>>>"
    )


def _match_template(template: Column, terms: Column) -> Column:
    match_count = size(
        F.filter(template["parts"], lambda term: array_contains(terms, term))
    )
    weight = match_count * template["counts"].cast("int")
    return struct(
        (match_count / size(template["parts"])).alias("share"), weight.alias("weight")
    )


def _generate_examples() -> Iterator[tuple[str, str, bool]]:
    """Yield ``(family, text, held_out)`` for each built-in example.

    Every fourth sentence template, clause and hard negative is held out of the calibration fit in all its variants,
    so near-duplicates do not leak into the training set.
    """
    for family, names in {UNKNOWN: OTHER_TERMS, **LICENSE_NAMES}.items():
        prefixes = [
            *BOILERPLATE,
            *(RIGHTS_RESERVED_PHRASES[:2] if family != UNKNOWN else ()),
        ]
        for name, (index, template) in product(names, enumerate(SENTENCE_TEMPLATES)):
            for prefix in (
                "",
                prefixes[zlib.crc32(template.format(name).encode()) % len(prefixes)],
            ):
                yield family, f"{prefix} {template.format(name)}", index % 4 == 3
    for family, clauses in {
        UNKNOWN: (*BOILERPLATE, *HARD_NEGATIVES),
        **CLAUSES,
    }.items():
        prefixes = [
            "",
            *BOILERPLATE,
            *(RIGHTS_RESERVED_PHRASES if family != UNKNOWN else ()),
        ]
        for prefix, (index, clause) in product(prefixes, enumerate(clauses)):
            yield family, f"{prefix} {clause}", index % 4 == 3 and clause not in prefixes
    for family, clauses in NOTICES.items():
        yield family, " ".join([*clauses, *BOILERPLATE]), len(clauses) > 3


def _build_labelled_examples(spark: SparkSession) -> DataFrame:
    rows = [
        dict(label=FAMILIES.index(family), text=text, held_out=held_out)
        for family, text, held_out in _generate_examples()
    ]
    rows_literal = _json_literal(
        rows, "array<struct<label int, text string, held_out boolean>>"
    )
    examples = _with_columns_evaluated_once(
        spark.range(0, 1, 1, 1).select(inline(rows_literal)),
        words=_tokenise(col("text")),
    )
    return examples.select(
        "label",
        _unigrams_and_bigrams(col("words")).alias("terms"),
        "held_out",
        xxhash64("text").alias("draw"),
    )


def _sample_background_paragraphs(
    documents: DataFrame, separator: str, config: LicenseTrainingConfig
) -> DataFrame:
    """Take one random paragraph per sampled document as a negative example, excluding any that resemble a template."""
    sample_fraction = 2 * config.background_paragraphs / max(documents.count(), 1)
    texts = documents.selectExpr("string(text) as text").where("text is not null")
    sampled_texts = texts.where(
        f"shiftrightunsigned(xxhash64(text, {config.seed}), 1) / pow(2, 63) < {sample_fraction}"
    )
    paragraphs = split("text", separator)
    paragraph = get(paragraphs, pmod(F.hash("text"), size(paragraphs)))
    sample = (
        sampled_texts.select(_tokenise(paragraph).alias("words"))
        .distinct()
        .withColumn("draw", xxhash64("words"))
    )
    sample = _with_columns_evaluated_once(
        sample.orderBy("draw").limit(config.background_paragraphs),
        terms=_unigrams_and_bigrams(col("words")),
    )

    def resembles_template(template: Column) -> Column:
        return (
            _match_template(template, col("terms"))["share"]
            >= config.suspect_similarity
        )

    negatives = sample.where(~exists(flatten(_template_terms()), resembles_template))
    return negatives.selectExpr(
        "0 as label", "terms", "pmod(draw, 4) = 3 as held_out", "draw"
    )
