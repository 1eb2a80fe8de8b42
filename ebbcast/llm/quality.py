"""Quality filters that reject short, symbol-heavy or repetitive documents."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    struct,
    try_divide,
    when,
)

from ebbcast.llm.repetition import repetition_metrics

# Maximum fraction of a text's characters covered by its most frequent n-gram and by all duplicate n-grams,
# respectively, keyed by n-gram size in words (Rae et al., 2021).
TOP_NGRAM_THRESHOLDS = {2: 0.20, 3: 0.18, 4: 0.16}
DUP_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

TOO_SHORT = "too_short"
REPEATED_WORDS = "repeated_words"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on the output of ``repetition_metrics``. A text exactly at a threshold passes.

    ``max_repeated_words`` limits the fraction of words covered by duplicate n-grams of ``repeat_window`` words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_words: float = 0.3
    max_symbols_per_word: float = 0.3
    max_dup_lines: float = 0.3
    max_dup_line_chars: float = 0.2
    max_top_ngram_chars: Mapping[int, float] = field(
        default_factory=TOP_NGRAM_THRESHOLDS.copy
    )
    max_dup_ngram_chars: Mapping[int, float] = field(
        default_factory=DUP_NGRAM_THRESHOLDS.copy
    )

    def judge(self, documents: DataFrame, column: str = "quality") -> DataFrame:
        """Add a struct ``column`` with the metrics of each row's ``text`` and the names of its ``failed_rules``.

        An existing column of that name is overwritten. Rows are evaluated independently, so IDs may be null or
        duplicated. A null, empty or blank text has no words and fails only the ``too_short`` rule.
        """
        max_n = max(
            [self.repeat_window, *self.max_top_ngram_chars, *self.max_dup_ngram_chars]
        )
        # Exploding a single-element array stops the optimiser from re-evaluating the UDF in a downstream filter.
        metrics_df = documents.withColumn(
            column, explode(array(repetition_metrics("text", max_n)))
        )
        failed = [
            when(is_violated, name)
            for name, is_violated in self._tests(col(column)).items()
        ]
        return metrics_df.withColumn(
            column, col(column).withField("failed_rules", array_compact(array(*failed)))
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        evaluated_df = self.judge(documents.select("text", struct("*").alias("row")))
        return evaluated_df.where("size(quality.failed_rules) = 0").select("row.*")

    def _tests(self, metrics: Column) -> dict[str, Column]:
        def exceeds(
            numerator: Column, denominator_field: str, threshold: float
        ) -> Column:
            return try_divide(numerator, metrics[denominator_field]) > threshold

        ngrams = metrics["ngrams"]
        return {
            TOO_SHORT: metrics["n_words"] < self.min_words,
            REPEATED_WORDS: exceeds(
                ngrams[self.repeat_window - 1]["dup_words"],
                "n_words",
                self.max_repeated_words,
            ),
            "symbols": exceeds(
                metrics["n_symbols"], "n_words", self.max_symbols_per_word
            ),
            "dup_lines": exceeds(metrics["n_dup_lines"], "n_lines", self.max_dup_lines),
            "dup_line_chars": exceeds(
                metrics["dup_line_chars"], "word_chars", self.max_dup_line_chars
            ),
            **{
                f"top_{n}gram_chars": exceeds(
                    ngrams[n - 1]["top_chars"], "word_chars", threshold
                )
                for n, threshold in self.max_top_ngram_chars.items()
            },
            **{
                f"dup_{n}gram_chars": exceeds(
                    ngrams[n - 1]["dup_chars"], "word_chars", threshold
                )
                for n, threshold in self.max_dup_ngram_chars.items()
            },
        }
