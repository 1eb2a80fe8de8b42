"""Score documents in bits per byte with a context-mixing model, using an exact unigram model as the baseline.

Texts are scanned twice: once to count their pieces, and once to sum the pieces' encoding costs. All other steps
operate on distinct pieces. The most frequent are broadcast, up to the session's broadcast limit, and the rest are
joined, so both models scale with the corpus and results do not depend on the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit

from ebbcast.functions.sql import aggregate, sql_double
from ebbcast.limits import max_broadcast_bytes
from ebbcast.llm.arrays import release_memory, split_text_batches
from ebbcast.llm.byte_model import SLICE_BYTES, UNITS_PER_BIT, Slices
from ebbcast.llm.context_mixing import Mixer
from ebbcast.llm.corpus import small_batches
from ebbcast.llm.guesses import NUM_GATES, TokenPredictions
from ebbcast.llm.pieces import PREFIX_MARKER, PieceIndex, Pieces
from ebbcast.operators.joins import ROW_OVERHEAD_BYTES, LookupTable
from ebbcast.sources.scratch import stage, staging_scope

CHUNK_BYTES = 4 << 20
MAX_BUFFERED_PIECES = 3 << 19

# Maximum size of a broadcast piece, and the size of its whole entry, which also holds its offset, count and cost.
COMMON_PIECE_BYTES, ENTRY_BYTES = 20, 40

_PARTIAL_SCORES_SCHEMA = """
    row long, doc_id long, n_bytes long, n_tokens long, n_known long, log_counts double, units long,
    rare array<struct<piece binary, as_token int, unguessed int>>"""


@dataclass(frozen=True)
class TextModel:
    """A trained model, ready to score ``documents``.

    ``prices`` holds each ``piece`` with its training ``count``, its frequency in the documents (``uses``) and its
    encoding cost (``units``). ``guess_rates`` holds the token prediction hit rate per gate on the training texts.
    """

    documents: DataFrame
    prices: DataFrame
    mixer: Mixer
    guess_rates: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, learns: Column | None = None) -> TextModel:
        """Train on the ``text`` of rows matching the ``learns`` predicate (default: all). Null counts as empty.

        With no training rows, each unpredicted byte costs eight bits.
        """
        with staging_scope() as stage_output:
            vocabulary, hit_rates = _build_vocabulary(
                documents, lit(True) if learns is None else learns
            )
            slices = Slices.of(vocabulary)
            mixer = slices.learn()
            return cls(documents, stage_output(slices.price(mixer)), mixer, hit_rates)

    def applied_to(
        self, documents: DataFrame, slice_bytes: int = SLICE_BYTES
    ) -> TextModel:
        """Return a copy of the model that scores ``documents`` without training on them."""
        with staging_scope() as stage_output:
            combined = _build_vocabulary(documents, lit(False))[0].union(
                self.prices.selectExpr("piece", "count", "0")
            )
            vocabulary = stage(
                aggregate(combined, ["piece"], count="sum(count)", uses="sum(uses)")
            )
            return replace(
                self,
                documents=documents,
                prices=stage_output(
                    Slices.of(vocabulary, slice_bytes).price(self.mixer)
                ),
            )

    def scores(self, smoothing: float = 0.1) -> DataFrame:
        """Return each row's ``doc_id`` and likelihood scores for its ``text``. IDs may be null or duplicated.

        - Context mixing: ``bits`` to encode the tokens' ``n_bytes``, ``bits_per_byte`` and ``log10_probability``.
        - Unigram model over ``train_tokens`` with additive ``smoothing``: ``unigram_log10_probability``. Of the
          ``n_tokens``, ``n_known`` were seen in training, and the rest share one out-of-vocabulary entry.

        A null or empty text consists of only the end token. Each score is independent of the other scored texts.
        """
        is_token = f"substring(piece, 1, 1) != X'{PREFIX_MARKER:02x}' and count > 0"
        size_sql = f"nvl(sum(length(piece) + {ENTRY_BYTES + ROW_OVERHEAD_BYTES}), 0)"
        agg_exprs = (
            f"nvl(sum(if({is_token}, count, 0)), 0)",
            f"count_if({is_token})",
            size_sql,
        )
        train_tokens, vocab_size, size_bytes = self.prices.selectExpr(
            *agg_exprs
        ).first()

        spark = self.documents.sparkSession
        common_costs = spark.sparkContext.broadcast(self._common_prices())
        score_partition = partial(
            _score_common_pieces,
            common=common_costs,
            rates=self.guess_rates,
            smoothing=smoothing,
        )
        with small_batches(spark):
            texts = self.documents.selectExpr(
                "bigint(doc_id) as doc_id", "string(text) as text"
            )
            partial_scores = stage(
                texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
            )

        # Many pieces share a prefix, so leading the join key with a hash makes the sort much faster.
        cost_lookup = LookupTable(
            self.prices.withColumn("hash", F.hash("piece")),
            ["hash", "piece"],
            size_bytes,
        )
        rare_pieces = partial_scores.selectExpr("row", "inline(rare)").withColumn(
            "hash", F.hash("piece")
        )
        rare_scores = cost_lookup.join(rare_pieces, rows_per_key="uses").selectExpr(
            "row",
            "if(count > 0, as_token, 0) as n_known",
            f"as_token * log10(count + {sql_double(smoothing)}) as log_counts",
            "unguessed * units as units",
        )
        combined = partial_scores.drop("rare").unionByName(
            rare_scores, allowMissingColumns=True
        )
        totals = aggregate(
            combined,
            ["row"],
            doc_id="max(doc_id)",
            **{name: f"sum({name})" for name in combined.columns[2:]},
        )
        smoothed_total = sql_double(train_tokens + smoothing * (vocab_size + 1))
        return totals.withColumn("bits", col("units") / UNITS_PER_BIT).selectExpr(
            *(
                "doc_id",
                "n_bytes",
                "bits",
                "bits / n_bytes as bits_per_byte",
                "-bits * log10(2) as log10_probability",
            ),
            *("n_tokens", "n_known", f"{train_tokens}L as train_tokens"),
            f"log_counts - n_tokens * log10({smoothed_total}) as unigram_log10_probability",
        )

    def _common_prices(self) -> pa.Table:
        """Collect the most frequent short pieces and their costs, up to the broadcast limit."""
        max_entries = max_broadcast_bytes(self.prices.sparkSession) // ENTRY_BYTES
        short_pieces = self.prices.where(length("piece") <= COMMON_PIECE_BYTES)
        histogram = (
            short_pieces.groupBy("uses")
            .count()
            .orderBy(desc("uses"))
            .limit(max_entries + 1)
            .toArrow()
        )
        excluded_freqs = histogram["uses"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) > max_entries
        ]
        return (
            short_pieces.where(col("uses") > int(excluded_freqs.max(initial=0)))
            .drop("uses")
            .toArrow()
            .combine_chunks()
        )


def _build_vocabulary(
    documents: DataFrame, learns: Column
) -> tuple[DataFrame, np.ndarray]:
    """Return the documents' piece vocabulary and the prediction hit rate per gate."""
    texts = documents.select(
        col("text").cast("string"), learns.eqNullSafe(True).alias("learns")
    )
    partial_counts = texts.mapInArrow(
        _count_pieces, "piece binary, outcome long, count long, uses long"
    )
    with small_batches(documents.sparkSession):
        totals = stage(
            aggregate(
                partial_counts,
                ["piece", "outcome"],
                count="sum(count)",
                uses="sum(uses)",
            )
        )
    outcomes = dict(
        totals.where("outcome is not null").select("outcome", "count").collect()
    )
    misses, hits = np.reshape(
        [outcomes.get(outcome, 0) + 1 for outcome in range(2 * NUM_GATES)],
        (NUM_GATES, 2),
    ).T
    return totals.where("outcome is null").drop("outcome"), hits / (hits + misses)


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield piece counts, pre-aggregated in a bounded buffer, followed by prediction outcome counts."""
    buffer = []
    outcomes = np.zeros(2 * NUM_GATES, np.int64)
    for chunk in split_text_batches(batches, CHUNK_BYTES):
        if (
            sum(
                len(vocabulary) + vocabulary.nbytes // ENTRY_BYTES
                for vocabulary, _, _ in buffer
            )
            > MAX_BUFFERED_PIECES
        ):
            yield _merge_counts(buffer)
            buffer.clear()
        pieces = Pieces.of(chunk["text"])
        is_training = chunk["learns"].to_numpy(zero_copy_only=False)
        outcomes += TokenPredictions.of(pieces.tokens, pieces.text).tally(is_training)
        total_counts = np.bincount(pieces.codes)
        holdout_counts = np.bincount(
            pieces.codes[~is_training[pieces.text][pieces.token]],
            minlength=len(total_counts),
        )
        buffer.append((pieces.spellings, total_counts - holdout_counts, total_counts))
    if buffer:
        yield _merge_counts(buffer)
    yield _build_counts_batch(outcomes, outcomes, outcome=np.arange(len(outcomes)))
    buffer.clear()
    release_memory()


def _merge_counts(
    buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    vocabularies, *count_columns = zip(*buffer)
    pieces = pa.concat_arrays(vocabularies).dictionary_encode()
    train_counts, total_counts = (
        np.bincount(pieces.indices.to_numpy(), np.concatenate(column))
        for column in count_columns
    )
    return _build_counts_batch(train_counts, total_counts, piece=pieces.dictionary)


def _build_counts_batch(
    train_counts: np.ndarray, total_counts: np.ndarray, **keys: pa.Array | np.ndarray
) -> pa.RecordBatch:
    null_keys = {
        "piece": pa.nulls(len(train_counts), pa.binary()),
        "outcome": pa.nulls(len(train_counts), pa.int64()),
    }
    return pa.record_batch(
        null_keys
        | keys
        | {
            "count": train_counts.astype(np.int64),
            "uses": total_counts.astype(np.int64),
        }
    )


def _score_common_pieces(
    batches: Iterator[pa.RecordBatch],
    common: Broadcast,
    rates: np.ndarray,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Assign row IDs, sum the costs of predictions and broadcast pieces, and list rare pieces for a later join."""
    # The appended entry is a placeholder shared by all rare pieces.
    costs = np.append(common.value["units"].to_numpy(), 0.0)
    log_counts = np.append(np.log10(common.value["count"].to_numpy() + smoothing), 0)
    is_known = np.append(common.value["count"].to_numpy() > 0, False)
    index = PieceIndex(common.value["piece"].combine_chunks())
    next_row_id = TaskContext.get().partitionId() << 33
    for chunk in split_text_batches(batches, CHUNK_BYTES):
        pieces = Pieces.of(chunk["text"])
        num_texts = len(chunk)
        predictions = TokenPredictions.of(pieces.tokens, pieces.text)
        sum_per_text = partial(np.bincount, pieces.text)
        is_unpredicted = np.ones(len(pieces.text), bool)
        is_unpredicted[predictions.places] = ~predictions.hits

        entry_idx = index.find(pieces.spellings)
        literal_costs = (
            np.bincount(pieces.token, costs[entry_idx][pieces.codes]) * is_unpredicted
        )
        prediction_costs = np.bincount(
            predictions.text,
            np.rint(predictions.code_lengths(rates) * UNITS_PER_BIT),
            num_texts,
        )
        yield pa.record_batch(
            {
                "row": next_row_id + np.arange(num_texts),
                "doc_id": chunk["doc_id"],
                "n_bytes": sum_per_text(
                    pc.binary_length(pieces.spellings).to_numpy()[pieces.tokens]
                ).astype(np.int64),
                "n_tokens": sum_per_text(),
                "n_known": sum_per_text(is_known[entry_idx][pieces.tokens]).astype(
                    np.int64
                ),
                "log_counts": sum_per_text(log_counts[entry_idx][pieces.tokens]),
                "units": (sum_per_text(literal_costs) + prediction_costs).astype(
                    np.int64
                ),
                "rare": _listed(
                    pieces,
                    np.flatnonzero((entry_idx < 0)[pieces.codes]),
                    is_unpredicted,
                    num_texts,
                ),
            }
        )
        next_row_id += num_texts


def _listed(
    pieces: Pieces, positions: np.ndarray, is_unpredicted: np.ndarray, num_texts: int
) -> pa.ListArray:
    """List each text's distinct pieces at ``positions``, counting how often each is a token and is unpredicted."""
    token_idx = pieces.token[positions]
    pairs, inverse = np.unique(
        pieces.text[token_idx] << 32 | pieces.codes[positions], return_inverse=True
    )
    counts = (
        np.bincount(inverse, mask).astype(np.int32)
        for mask in (positions < len(pieces.text), is_unpredicted[token_idx])
    )
    entries = pa.StructArray.from_arrays(
        [pieces.spellings.take(pairs & 0xFFFFFFFF), *counts],
        ["piece", "as_token", "unguessed"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(num_texts + 1)).astype(np.int32), entries
    )
