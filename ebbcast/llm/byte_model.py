"""Compute the encoding cost in bits of each vocabulary piece using online logistic context mixing.

Six predictors each estimate the odds of the next bit. A mixer combines them, with weights gated by how much evidence
the longest contexts have, and an adaptive probability map refines the result. Every context has its own counters, so
the model grows with the corpus and is never collected on a single node.

The vocabulary is sorted and range-partitioned into *slices* of bounded size. Most contexts are word prefixes that
occur in only one slice and are counted locally. The rest are *shared*: the preceding few bytes, and the prefixes of a
slice's first and last word. Their counts are aggregated across all slices and joined back to the slices that use them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, shiftright

from ebbcast.functions.sql import aggregate
from ebbcast.llm.arrays import release_memory, run_start_mask
from ebbcast.llm.context_mixing import (
    Counters,
    MixerInputs,
    Mixer,
    OnlineLearner,
    Predictors,
    order_keys,
)
from ebbcast.llm.pieces import LONG_WORD_FLAG, Events
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.ordering import add_running_aggregates, add_row_index
from ebbcast.sources.scratch import stage

SLICE_BYTES = 1 << 20
EVENTS_PER_CHUNK = 1 << 11

# Costs are fixed-point integers, so scores do not depend on summation order.
UNITS_PER_BIT = 1 << 24

# A frequent event is split into several training updates instead of one heavily weighted step. The weight per update
# is increased if a slice would otherwise need more than EXTRA_VISITS additional updates.
VISIT_WEIGHT, EXTRA_VISITS = 256, 1 << 19
BATCH_EVENTS = 512
LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Slices:
    """A vocabulary partitioned into ``count`` slices.

    ``rows`` holds each slice's pieces along with the ``entries`` of its shared contexts.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, vocabulary: DataFrame, slice_bytes: int = SLICE_BYTES) -> Slices:
        """Partition a vocabulary into slices and attach their shared context counts.

        ``vocabulary`` has one row per distinct ``piece``, with its training ``count`` (possibly 0) and its ``uses``.
        """
        indexed, _ = add_row_index(vocabulary, ["piece"])
        with_offsets = add_running_aggregates(
            indexed, [], {"start": (F.sum, length("piece"))}
        )
        pieces = stage(
            with_offsets.selectExpr(
                "piece",
                "count",
                "uses",
                f"int(nvl(start, 0) div {slice_bytes}) as slice",
            )
        )
        base_slices = cls(
            pieces, pieces.selectExpr("nvl(max(slice), 0) + 1").first()[0]
        )

        partial_counts = stage(
            base_slices._each(
                _count_shared_contexts, "slice int, key long, count long, first boolean"
            )
        )
        partial_counts = partial_counts.withColumn("context", shiftright("key", 8))
        totals = aggregate(
            partial_counts,
            ["context", "key"],
            count="sum(count)",
            slices="count_if(first)",
        )
        contexts = aggregate(
            totals,
            ["context"],
            entries="collect_list(struct(key, count))",
            slices="sum(slices)",
        )
        slice_contexts = partial_counts.where("first").select("slice", "context")
        shared_entries = (
            LookupTable.of(contexts, ["context"])
            .join(slice_contexts, rows_per_key="slices")
            .select("slice", "entries")
        )
        # Use empty arrays because Spark is many times slower at transferring long runs of null arrays to Python.
        piece_rows = pieces.withColumn(
            "entries", array().cast(shared_entries.schema["entries"].dataType)
        )
        shared_entries = stage(shared_entries).withColumn("piece", lit(b""))
        return cls(
            piece_rows.unionByName(shared_entries, allowMissingColumns=True),
            base_slices.count,
        )

    def learn(self) -> Mixer:
        """Train a mixer online on each slice, then average each parameter across slices, weighted by evidence."""
        slice_params = self._each(
            _train_slice, "place long, value double, evidence double"
        )
        # Round so that floating-point summation order does not affect the result.
        weighted_mean = "float(round(sum(value * evidence) / sum(evidence), 5))"
        means = aggregate(slice_params, ["place"], value=weighted_mean).toArrow()
        mixer = Mixer.untrained()
        params = np.append(mixer.weights, mixer.refiner)
        params[means["place"].to_numpy()] = means["value"].to_numpy()
        return Mixer(
            params[: mixer.weights.size].reshape(mixer.weights.shape),
            params[mixer.weights.size :],
        )

    def price(self, mixer: Mixer) -> DataFrame:
        """Return the vocabulary with each piece's encoding cost in a ``units`` column."""
        return self._each(
            partial(_compute_piece_costs, mixer=mixer),
            "piece binary, count long, uses long, units long",
        )

    def _each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        def process_slice(rows: pa.Table) -> pa.Table:
            result = func(rows)
            release_memory()
            return result

        return (
            self.rows.repartitionById(self.count, "slice")
            .groupBy("slice")
            .applyInArrow(process_slice, schema)
        )


class _Slice:
    """The events of a single slice and the counter states for their contexts."""

    def __init__(self, rows: pa.Table):
        self.pieces = rows.select(["piece", "count", "uses"]).drop_null()
        self.events = events = Events.of(
            self.pieces["piece"], self.pieces["count"].to_numpy()
        )
        keys, counts = (
            column.to_numpy() for column in pc.list_flatten(rows["entries"]).flatten()
        )
        shared_counters = Counters.of(*_sum_by_key(keys.view(np.uint64), counts))
        self._predictors = Predictors()
        self._of_gram = shared_counters.look_up(order_keys(events.grams).T)
        self._of_word = Counters.of(events.keys, events.counts).states
        is_shared = events.on_edge | (events.keys < LONG_WORD_FLAG)
        self._of_word[is_shared] = shared_counters.look_up(
            events.word_keys()[is_shared]
        )

    def evidence(self, event_indices: np.ndarray, counted: bool = False) -> MixerInputs:
        ngram_states = self._of_gram.take(self.events.gram[event_indices], 0)
        states = np.concatenate(
            [ngram_states, self._of_word.take(event_indices, 0)[:, None]], 1
        )
        return self._predictors.evidence(
            states, self.events.keys[event_indices], counted
        )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_shared_contexts(pieces: pa.Table) -> pa.Table:
    """Return a slice's partial counts for its shared contexts, flagging the ``first`` key of each context."""
    events = Events.of(pieces["piece"], pieces["count"].to_numpy())
    ngram_counts = np.bincount(events.gram, events.counts, len(events.grams)).astype(
        np.int64
    )
    order_counts = [
        _sum_by_key(keys, ngram_counts) for keys in order_keys(events.grams)
    ]
    keys, counts = map(
        np.concatenate,
        zip(
            *order_counts, (events.keys[events.on_edge], events.counts[events.on_edge])
        ),
    )
    slice_ids = np.full(len(keys), pieces["slice"][0].as_py(), np.int32)
    return pa.table(
        {
            "slice": slice_ids,
            "key": keys.view(np.int64),
            "count": counts,
            "first": run_start_mask(keys >> 8),
        }
    )


def _train_slice(rows: pa.Table) -> pa.Table:
    """Train for one epoch on the slice's shuffled events and return the parameters that were updated."""
    vocab_slice = _Slice(rows)
    learner = OnlineLearner(LEARNING_RATE)
    counts = vocab_slice.events.counts
    repeats = np.ceil(counts / max(VISIT_WEIGHT, counts.sum() / EXTRA_VISITS)).astype(
        np.int64
    )
    order = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), repeats)
    )
    for start in range(0, len(order), BATCH_EVENTS):
        batch_indices = order[start : start + BATCH_EVENTS]
        learner.learn(
            vocab_slice.evidence(batch_indices, counted=True),
            counts[batch_indices] / repeats[batch_indices],
        )
    params = np.append(learner.mixer.weights, learner.mixer.refiner)
    evidence = learner.evidence()
    updated = np.flatnonzero(evidence)
    return pa.table(
        {
            "place": updated,
            "value": params[updated].astype(np.float64),
            "evidence": evidence[updated],
        }
    )


def _compute_piece_costs(rows: pa.Table, mixer: Mixer) -> pa.Table:
    vocab_slice = _Slice(rows)
    event_indices = np.arange(len(vocab_slice.events.keys))
    chunks = np.split(event_indices, event_indices[EVENTS_PER_CHUNK::EVENTS_PER_CHUNK])
    event_costs = np.rint(
        np.concatenate(
            [mixer.code_lengths(vocab_slice.evidence(chunk)) for chunk in chunks]
        )
        * UNITS_PER_BIT
    )
    piece_costs = np.bincount(
        vocab_slice.events.piece,
        event_costs[vocab_slice.events.event],
        len(vocab_slice.pieces),
    )
    return vocab_slice.pieces.append_column(
        "units", pa.array(piece_costs.astype(np.int64))
    )
