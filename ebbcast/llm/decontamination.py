"""Detect and remove training documents that contain text from benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.functions.sql import aggregate
from ebbcast.llm.corpus import exclude_documents
from ebbcast.llm.positional_index import PositionalIndex
from ebbcast.operators.ordering import preceding_rows_window
from ebbcast.sources.scratch import staging_scope

WINDOW_WORDS = 10


def measure_contamination(
    index: PositionalIndex,
    benchmark_items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``n_words``, the matched word count ``n_hit`` and the sorted matching ``item_ids`` per indexed ``doc_id``.

    Words covered by multiple matches count once, so duplicate documents or items do not affect the result. Items
    with no words never match. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    matches = index.search(benchmark_items, window, slop)
    with_running_max = matches.withColumn(
        "reached", F.max("stop").over(preceding_rows_window(["doc_id"], "start"))
    )
    hits = aggregate(
        with_running_max,
        ["doc_id"],
        n_hit="sum(greatest(stop - greatest(start, reached), 0))",
        item_ids="sort_array(collect_set(item_id))",
    )
    word_counts = aggregate(index.documents(), ["doc_id"], n_words="max(n_words)")
    return word_counts.join(hits, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) as n_hit",
        "nvl(item_ids, array()) as item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark_items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any window of a benchmark item or have a null ``doc_id``. Other rows are unchanged."""
    # The index is as large as the corpus, so free it as soon as the search completes.
    with staging_scope() as retain:
        contaminated_ids = retain(
            PositionalIndex.build(documents)
            .search(benchmark_items, window, slop)
            .select("doc_id")
            .distinct()
        )
    return exclude_documents(documents, contaminated_ids)
