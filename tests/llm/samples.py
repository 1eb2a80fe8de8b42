"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa

from ebbcast.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "size",
    "count",
    "score",
    "taken",
    "copies",
    "names",
    "replacements",
    "_key_0",
    "_salt",
)


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "vo", "ri", "pe", "du"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_texts_df(spark, texts, num_partitions=3):
    """Create a DataFrame from a dict of texts keyed by id, or from a list, whose ids start at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def create_edge_case_documents(spark):
    """Create documents with nulls in each column, empty and very long texts, a duplicate and clashing column names."""
    rows = [
        (1, generate_text(1, 80), "xx", "a"),
        (1, generate_text(1, 80), "xx", "a"),
        (2, None, "xx", "a"),
        (3, "", None, None),
        (4, " \n\t", "xx", "b"),
        (5, generate_text(5, 60_000), "xx", None),
        (6, generate_text(6, 90), None, "b"),
        (None, generate_text(7, 70), "xx", "b"),
    ]
    df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    extra_columns = (f"'extra' as {name}" for name in CLASHING_COLUMNS)
    return df.selectExpr("*", "bigint(length(text)) as n_chars", *extra_columns)


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def strings(texts):
    return pa.array(texts, pa.string())
