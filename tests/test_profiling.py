from collections import Counter

import pytest

from ebbcast.operators import profiling
from ebbcast.operators.targets import choose_target, score_targets
from ebbcast.sources.tables import create_small_dataframe

# Synthetic values mapped to the patterns they should match.
EXPECTED_PATTERN_MATCHES = {
    "see https://host.invalid": {"url"},
    "www.example.org": {"website", "domain"},
    "۱۹۲.۰.۲.۱": {"ip"},
    "feed-back": {"mac"},
    "{{a}\r[b]": {"json", "array"},
    "<a\n> ][": set(),
    "x" * 30_000 + "<b>": {"html"},
    "{" * 30_000: set(),
    "2024-01-05 10:20:30": {"date", "time", "mac"},
    "HTTP://HOST.COM": set(),
}


def test_scan_patterns_matches_anywhere_in_full_text(spark):
    columns = [f"value_{i}" for i in range(len(EXPECTED_PATTERN_MATCHES))]
    df = create_small_dataframe(
        spark,
        [list(EXPECTED_PATTERN_MATCHES), [None] * len(columns)],
        ", ".join(f"{name} string" for name in columns),
    )
    matches = profiling.scan_patterns(df, columns).where("match_count > 0").collect()
    for name, patterns in zip(columns, EXPECTED_PATTERN_MATCHES.values()):
        assert {row.pattern_name for row in matches if row.column_name == name} == (
            patterns and patterns | {"any"}
        )
    assert {row.match_share for row in matches} == {1}


def test_pattern_sampling_is_deterministic_and_uniform(spark):
    columns = [f"copy_{i}" for i in range(12)]
    df = spark.range(4000).selectExpr(
        "id",
        "if(id < 3, 'www.', null) as rare",
        "string(null) as void",
        *(f"'plain' as {name}" for name in columns),
    )
    samples = {
        row[0]: row
        for row in profiling.sample_patterns(
            df, ["rare", "void", *columns], "id"
        ).collect()
    }
    assert (samples["rare"][1:], samples["void"][1:]) == (
        (3, [0, 1, 2], True),
        (0, [], False),
    )
    quartile_counts = Counter(
        row_id // 1000 for name in columns for row_id in samples[name].row_ids
    )
    assert (
        quartile_counts.total() == 120
        and min(quartile_counts[quartile] for quartile in range(4)) >= 15
    )
    assert (
        profiling.sample_patterns(df.repartition(5), columns[:1], "id").first()
        == samples[columns[0]]
    )


def test_cardinality_estimate_is_within_tolerance_and_exact_for_constants(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) as unique",
        "id % 3 as three",
        "if(id % 2 = 0, double('nan'), 1.5) as same",
        "int(null) as void",
    )
    actual = {
        row[0]: row[2:]
        for row in profiling.estimate_cardinality(df, df.columns).collect()
    }
    assert actual == {
        "unique": (0, pytest.approx(200_000, rel=0.02), False, True),
        "three": (0, 3, False, False),
        "same": (100_000, 1, True, False),
        "void": (200_000, 0, True, False),
    }


def test_exactly_ten_percent_missing_is_not_flagged_as_high(spark):
    df = spark.range(30).selectExpr(
        "if(id < 3, null, '') as tenth", "if(id < 4, double('inf'), 0) as more", "id"
    )
    report_df = profiling.report_missing(df, df.columns).drop("null_pct")
    assert report_df.collect() == [("tenth", 3, False, 7), ("more", 4, True, 7)]


def test_profiling_reports_columns_of_empty_table(spark):
    empty_df = create_small_dataframe(spark, [], "size double, time string")
    profile_df = profiling.profile_columns(empty_df, empty_df.columns).select(
        "column_name", "column_kind", "distinct_count"
    )
    assert sorted(profile_df.collect()) == [("size", "numeric", 0), ("time", "text", 0)]
    assert profiling.summarize_numeric_columns(empty_df, ["size"]).collect() == [
        ("size", 0, *[None] * 7)
    ]
    assert profiling.report_time_parsing(empty_df, ["time"]).collect() == [
        ("time", 0, 0, 0, True, None, None)
    ]


def test_keyword_score_includes_every_keyword_in_column_name(spark):
    expected = {
        "website_visits": 500,
        "Traffic_Volume": 230,
        "upload_speed": 170,
        "bandwidth_usage": -330,
        "x": 0,
    }
    df = spark.range(1).selectExpr(*(f"id as {name}" for name in expected))
    assert (
        dict(
            score_targets(df, df.columns)
            .select("column_name", "keyword_score")
            .collect()
        )
        == expected
    )


def test_target_scores_at_cardinality_thresholds(spark):
    expected_scores = {
        "id % 19 as a": -1900,
        "nullif(id % 20, 0) as b": 300,
        "id % 140 as c": 300,
        "id % 141 as d": 150,
        "id % 190 as e": 150,
        "id % 191 as f": -900,
        "id as byte_count": 300,
        "if(id = 0, null, 1) as g": -2000,
    }
    df = spark.range(200).selectExpr(*expected_scores)
    scores = dict(
        score_targets(df, df.columns).select("column_name", "score").collect()
    )
    assert [scores[name] for name in df.columns] == list(expected_scores.values())


def test_choose_target_breaks_ties_by_column_order_unless_overridden(spark):
    df = spark.range(200).selectExpr(
        "id % 2 as flat", "id % 50 as jitter", "id % 50 as delay"
    )
    selection = choose_target(df, df.columns)
    assert selection.target == "jitter"
    assert [(row.feature_name, row.shortlisted) for row in selection.ranking] == [
        ("jitter", True),
        ("delay", True),
        ("flat", False),
    ]
    assert [row.selected for row in choose_target(df, df.columns, "flat").ranking] == [
        False,
        False,
        True,
    ]
    with pytest.raises(ValueError, match="not among"):
        choose_target(df, df.columns, "other")
    with pytest.raises(ValueError, match="no numeric column"):
        choose_target(df, [])
