import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit

from ebbcast.functions import roles
from ebbcast.operators.cleaning import MAX_INLINE_LABELS, CleaningModel
from ebbcast.operators.encoding import LabelDictionary, expand_times
from ebbcast.operators.grouped_cleaning import STEPS_PER_PLAN, clean_groups
from ebbcast.operators.imputation import FillValue, fill_missing, fit_medians, fit_modes
from ebbcast.operators.outliers import drop_outliers, fit_fences, report_outliers
from ebbcast.operators.profiling import profile_columns
from ebbcast.operators.pruning import PruningRules, evaluate_pruning_rules
from ebbcast.operators.scaling import fit_ranges, scale_columns
from ebbcast.sources.tables import create_small_dataframe
from tests.samples import pandas_to_spark

NAN, INF = float("nan"), float("inf")

# Synthetic 200-row table: column name -> (SQL expression over the row id, expected reason to keep or drop it).
DIRTY_COLUMNS = {
    "timestamp": (
        "string(timestamp_ntz'2024-01-05' + make_dt_interval(0, id))",
        "time_name",
    ),
    "end_date": ("if(id = 9, 'junk', '2024-03-01')", "time_name"),
    "response_time": ("double(id % 40)", "time_name"),
    "seen": ("date_add(date'2024-01-01', int(id))", "time_name"),
    "website_visits": ("if(id % 19 = 0, null, 100 + id % 50)", "traffic_name"),
    "session_id": ("id", "traffic_name"),
    "status": ("'up'", "status_name"),
    "service": ("string(null)", "status_name"),
    "site": ("'hall'", "constant"),
    "sparse_a": ("if(id < 140, null, double(id))", "default"),
    "sparse_b": ("if(id < 141, null, double(id))", "mostly_null"),
    "seq_a": ("id % 190", "default"),
    "seq_b": ("id % 191", "id_like"),
    "huge": ("9007199254740993 + id", "id_like"),
    "class_no": ("id", "default"),
    "busy": ("id % 3 = 0", "default"),
    "note": ("repeat(if(id % 2 = 0, 'x', 'y'), 201)", "long_text"),
    "link": ("'https://example.invalid/' || id % 5", "structured_text"),
}


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.range(200).selectExpr(
        "id", *(f"{sql} as {name}" for name, (sql, _) in DIRTY_COLUMNS.items())
    )


@pytest.fixture(scope="module")
def fitted(dirty):
    return CleaningModel.fit(
        dirty.withColumn("nested", array("id")), [*DIRTY_COLUMNS, "nested"]
    )


def values(df, column):
    return [row[column] for row in df.collect()]


def test_pruning_rules_report_expected_reasons(dirty, fitted):
    reasons = {name: reason for name, (_, reason) in DIRTY_COLUMNS.items()}
    # Column profiles have no type information, so date columns without a time-like name are not detected.
    verdicts_df = (
        PruningRules()
        .judge(profile_columns(dirty, list(reasons)))
        .select("column_name", "reason")
    )
    assert dict(verdicts_df.collect()) == {**reasons, "seen": "id_like"}
    assert {verdict.column: verdict.reason for verdict in fitted.verdicts} == {
        **reasons,
        "nested": "unsupported_type",
    }


def test_pruning_thresholds_and_exemptions_are_configurable(dirty):
    verdicts = evaluate_pruning_rules(
        dirty, ["seq_a", "site"], PruningRules(keep=["site"], min_std_over_range=0.5)
    )
    assert [verdict.reason for verdict in verdicts] == ["low_variation", "requested"]


def test_selects_columns_by_role(dirty):
    assert roles.time_columns(dirty) == ["timestamp", "end_date", "seen"]
    assert roles.traffic_columns(dirty) == ["id", "website_visits", "session_id"]
    assert roles.status_columns(dirty) == ["status", "service"]
    assert roles.categorical_columns(dirty) == [
        "status",
        "service",
        "site",
        "note",
        "link",
    ]


def test_cleaned_features_are_non_null_and_in_unit_range(dirty, fitted):
    cleaned_pdf = fitted.transform(dirty).toArrow().to_pandas()
    assert len(cleaned_pdf) == fitted.clean_rows == 200
    assert ((cleaned_pdf >= 0) & (cleaned_pdf <= 1)).all(axis=None)
    assert set(cleaned_pdf.status) == set(cleaned_pdf.service) == {0}
    assert fitted.expanded == ["timestamp", "seen"]
    assert list(cleaned_pdf.columns[-11:-8]) == [
        "busy",
        "timestamp_hour",
        "timestamp_dayofweek",
    ]
    assert fitted.target_candidates == list(cleaned_pdf.columns[:-10])
    assert fitted.report()["dropped_columns"]["end_date"] == "unparsed_time"
    assert fitted.report()["filled_values"] == {
        "website_visits": 11,
        "sparse_a": 140,
        "service": 200,
    }


def test_saved_model_round_trips_and_transforms_new_rows(
    spark, dirty, fitted, tmp_path
):
    fitted.save(spark, str(tmp_path))
    loaded = CleaningModel.load(spark, str(tmp_path))
    assert loaded == fitted
    overrides = {
        "response_time": lit(390.0),
        "timestamp": lit("soon"),
        "status": lit("down"),
    }
    row = loaded.transform_all(dirty.limit(1).withColumns(overrides)).first()
    assert (row.outlier_column, row.response_time, row.status) == (
        "response_time",
        10,
        0,
    )
    assert row.timestamp_hour is None and row.timestamp_month is None


@pytest.mark.parametrize("label_count", [3, MAX_INLINE_LABELS + 1])
def test_unseen_label_gets_next_unused_code(spark, tmp_path, label_count):
    df = spark.range(600).selectExpr(
        f"format_string('t%03d', id % {label_count}) as type"
    )
    CleaningModel.fit(df, ["type"]).save(spark, str(tmp_path))
    loaded = CleaningModel.load(spark, str(tmp_path))
    assert (loaded.dictionary is not None) == (label_count > MAX_INLINE_LABELS)
    encoded_df = loaded.transform(
        create_small_dataframe(
            spark, enumerate(["t001", "new", None]), "id int, type string"
        ),
        ["id"],
    )
    assert sorted(encoded_df.collect()) == [
        (0, 1 / (label_count - 1)),
        (1, label_count / (label_count - 1)),
        (2, 0),
    ]


def test_handles_special_characters_in_column_names_and_labels(spark):
    columns = ["cell no. `1`", "it's a \\ type", "ناحیه, time"]
    labels = ["it's", "a\\b", "${x}", "two\nlines", "📡"]
    rows = [(i, label, "2024-02-29") for i, label in enumerate([*labels, "it's", None])]
    df = create_small_dataframe(spark, rows, "a int, b string, c string").toDF(*columns)
    cleaned_df = CleaningModel.fit(df, columns, PruningRules(keep=columns)).transform(
        df
    )
    assert cleaned_df.columns[:3] == [*columns[:2], "ناحیه, time_hour"]
    assert values(cleaned_df, columns[1]) == [
        sorted(labels).index(label) / 4 for label in [*labels, "it's", "it's"]
    ]


def test_handles_empty_input(dirty):
    model = CleaningModel.fit(dirty.where("id < 0"), list(DIRTY_COLUMNS))
    assert (model.input_rows, model.clean_rows) == (0, 0)
    assert model.transform(dirty.where("id < 0")).count() == 0


def test_all_columns_can_be_pruned(dirty):
    model = CleaningModel.fit(dirty, ["site", "seq_b"])
    assert model.shapes() == [
        ("loaded", 200, 2),
        ("pruned", 200, 0),
        ("filtered", 200, 0),
        ("final", 200, 0),
    ]


def test_median_imputation_interpolates_and_ignores_non_finite_values(spark):
    df = create_small_dataframe(
        spark,
        [(x, None) for x in [1.0, 2.0, 3.0, 4.0, None, NAN, INF]],
        "x double, void int",
    )
    imputed_df = fill_missing(df, fit_medians(df, ["x", "void"]))
    assert values(imputed_df, "x") == [1, 2, 3, 4, 2.5, 2.5, 2.5]
    assert set(values(imputed_df, "void")) == {0}


def test_mode_imputation_breaks_ties_by_smallest_label(spark):
    df = create_small_dataframe(
        spark,
        [(x, None) for x in [*"bacbac", "", None, None, None]],
        "x string, void string",
    )
    assert [
        (fill.value, fill.filled_count) for fill in fit_modes(df, ["x", "void"])
    ] == [("a", 3), ("Unknown", 10)]


def test_outlier_fences_are_fitted_sequentially_on_remaining_rows(spark):
    rows = zip(
        [1, 2, 3, 4, 5, 6, 7, 100], [1, 2, 3, 4, 5, 6, 12, 50], [0, 0, 0, 0, 0, 9, 0, 0]
    )
    df = create_small_dataframe(spark, rows, "a int, b int, c int")
    fences = fit_fences(df, ["a", "b", "c"])
    assert [(fence.q1, fence.q3) for fence in fences] == [
        (2.75, 6.25),
        (2.5, 5.5),
        (0, 0),
    ]
    assert values(drop_outliers(df, fences), "a") == [1, 2, 3, 4, 5, 6]
    report_df = report_outliers(df, fences).select(
        "rows_before", "removed", "upper_fence", "total_removed_pct"
    )
    assert report_df.collect() == [(8, 1, 11.5, 12.5), (7, 1, 10, 25), (6, 0, None, 25)]


def test_outlier_filter_keeps_boundary_and_missing_values(spark):
    df = create_small_dataframe(
        spark,
        enumerate([-1.5, 2.0, 3.0, 4.0, 7.0, None, NAN, -INF]),
        "id int, x double",
    )
    assert values(drop_outliers(df, fit_fences(df, ["x"])), "id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_drops_missing_values_when_fill_value_is_an_outlier(spark):
    df = create_small_dataframe(
        spark,
        enumerate([1.0, 2.0, 3.0, 4.0] * 3 + [None, NAN, -INF]),
        "id int, x double",
    )
    assert values(
        drop_outliers(df, fit_fences(df, ["x"], [FillValue("x", 50.0, 12, 3)])), "id"
    ) == list(range(12))


def test_scaling_preserves_nulls_and_maps_constants_to_zero(spark):
    df = create_small_dataframe(
        spark, [(10.0, 3), (20.0, 3), (30.0, None), (INF, 3)], "x double, same int"
    )
    scaled_df = scale_columns(df, fit_ranges(df, ["x", "same"])[0])
    assert scaled_df.collect() == [(0, 0), (0.5, 0), (1, None), (None, 0)]


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    expected_parts = {
        "2024-01-06 23:00:00": (23, 5, 1, 1, 6),
        "2025-03-09 02:30:00": (2, 6, 1, 3, 9),
        "0001-01-01": (0, 0, 0, 1, 1),
    }
    invalid = [
        "2025-02-30",
        "0000-01-01",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01 24:00:00",
    ]
    invalid += ["2024-1-1", "۲۰۲۴-۰۱-۰۱", ""]
    df = create_small_dataframe(
        spark, zip([*expected_parts, *invalid, None]), "time string"
    )
    assert expand_times(df, ["time"]).collect() == [
        *expected_parts.values(),
        *[(None,) * 5] * (len(invalid) + 1),
    ]


def assert_labels_round_trip(spark):
    labels = [
        "b",
        "B",
        "",
        " b",
        "\u00e9",
        "e\u0301",
        "\uffff",
        "😀",
        *(f"10.1.0.{host}" for host in range(30)),
    ]
    rows = list(enumerate([*labels, *["b"] * 40, *[None] * 30]))
    df = create_small_dataframe(spark, rows, "id int, label string")
    dictionary = LabelDictionary.fit(df, ["label"])
    encoded_df = dictionary.encode(df, ["label"])
    codes = {label: code for code, label in enumerate(sorted(labels))}
    assert sorted(encoded_df.collect()) == [
        (row_id, codes.get(label)) for row_id, label in rows
    ]
    assert sorted(dictionary.decode(encoded_df, ["label"]).collect()) == rows


def test_label_encoding_uses_code_point_order_and_round_trips(spark):
    assert_labels_round_trip(spark)


def test_label_encoding_is_unchanged_with_broadcasts_disabled(spark, no_broadcasts):
    assert_labels_round_trip(spark)


def test_grouped_cleaning_matches_cleaning_each_group_separately(spark, any_group_size):
    df = spark.range(70).selectExpr(
        "id",
        "case when id < 60 then 'hot' when id < 69 then 'void' else 'single' end as source",
        "case when id % 11 = 0 or id between 60 and 68 then null when id = 7 then 1e6 else sin(id) end as size",
        "if(id % 7 = 1 or id between 60 and 68, null, if(id = 7, 'only on an outlier', string(id % 3))) as kind",
    )
    actual = clean_groups(df, ["source"], ["id"], ["size", "kind"]).collect()
    for source in ("hot", "void", "single"):
        group_df = df.where(col("source") == source)
        cleaned_df = CleaningModel.fit(
            group_df, ["size", "kind"], PruningRules(keep=["size", "kind"])
        ).transform(group_df, ["id"])
        expected = [
            (source, pos, *row) for pos, row in enumerate(sorted(cleaned_df.collect()))
        ]
        assert sorted(row for row in actual if row.source == source) == expected


def test_wide_group_filters_outliers_sequentially_by_column(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(300, STEPS_PER_PLAN + 3))
    ).add_prefix("counter ")
    cleaned_df = clean_groups(
        pandas_to_spark(spark, pdf.assign(source=1, id=pdf.index)),
        ["source"],
        ["id"],
        list(pdf),
    )
    for column in pdf:
        q1, q3 = pdf[column].quantile([0.25, 0.75])
        pdf = pdf[pdf[column].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    actual_pdf = cleaned_df.toArrow().to_pandas().sort_values("pos")
    assert list(actual_pdf.id) == list(pdf.index)
    np.testing.assert_allclose(
        actual_pdf[list(pdf)], (pdf - pdf.min()) / (pdf.max() - pdf.min())
    )
