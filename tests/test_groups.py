import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from ebbcast.operators.groups import Groups, top_n_per_group, join_dictionary
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.ordering import add_row_index
from tests.samples import pandas_to_spark


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data: 50% hot key, 20% null key, and one large group whose values and labels are all null."""
    rng = np.random.default_rng(3)
    keys = (
        ["hot"] * 150
        + [None] * 60
        + ["void"] * 30
        + [f"key {i % 17}" for i in range(59)]
        + ["single"]
    )
    pdf = pd.DataFrame(
        {
            "key": keys,
            "id": rng.permutation(len(keys)),
            "value": np.where(
                rng.random(len(keys)) < 0.2, np.nan, rng.normal(size=len(keys))
            ),
            "label": rng.choice(["b", "a", "B", "", "é", None], len(keys)),
        }
    )
    pdf.loc[pdf.key == "void", ["value", "label"]] = None
    return pdf.sort_values("id", ignore_index=True)


def every_step(rows, steps):
    rows = steps.with_totals(rows, size=count("*"))
    rows = steps.with_quantiles(rows, "quartile", col("value"), [0.25]).withColumn(
        "quartile", get("quartile", 0)
    )
    rows = steps.with_code(steps.with_mode(rows, "mode", "label"), "code", "label")
    return steps.with_earlier(
        steps.with_position(rows, ["id"]), earlier=(F.sum, col("id"))
    )


def check_group_operations(spark, skewed):
    df = pandas_to_spark(spark, skewed)
    result = (
        Groups.measure(df, ["key"])
        .apply(df, every_step)
        .toArrow()
        .to_pandas()
        .set_index("id")
    )
    assert len(result) == len(skewed)
    for _, group in skewed.groupby("key", dropna=False):
        actual = result.loc[group.id]
        labels = sorted(group.label.dropna().unique())
        assert list(actual.pos) == list(range(len(group)))
        assert set(actual["size"]) == {len(group)}
        assert set(actual["mode"]) == {min(group.label.mode(), default=None)}
        np.testing.assert_allclose(actual.quartile, group.value.quantile(0.25))
        np.testing.assert_array_equal(
            actual.code, group.label.map(labels.index, na_action="ignore").astype(float)
        )
        np.testing.assert_array_equal(actual.earlier, group.id.cumsum().shift())


def test_group_operations_match_pandas(spark, skewed, any_group_size):
    check_group_operations(spark, skewed)


def test_group_operations_match_pandas_without_broadcast(spark, skewed, no_broadcasts):
    check_group_operations(spark, skewed)


def test_dictionary_too_large_to_broadcast_uses_salted_join(
    spark, skewed, no_broadcasts
):
    df = pandas_to_spark(spark, skewed)
    lookup_df = (
        df.where("key != 'single'").selectExpr("key", "length(key) as code").distinct()
    )
    joined_df = join_dictionary(df, LookupTable.of(lookup_df, ["key"]))
    expected = [
        (row.id, None if row.key in (None, "single") else len(row.key))
        for row in skewed.itertuples()
    ]
    assert sorted(joined_df.select("id", "code").collect()) == expected
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_top_n_applies_partial_limit_before_shuffle(spark, skewed, capsys):
    top_df = top_n_per_group(
        pandas_to_spark(spark, skewed), ["key"], ["id"], 3, "place"
    )
    assert sorted(row.id for row in top_df.collect()) == list(
        skewed.groupby("key", dropna=False).head(3).id
    )
    top_df.explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_index_is_contiguous_for_any_partitioning(spark, configure, partitions):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 3000, 1, partitions).selectExpr(
        "if(id % 3 = 0, 77, id * 7919 % 3001) as key"
    )
    indexed_df, row_count = add_row_index(df, ["key"])
    sorted_rows = sorted(indexed_df.select("pos", "key").collect())
    assert row_count == 3000
    assert sorted_rows == list(enumerate(sorted(row.key for row in df.collect())))


def test_duplicate_rows_are_indexed_across_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    indexed_df, _ = add_row_index(
        spark.range(0, 4000, 1, 8).selectExpr("id div 4000 as key"), ["key"]
    )
    assert len(indexed_df.inputFiles()) >= 3
    assert sorted(row.pos for row in indexed_df.collect()) == list(range(4000))


def test_row_index_handles_empty_input(spark):
    indexed_df, row_count = add_row_index(spark.range(0), ["id"])
    assert (row_count, indexed_df.collect()) == (0, [])


def test_prepare_runs_once_each_for_small_and_large_groups(spark):
    df = spark.range(30).selectExpr("least(id, 3) as key", "id")
    prepare_calls = []

    def prepare(subset_df, groups):
        prepare_calls.append((subset_df.count(), groups.large_count))
        return subset_df.selectExpr("key", "-id as id")

    indexed_df = Groups.measure(df, ["key"], 20).apply(
        df, lambda subset_df, ops: ops.with_position(subset_df, ["id"]), prepare
    )
    assert prepare_calls == [(3, 0), (27, 1)]
    assert dict(indexed_df.select("id", "pos").collect()) == {
        -i: 0 if i < 3 else 29 - i for i in range(30)
    }
