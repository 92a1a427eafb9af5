"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators import prefilter
from cartlens.operators.frames import literal_table
from cartlens.operators.skew import (
    ROWS_PER_TASK_SETTING,
    HotKeys,
    find_hot_keys,
    salted_join,
)
from cartlens.plans.order_rows import build_usable_rows
from cartlens.sources.catalog import Catalog
from cartlens.sources.scratch import stage
from tests.comparison import assert_rows, collect_rows
from tests.shop import Shop


def count_rows_per_partition(df) -> list[int]:
    return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_either_or_both_sides_matches_unsalted_join(spark, how):
    def build_join_input(id_column: str, row_counts: dict):
        keys = [key for key, count in row_counts.items() for _ in range(count)]
        return literal_table(spark, enumerate(keys), f"{id_column} int, k string")

    def build_hot_keys(salt_by: str, salt_counts: dict) -> HotKeys:
        return HotKeys(
            "k", [salt_by], literal_table(spark, salt_counts.items(), "k string, n int")
        )

    left_df = build_join_input(
        "a",
        {"left": 30, "right": 1, "both": 9, "alone": 12, "cold": 2, "x": 1, None: 20},
    )
    right_df = build_join_input(
        "b", {"left": 1, "right": 3, "both": 8, "cold": 2, "y": 1, None: 15}
    )
    left_hot_keys = build_hot_keys("a", {"left": 4, "both": 3, "alone": 2, None: 3})
    right_hot_keys = build_hot_keys("b", {"right": 16, "both": 2, None: 3})
    expected = collect_rows(left_df.join(right_df, "k", how))
    for hot_keys in [
        (left_hot_keys, None),
        (None, right_hot_keys),
        (left_hot_keys, right_hot_keys),
    ]:
        assert_rows(salted_join(left_df, right_df, "k", how, *hot_keys), expected)


def test_hot_keys_are_detected_and_distributed_across_partitions(spark, settings):
    settings(
        {
            ROWS_PER_TASK_SETTING: 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS k"
    )
    hot_keys = find_hot_keys(df, "k", spread_by=["id"])
    assert {row.k for row in hot_keys.slices.collect()} == {0, None}

    joined_df = salted_join(
        df, df.groupBy("k").agg(F.max("id").alias("top")), "k", "left", hot_keys
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("top"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 60_000
    assert max(row[1] for row in partition_stats) < 60_000 / 4


def test_hot_key_is_detected_in_highly_compressible_data(spark):
    duplicates_df = stage(spark.range(3_000_000).select(F.lit("one order").alias("k")))
    assert find_hot_keys(duplicates_df, "k", ["k"]).slices.first().slices in (15, 16)
    assert not find_hot_keys(duplicates_df.limit(100), "k", ["k"])


def test_thousands_of_hot_keys_are_all_salted(spark, settings):
    settings({ROWS_PER_TASK_SETTING: 10})
    df = spark.range(100_000).withColumn("k", F.col("id") % 2500)
    salted_df = find_hot_keys(df, "k", ["id"]).in_own_slice(df, "slice")
    assert (
        salted_df.groupBy("k")
        .agg(F.count_distinct("slice").alias("n"))
        .filter("n < 2")
        .isEmpty()
    )


def test_order_salting_accounts_for_item_review_fanout(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    shop = (
        Shop().order("large", prices=(1.0,) * 3000, scores=(5,) * 3000).order("small")
    )
    df = build_usable_rows(
        Catalog(spark, shop.save(tmp_path)), ["order_item_id", "review_id"]
    )
    partition_sizes = count_rows_per_partition(df)
    assert sum(partition_sizes) == 9_000_001 and max(partition_sizes) < 9_000_000 / 3


@pytest.mark.parametrize(
    ("words", "most_passed"), [(prefilter.FILTER_WORDS, 1000), (200, 5000)]
)
def test_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", words)
    filtered_df = prefilter.prefilter(spark.range(100_000), spark.range(1000), "id")
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.count() <= most_passed
    )


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        salted_join(spark.range(1), spark.range(1), "id", "full")
