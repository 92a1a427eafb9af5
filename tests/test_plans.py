"""Tests for physical plan structure, which determines how queries scale to very large tables."""

import re

import pytest

from cartlens.plans.fact import analysis_fact
from cartlens.queries import customers, delivery, revenue, tables
from cartlens.sources.catalog import Catalog
from tests.comparison import assert_rows
from tests.shop import Shop


@pytest.fixture
def plan_of(settings, capsys):
    """Disable auto broadcast joins and return a function that gets a DataFrame's physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_report_prunes_tables_and_columns_and_pushes_down_filters(
    spark, sample, plan_of
):
    plan = plan_of(delivery.review_distribution(spark, sample))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,order_delivered_customer_date:string",
        "order_id:string,order_item_id:int,price:double",
        "review_id:string,order_id:string,review_score:int",
    ]
    pushed_filters = "".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
    assert (
        "IsNotNull(price)" in pushed_filters
        and "IsNotNull(order_delivered_customer_date)" in pushed_filters
    )


def test_each_table_is_shuffled_once_for_deduplication_and_joins(
    spark, sample, plan_of
):
    plan = plan_of(revenue.monthly_trend(spark, sample))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", plan)
    assert plan.count("Exchange hashpartitioning") == 5
    assert shuffle_keys.count("order_id") == plan.count("FileScan") == 4


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, source: analysis_fact(Catalog(spark, source)),
        tables.joined_order_rows,
        tables.order_line_features,
        customers.first_order_repeat_rates,
        delivery.seller_scorecard,
    ],
    ids=["fact", "joined rows", "order lines", "first orders", "sellers"],
)
def test_row_level_plans_avoid_windows_cross_joins_and_broadcasts(
    spark, awkward, plan_of, query
):
    plan = plan_of(query(spark, awkward))
    assert not re.search(
        "Window|Cartesian|NestedLoop|Broadcast|Python|collect_|percentile", plan
    )


def test_aqe_splits_skewed_lookup_join(spark, settings, tmp_path, plan_of):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.shuffle.partitions": 40,
        }
    )
    shop = Shop().order("0").add("products", "hot")
    items_df = spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS order_id",
        "1 AS order_item_id",
        "if(id % 3 = 0, 'hot', string(id)) AS product_id",
        "1D AS price",
    )
    source = dict(Catalog(spark, shop.save(tmp_path)), order_items=items_df)
    fact_df = analysis_fact(source, ["product_category_name"])
    fact_df.collect()
    assert re.search(r"SortMergeJoin\(skew=true\) \[product_id", plan_of(fact_df))


def test_wide_fact_table_joins_customer_totals_without_extra_shuffle(
    spark, tmp_path, plan_of
):
    shop = (
        Shop()
        .order("o1", prices=(10.0, 10.0))
        .order("o2", bought=2)
        .order("o3", "bo", bought=1)
    )
    fact_df = analysis_fact(
        Catalog(spark, shop.order("o4", None, bought=3).save(tmp_path))
    )
    assert re.search(r"FileScan.*order_status.*Bucketed: true", plan_of(fact_df))
    assert plan_of(fact_df).count("Exchange hashpartitioning(order_id") == 1

    actual_df = fact_df.select(
        "order_id", "customer_total_orders", "customer_total_spent", "recency"
    )
    repeat_customer_rows = [(order_id, 2, 50, 1) for order_id in ("o1", "o1", "o2")]
    assert_rows(
        actual_df, [*repeat_customer_rows, ("o3", 1, 10, 2), ("o4", None, None, None)]
    )
