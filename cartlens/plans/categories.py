"""Product category reports: revenue, review scores and market basket affinity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import is_late
from cartlens.functions.numbers import percent, percent_where, round_even, sum_or_zero
from cartlens.functions.times import month_start
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.frames import union_all
from cartlens.operators.ranking import (
    keep_top_groups,
    top_rows,
    global_window,
    with_row_number,
)
from cartlens.sources.schemas import CATEGORY, PAYMENT_VALUE, PURCHASED_AT
from cartlens.sources.scratch import stage


def category_revenue(fact: DataFrame) -> DataFrame:
    """Compute order count, row-grain `revenue` and order-grain `order_revenue` per category."""
    orders = fact.groupBy(_category(), "order_id").agg(
        F.sum(PAYMENT_VALUE).alias("over_rows"), F.max(PAYMENT_VALUE).alias("once")
    )
    return orders.groupBy("category").agg(
        F.count("*").alias("order_count"),
        sum_or_zero("over_rows").alias("revenue"),
        sum_or_zero("once").alias("order_revenue"),
    )


def top_bottom_categories(
    revenues: DataFrame, top: int = 10, bottom: int = 5
) -> DataFrame:
    """Return the top and bottom categories by revenue, with each group's share of the total.

    Expects materialized `category_revenue` output. Revenue is compared to the cent, and ties are
    broken by ascending category name.
    """
    rounded_revenue = round_even("revenue", 2)
    share = percent(
        F.sum("revenue").over(global_window()), revenues.agg(F.sum("revenue")).scalar()
    )
    return union_all(
        top_rows(revenues, limit, direction(rounded_revenue), "category").select(
            F.lit(side).alias("side"),
            "place",
            "category",
            "revenue",
            share.alias("side_pct"),
        )
        for side, limit, direction in [("top", top, F.desc), ("bottom", bottom, F.asc)]
    )


def worst_rated_categories(
    fact: DataFrame, limit: int = 5, min_orders: int = 50
) -> DataFrame:
    """Return the categories with the lowest mean score among those with at least `min_orders`."""
    categories = fact.groupBy(_category()).agg(
        F.avg("review_score").alias("avg_review"),
        F.count_distinct("order_id").alias("order_count"),
    )
    eligible = categories.filter(F.col("order_count") >= min_orders)
    lowest_rated = top_rows(eligible, limit, F.asc_nulls_last("avg_review"), "category")
    return lowest_rated.select("place", "category", "avg_review", "order_count")


def category_impact(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Compute mean score and delivery time for the top categories by row count, ranked by score."""
    categories = fact.groupBy(_category()).agg(
        F.count("*").alias("row_count"),
        F.avg("review_score").alias("score"),
        F.avg("delivery_time").alias("days"),
        F.count_distinct("order_id").alias("order_count"),
    )
    top_categories = categories.orderBy(F.desc("row_count"), "category").limit(limit)
    return with_row_number(
        top_categories, F.desc_nulls_last("score"), "category"
    ).select(
        "category",
        "place",
        round_even("score", 2).alias("avg_review_score"),
        round_even("days", 2).alias("avg_delivery_time"),
        "order_count",
    )


def top_category_trend(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Compute monthly orders, late rate and mean score for the top categories by row count.

    Expects a materialized fact table.
    """
    top_category_rows = drop_null_rows(
        keep_top_groups(fact, CATEGORY, limit), [PURCHASED_AT]
    )
    return top_category_rows.groupBy(
        _category(), month_start(PURCHASED_AT).alias("order_month")
    ).agg(
        F.count_distinct("order_id").alias("order_count"),
        percent_where(is_late()).alias("late_pct"),
        F.avg("review_score").alias("avg_review_score"),
    )


def category_pair_affinity(items: DataFrame) -> DataFrame:
    """Compute the order co-occurrence count and `lift` for each category pair.

    To avoid a self-join on items, each order is reduced to its set of categories and identical
    baskets are counted together. Every pair exploded from a basket maps to a result row.
    """
    orders = items.groupBy("order_id").agg(
        F.sort_array(F.collect_set(CATEGORY)).alias("basket")
    )
    baskets = stage(orders.groupBy("basket").agg(F.count("*").alias("orders")))

    exploded = baskets.select("*", F.posexplode("basket").alias("index", "category_a"))
    remaining_categories = F.slice("basket", F.col("index") + 2, F.size("basket"))
    pair_counts = (
        exploded.select(
            "category_a", F.explode(remaining_categories).alias("category_b"), "orders"
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("orders").alias("orders_both"))
    )
    category_counts = exploded.groupBy("category_a").agg(
        F.sum("orders").alias("orders_a")
    )
    total_orders = baskets.agg(F.sum("orders")).scalar()
    lift = (F.col("orders_both") / F.col("orders_a")) * (
        total_orders / F.col("orders_b")
    )
    return (
        pair_counts.join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "orders_b"), "category_b")
        .select(*pair_counts.columns, "orders_a", "orders_b", lift.alias("lift"))
    )


def _category() -> Column:
    return F.col(CATEGORY).alias("category")
