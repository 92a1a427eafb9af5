"""Customer-level metrics: value, satisfaction, recency, preferences and simple segments.

Rows are aggregated by order and then by customer, both with map-side pre-aggregation, so even a
customer with a third of all rows does not skew a shuffle. When there are no hot customer keys,
`repartition_by_customer` avoids one of the two shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import double, ratio, sum_or_zero
from cartlens.functions.times import days_between, whole_days_between
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.ranking import first_value
from cartlens.operators.skew import find_hot_keys
from cartlens.plans.fact import Grain, validate_grain
from cartlens.sources.schemas import (
    CATEGORY,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage

_METRIC_COLUMNS = (PAYMENT_VALUE, "delivery_time", "review_score")
_ADDRESS_COLUMNS = ("customer_city", "customer_state")

KPI_INPUTS = (CUSTOMER_UNIQUE_ID, "order_id", PURCHASED_AT, *_METRIC_COLUMNS)
PROFILE_INPUTS = (*KPI_INPUTS, *_ADDRESS_COLUMNS, CATEGORY, PAYMENT_TYPE)

# Well above the floating-point error from summing the same amounts in a different order.
SPEND_TOLERANCE = 1e-6


def compute_customer_kpis(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Compute per-customer orders, revenue, last purchase, and mean payment, delivery time and score.

    Rows with a null customer ID form their own group, which `with_recency` needs and then drops.
    """
    orders = fact.groupBy(CUSTOMER_UNIQUE_ID, "order_id").agg(*_order_sum_aggs())
    return orders.groupBy(CUSTOMER_UNIQUE_ID).agg(*_kpi_aggs(grain))


def repartition_by_customer(fact: DataFrame) -> DataFrame:
    """Repartition a materialized fact so both `build_customer_profiles` passes share one shuffle.

    If any customer is a hot key, return the input unchanged and rely on pre-aggregation instead.
    """
    return (
        fact
        if find_hot_keys(fact, CUSTOMER_UNIQUE_ID, ["order_id"])
        else fact.repartition(CUSTOMER_UNIQUE_ID)
    )


def build_customer_profiles(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Compute each customer's KPIs, most frequent category and payment type, and first address.

    The first pass counts a customer's rows by order, by category and by payment type; the second
    selects the modes. Ties go to the lexicographically smallest value. City and state each take
    their earliest non-null value.
    """
    groupings = [("order_id", *_ADDRESS_COLUMNS), (CATEGORY,), (PAYMENT_TYPE,)]
    # Unlike grouping sets, explode preserves the partitioning by customer.
    exploded = fact.withColumn(
        "_grouping", F.explode(F.lit(list(range(len(groupings)))))
    )
    keys = [
        F.when(F.col("_grouping") == grouping_id, F.col(name)).alias(name)
        for grouping_id, names in enumerate(groupings)
        for name in names
    ]
    counts = exploded.groupBy(CUSTOMER_UNIQUE_ID, *keys).agg(
        F.count("*").alias("row_count"), *_order_sum_aggs()
    )
    return counts.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *_kpi_aggs(grain),
        first_value(PAYMENT_TYPE, -F.col("row_count")).alias("payment_type"),
        first_value(CATEGORY, -F.col("row_count")).alias("top_category"),
        *(
            first_value(name, "last_purchase", "order_id").alias(name)
            for name in _ADDRESS_COLUMNS
        ),
    )


def with_recency(
    customers: DataFrame, whole_days: bool = False, latest: Column | None = None
) -> DataFrame:
    """Add `recency`, the days from each customer's `last_purchase` to the latest one overall.

    Expects a materialized input and does not use the system clock. Rows with a null customer ID
    count towards the latest timestamp and are then dropped. Pass `latest` if it is available from
    a cheaper source.
    """
    day_diff = whole_days_between if whole_days else days_between
    if latest is None:
        latest = customers.agg(F.max("last_purchase")).scalar()
    return drop_null_rows(customers, [CUSTOMER_UNIQUE_ID]).withColumn(
        "recency", day_diff("last_purchase", latest)
    )


def build_repeat_segments(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Label each non-null customer as one-time or repeat, with spend, review and delivery KPIs."""
    return compute_customer_kpis(
        drop_null_rows(fact, [CUSTOMER_UNIQUE_ID]), grain
    ).select(
        CUSTOMER_UNIQUE_ID,
        "total_orders",
        F.col("total_revenue").alias("total_spent"),
        F.col("avg_review_score").alias("avg_review"),
        "avg_delivery_time",
        F.when(F.col("total_orders") > 1, "Repeat (2+)")
        .otherwise("One-Time")
        .alias("segment"),
    )


def customer_segments(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Extend `build_repeat_segments` with a `value_tier` split at the exact median spend."""
    customers = stage(build_repeat_segments(fact, grain))
    median = double(*exact_quantiles(customers, ["total_spent"], [0.5])["total_spent"])
    is_high_value = F.col("total_spent") > median + SPEND_TOLERANCE
    return customers.withColumn(
        "value_tier", F.when(is_high_value, "High-Value").otherwise("Low-Value")
    )


def segment_profile(segments: DataFrame) -> DataFrame:
    """Compare one-time and repeat customers, weighting each customer equally."""
    return segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.avg("total_spent").alias("avg_spend"),
        F.avg("avg_review").alias("avg_review"),
        F.avg("avg_delivery_time").alias("avg_delivery_time"),
    )


def value_tier_profile(segments: DataFrame) -> DataFrame:
    """Compare the mean review score of the two value tiers, weighting each customer equally."""
    return segments.groupBy("value_tier").agg(
        F.count("*").alias("customers"), F.avg("avg_review").alias("avg_review")
    )


def _order_sum_aggs() -> list[Column]:
    aggs = [F.max(PURCHASED_AT).alias("last_purchase")]
    for name in _METRIC_COLUMNS:
        aggs += [F.sum(name).alias(f"{name}_sum"), F.count(name).alias(f"{name}_count")]
    return aggs


def _kpi_aggs(grain: Grain) -> list[Column]:
    """Return KPI aggregates over `_order_sum_aggs` output, ignoring non-order groupings."""
    is_order = F.isnotnull("order_id")

    def total_and_mean(name: str) -> tuple[Column, Column]:
        total = F.when(is_order, F.col(f"{name}_sum"))
        count = F.when(is_order, F.col(f"{name}_count"))
        if validate_grain(grain) == "order":
            return sum_or_zero(ratio(total, count)), F.avg(ratio(total, count))
        return sum_or_zero(total), ratio(F.sum(total), F.sum(count))

    (revenue, avg_payment), (_, avg_delivery_time), (_, avg_score) = map(
        total_and_mean, _METRIC_COLUMNS
    )
    return [
        F.count("order_id").alias("total_orders"),
        revenue.alias("total_revenue"),
        avg_payment.alias("avg_payment"),
        avg_delivery_time.alias("avg_delivery_time"),
        avg_score.alias("avg_review_score"),
        F.max("last_purchase").alias("last_purchase"),
    ]
