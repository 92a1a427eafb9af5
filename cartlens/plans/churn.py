"""Customer churn rates, profiles and trends."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.labels import ACTIVE, CHURN_DAYS, CHURNED, churn_flag
from cartlens.functions.numbers import percent, round_even, sum_or_zero
from cartlens.functions.times import days_between, month_start, month_range
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.ranking import first_row_per_key, global_window
from cartlens.operators.sketches import rolling_distinct
from cartlens.plans.customers import compute_customer_kpis, with_recency
from cartlens.plans.fact import FACT_KEY, Grain
from cartlens.sources.schemas import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from cartlens.sources.scratch import stage

LONG_CHURN_DAYS = 180


def churn_status(orders: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Compute each customer's `churn_flag` using only purchase timestamps."""
    customers = stage(
        orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.max(PURCHASED_AT).alias("last_purchase")
        )
    )
    return with_recency(customers).withColumn(
        "churn_flag", churn_flag("recency", churn_days)
    )


def churn_rate(customers: DataFrame) -> DataFrame:
    """Compute churned and active counts and percentages from the churn mart or `churn_status`."""
    customer_count = F.count("*")
    churned = F.count_if(F.col("churn_flag") == CHURNED)
    active = F.count_if(F.col("churn_flag") == ACTIVE)
    return customers.agg(
        customer_count.alias("customers"),
        churned.alias("churned"),
        active.alias("active"),
        percent(churned, customer_count).alias("churned_pct"),
        percent(active, customer_count).alias("active_pct"),
    )


def churn_profile(fact: DataFrame, churn_days: int = LONG_CHURN_DAYS) -> DataFrame:
    """Compare churned and active customers using the metrics on each customer's first fact row."""
    order_by = [PURCHASED_AT, *FACT_KEY]
    metrics = ["recency", "review_score", "delivery_time", "total_order_value"]
    df = drop_null_rows(fact, [CUSTOMER_UNIQUE_ID]).select(
        CUSTOMER_UNIQUE_ID, *order_by, *metrics
    )
    return (
        first_row_per_key(df, CUSTOMER_UNIQUE_ID, order_by)
        .groupBy(churn_flag("recency", churn_days).alias("churn_flag"))
        .agg(
            F.count("*").alias("customers"),
            round_even(F.avg("review_score"), 2).alias("avg_review_score"),
            round_even(F.avg("delivery_time"), 2).alias("avg_delivery_time"),
            round_even(F.avg("total_order_value"), 2).alias("avg_order_value"),
        )
    )


def churn_definition_comparison(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Aggregate customers and revenue by each combination of the four churn definitions' flags."""
    kpis = compute_customer_kpis(fact, grain)
    customers = stage(
        kpis.select(
            CUSTOMER_UNIQUE_ID, "total_orders", "total_revenue", "last_purchase"
        )
    )
    flag_values = (True, False)
    segments = (
        with_recency(customers)
        .groupBy(
            (F.col("total_orders") == 1).alias("never_reordered"),
            churn_flag("recency", CHURN_DAYS, flag_values).alias("over_90_days"),
            churn_flag(F.floor("recency"), CHURN_DAYS, flag_values).alias(
                "over_90_whole_days"
            ),
            churn_flag("recency", LONG_CHURN_DAYS, flag_values).alias("over_180_days"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
    share = percent("customers", F.sum("customers").over(global_window()))
    return segments.select(
        *segments.columns[:-1], share.alias("customer_pct"), "total_revenue"
    )


def churn_dashboard_cube(export: DataFrame) -> DataFrame:
    """Build a churn and revenue cube from the customer export by state, category and payment type.

    The `all_` flags distinguish a rolled-up dimension from a null value.
    """
    dimensions = {
        "location_state": "all_states",
        "top_category": "all_categories",
        "preferred_payment_type": "all_payment_types",
    }
    churned_revenue = F.when(F.col("churn_flag") == 1, F.col("total_revenue"))
    # Pre-aggregate by all dimensions, because the cube expands each input row into eight.
    aggregated = export.groupBy(*dimensions).agg(
        F.count("*").alias("customers"),
        F.sum("churn_flag").alias("churned"),
        F.sum("total_revenue").alias("total_revenue"),
        sum_or_zero(churned_revenue).alias("churned_revenue"),
    )
    cube = aggregated.cube(*dimensions).agg(
        *((F.grouping(name) == 1).alias(flag) for name, flag in dimensions.items()),
        *(
            F.sum(name).alias(name)
            for name in aggregated.columns
            if name not in dimensions
        ),
    )
    return cube.select(
        *dimensions.values(),
        *dimensions,
        "customers",
        "churned",
        percent("churned", "customers").alias("churn_pct"),
        "total_revenue",
        "churned_revenue",
    )


def monthly_churn_history(orders: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Compute the churn rate as of each month's last purchase.

    Counts active customers to avoid a customer-by-month cross join: a customer's last purchase in
    a month only covers the few months in the churn window, or until their next purchase.
    """
    monthly_purchases = stage(get_monthly_last_purchases(orders))
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("order_month")
    lookahead_months = math.ceil(churn_days / 28)
    end_month = F.least(
        F.add_months("order_month", lookahead_months),
        F.add_months(F.lead("order_month").over(customer_window), -1),
    )
    customer_months = monthly_purchases.select(
        "last_purchase",
        F.min("order_month").over(customer_window).alias("first_month"),
        month_range("order_month", end_month).alias("months"),
    ).select("last_purchase", "first_month", F.explode("months").alias("order_month"))

    # Safe to broadcast: one row per calendar month is under 120,000 rows for four-digit years.
    month_ends = monthly_purchases.groupBy("order_month").agg(
        F.max("last_purchase").alias("as_of")
    )
    monthly_counts = (
        customer_months.join(F.broadcast(month_ends), "order_month")
        .groupBy("order_month", "as_of")
        .agg(
            F.count_if(F.col("first_month") == F.col("order_month")).alias(
                "new_customers"
            ),
            F.count_if(days_between("last_purchase", "as_of") <= churn_days).alias(
                "active"
            ),
        )
        .withColumn(
            "customers",
            F.sum("new_customers").over(global_window().orderBy("order_month")),
        )
    )
    churned = F.col("customers") - F.col("active")
    return monthly_counts.select(
        "order_month",
        "as_of",
        "customers",
        "new_customers",
        churned.alias("churned"),
        "active",
        percent(churned, "customers").alias("churn_pct"),
    )


def estimate_active_customers(
    orders: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Count orders and approximate distinct customers over each date's rolling churn window."""
    valid_orders = drop_null_rows(orders, [CUSTOMER_UNIQUE_ID, PURCHASED_AT])
    purchases = valid_orders.select(
        F.col(PURCHASED_AT).cast("date").alias("as_of_date"), CUSTOMER_UNIQUE_ID
    )
    rolling_counts = rolling_distinct(
        purchases, "as_of_date", CUSTOMER_UNIQUE_ID, churn_days
    )
    return rolling_counts.toDF("as_of_date", "window_orders", "active_estimate")


def get_monthly_last_purchases(orders: DataFrame) -> DataFrame:
    """Return the `last_purchase` per customer and `order_month`, excluding null keys.

    This bounds a per-customer window partition by the number of months, regardless of order count.
    """
    return (
        drop_null_rows(orders, [CUSTOMER_UNIQUE_ID, PURCHASED_AT])
        .groupBy(CUSTOMER_UNIQUE_ID, month_start(PURCHASED_AT).alias("order_month"))
        .agg(F.max(PURCHASED_AT).alias("last_purchase"))
    )
