"""Customer and order marts and exports for dashboards.

The marts are built directly from the raw tables, with duplicates removed and no outlier clipping.
The exports are built from the analysis fact table.
"""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import CHURN_DAYS, churn_flag, late_flag
from cartlens.functions.numbers import clip, line_value, percent, ratio, sum_or_zero
from cartlens.operators.cleaning import dedup_rows, drop_null_rows
from cartlens.operators.profiling import value_ranges
from cartlens.plans.customers import (
    KPI_INPUTS,
    PROFILE_INPUTS,
    compute_customer_kpis,
    build_customer_profiles,
    repartition_by_customer,
    with_recency,
)
from cartlens.plans.fact import FACT_KEY, Grain
from cartlens.plans.order_rows import (
    deduplicate_payments_and_geolocation,
    build_fact_baskets,
    build_usable_rows,
)
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    CATEGORY,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage


def drop_orders_without_customer_id(tables: Tables) -> Tables:
    """Filter out orders with a null `customer_id`, which the churn mart excludes."""
    return ChainMap(
        {"shop_orders": drop_null_rows(tables["shop_orders"], ["customer_id"])}, tables
    )


def build_order_lines(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Build the churn mart's input: the usable rows of orders that have a `customer_id`.

    Negative delivery times are clipped to 0 days.
    """
    lines = build_usable_rows(
        deduplicate_payments_and_geolocation(
            drop_orders_without_customer_id(tables), columns
        ),
        columns,
    )
    if "delivery_time" in columns:
        return lines.withColumn("delivery_time", clip("delivery_time", low=0.0))
    return lines


def build_order_line_features(tables: Tables) -> DataFrame:
    """Build order lines with their value, delivery time, late flag and customer coordinates."""
    columns = [
        *FACT_KEY,
        CUSTOMER_UNIQUE_ID,
        PURCHASED_AT,
        "review_score",
        CATEGORY,
        PAYMENT_VALUE,
        PAYMENT_TYPE,
    ]
    columns += ["geolocation_lat", "geolocation_lng"]
    return build_order_lines(
        tables, [*columns, "price", "freight_value", "delivery_time", "delay"]
    ).select(
        *columns,
        line_value("price", "freight_value", null_as_zero=True).alias("order_value"),
        "delivery_time",
        late_flag().alias("is_late_delivery"),
    )


def build_mart_profiles(tables: Tables, grain: Grain = "row") -> DataFrame:
    """Build the churn mart columns that depend only on each customer's own orders."""
    lines = stage(build_order_lines(tables, PROFILE_INPUTS))
    return build_customer_profiles(repartition_by_customer(lines), grain).drop(
        "avg_payment"
    )


def build_churn_mart_from_profiles(
    profiles: DataFrame,
    churn_days: int = CHURN_DAYS,
    latest_purchase: Column | None = None,
) -> DataFrame:
    """Add recency and the churn flag to the materialized output of `build_mart_profiles`."""
    return with_recency(profiles, latest=latest_purchase).select(
        CUSTOMER_UNIQUE_ID,
        "total_orders",
        "total_revenue",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "avg_delivery_time",
        "avg_review_score",
        "recency",
        churn_flag("recency", churn_days).alias("churn_flag"),
        "payment_type",
        "top_category",
        "customer_city",
        "customer_state",
    )


def customer_churn_mart(
    tables: Tables, churn_days: int = CHURN_DAYS, grain: Grain = "row"
) -> DataFrame:
    """Return one row per customer with value, satisfaction, preferences and a churn flag."""
    return build_churn_mart_from_profiles(
        stage(build_mart_profiles(tables, grain)), churn_days
    )


def compute_mart_kpis(tables: Tables) -> DataFrame:
    """Compute the churn mart's orders, revenue and recency, skipping the preference aggregates."""
    kpis = compute_customer_kpis(build_order_lines(tables, KPI_INPUTS))
    customer_totals = kpis.select(
        CUSTOMER_UNIQUE_ID, "total_orders", "total_revenue", "last_purchase"
    )
    return with_recency(stage(customer_totals))


def mart_value_ranges(mart: DataFrame) -> DataFrame:
    """Return a churn mart's recency, order count and revenue ranges to sanity-check a run."""
    return value_ranges(mart, ["recency", "total_orders", "total_revenue"])


def order_kpi_mart(tables: Tables) -> DataFrame:
    """Return value, freight share, delay and review score per order, excluding duplicates."""
    base_columns = ["order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT]
    columns = [
        *base_columns,
        PAYMENT_VALUE,
        "delivery_time",
        "delay",
        "avg_review_score",
    ]
    item_aggs = {
        "item_count": F.count("*"),
        "item_value": F.sum("price"),
        "freight_value": sum_or_zero("freight_value"),
    }
    deduped_tables = deduplicate_payments_and_geolocation(tables, columns)
    return build_fact_baskets(
        deduped_tables, columns, ["price", "freight_value"], **item_aggs
    ).select(
        *base_columns,
        *item_aggs,
        percent("freight_value", line_value("item_value", "freight_value")).alias(
            "freight_pct"
        ),
        F.col(PAYMENT_VALUE).alias("paid_value"),
        "delivery_time",
        "delay",
        late_flag().alias("is_late_delivery"),
        "avg_review_score",
    )


def build_order_export(fact: DataFrame) -> DataFrame:
    """Return the distinct combinations of order, item value, category and review score.

    Despite its name, `total_order_value` is one item's value here. For one row per order, use
    `order_kpi_mart`.
    """
    return dedup_rows(
        fact.select(
            "order_id",
            CUSTOMER_UNIQUE_ID,
            PURCHASED_AT,
            line_value("price", "freight_value").alias("total_order_value"),
            late_flag().alias("is_late_delivery"),
            CATEGORY,
            "review_score",
            "order_status",
        )
    )


def build_customer_export(
    fact: DataFrame, churn_days: int = CHURN_DAYS, grain: Grain = "row"
) -> DataFrame:
    """Return lifetime value, recency in whole days and a 1/0 churn flag per customer."""
    profiles = stage(build_customer_profiles(repartition_by_customer(fact), grain))
    return with_recency(profiles, whole_days=True).select(
        CUSTOMER_UNIQUE_ID,
        "total_orders",
        "total_revenue",
        F.col("avg_payment").alias("avg_order_value"),
        "avg_delivery_time",
        "avg_review_score",
        "recency",
        churn_flag("recency", churn_days, labels=(1, 0)).alias("churn_flag"),
        F.col("payment_type").alias("preferred_payment_type"),
        "top_category",
        F.col("customer_city").alias("location_city"),
        F.col("customer_state").alias("location_state"),
    )
