"""Customer value, churn and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import churn, customers, marts, recommendations, retention
from cartlens.plans.fact import FACT_KEY
from cartlens.plans.order_rows import fact_orders
from cartlens.queries.inputs import load_fact, load_fact_orders
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import (
    CATEGORY,
    PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Label customers as one-time or repeat, and high or low value relative to median spend."""
    return customers.customer_segments(load_fact(spark, source, *customers.KPI_INPUTS))


def segment_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare one-time and repeat customers on spend, review score and delivery time."""
    fact_df = load_fact(spark, source, *customers.KPI_INPUTS)
    return customers.segment_profile(customers.build_repeat_segments(fact_df))


def value_tier_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the mean review scores of customers above and below the median spend."""
    return customers.value_tier_profile(customer_segments(spark, source))


def churn_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overall 90-day churn rate, consistent with the churn mart."""
    tables = marts.drop_orders_without_customer_id(load_catalog(spark, source))
    return churn.churn_rate(
        churn.churn_status(fact_orders(tables, [CUSTOMER_UNIQUE_ID, PURCHASED_AT]))
    )


def churn_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the first purchases of churned (inactive over 180 days) and active customers."""
    measures = ["recency", "review_score", "delivery_time", "total_order_value"]
    return churn.churn_profile(
        load_fact(spark, source, CUSTOMER_UNIQUE_ID, PURCHASED_AT, *FACT_KEY, *measures)
    )


def churn_definition_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the four churn definitions by customer count and revenue per flag combination."""
    return churn.churn_definition_comparison(
        load_fact(spark, source, *customers.KPI_INPUTS)
    )


def churn_dashboard_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a churn and revenue cube over state, top category and payment method."""
    export_df = marts.build_customer_export(
        load_fact(spark, source, *customers.PROFILE_INPUTS)
    )
    return churn.churn_dashboard_cube(export_df)


def monthly_churn_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 90-day churn rate as of the end of each month."""
    return churn.monthly_churn_history(
        load_fact_orders(spark, source, CUSTOMER_UNIQUE_ID, PURCHASED_AT)
    )


def repeat_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentages of one-time and repeat customers."""
    return retention.repeat_rate(
        retention.count_orders_per_customer(
            load_fact_orders(spark, source, CUSTOMER_UNIQUE_ID)
        )
    )


def order_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by number of orders placed."""
    return retention.order_frequency(
        retention.count_orders_per_customer(
            load_fact_orders(spark, source, CUSTOMER_UNIQUE_ID)
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention by month for each monthly acquisition cohort."""
    return retention.compute_cohort_retention(
        load_fact_orders(spark, source, CUSTOMER_UNIQUE_ID, PURCHASED_AT)
    )


def first_order_repeat_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute repeat purchase rates by the first order's timeliness, review score and category."""
    fact_df = load_fact(
        spark,
        source,
        CUSTOMER_UNIQUE_ID,
        PURCHASED_AT,
        *FACT_KEY,
        "delay",
        "review_score",
        CATEGORY
    )
    return retention.compute_first_order_repeat_rates(fact_df)


def retention_target_list(spark: SparkSession, source: Source) -> DataFrame:
    """List one-time customers to target with service recovery or re-engagement campaigns."""
    fact_df = load_fact(
        spark,
        source,
        CUSTOMER_UNIQUE_ID,
        PURCHASED_AT,
        "order_id",
        "delay",
        "review_score",
        PAYMENT_VALUE,
    )
    return retention.build_retention_target_list(fact_df)


def high_value_customers_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers in the top spend decile whose latest order was late or poorly reviewed."""
    return retention.find_high_value_customers_at_risk(
        marts.order_kpi_mart(load_catalog(spark, source))
    )


def repeat_purchase_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute survival curves for time to repeat purchase, by first-delivery timeliness."""
    orders_df = load_fact_orders(
        spark, source, "order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT, "delay"
    )
    return retention.compute_repeat_purchase_survival(orders_df)


def product_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend the top five products for each customer based on co-purchase counts."""
    fact_df = load_fact(spark, source, *recommendations.RECOMMENDATION_INPUTS)
    return recommendations.recommend_products(stage(fact_df))
