"""Queries for revenue distribution and revenue by month, category and payment method."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import categories, measures, revenue
from cartlens.plans.order_rows import deduplicate_payments_and_geolocation, fact_orders
from cartlens.queries.inputs import load_fact, load_fact_items
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import (
    CATEGORY,
    INSTALLMENTS,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and revenue per purchase month, flagging the peak month."""
    return revenue.monthly_trend(
        load_fact(spark, source, "order_id", PURCHASED_AT, PAYMENT_VALUE)
    )


def revenue_grain_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly revenue at fact row grain, at order grain and with deduplicated payments."""
    return revenue.compare_revenue_grains(load_catalog(spark, source))


def order_value_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, quartiles, whiskers and outlier counts of payment values."""
    return measures.order_value_box_stats(
        stage(load_fact(spark, source, PAYMENT_VALUE))
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue share of the top 10% of fact rows by payment value."""
    return revenue.revenue_concentration(stage(load_fact(spark, source, PAYMENT_VALUE)))


def payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage, revenue and mean installments per dominant payment method."""
    fact = load_fact(
        spark, source, "order_id", PAYMENT_TYPE, PAYMENT_VALUE, INSTALLMENTS
    )
    return revenue.payment_mix(fact)


def payment_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean review score and order value across payment methods."""
    fact = load_fact(
        spark, source, "order_id", PAYMENT_TYPE, PAYMENT_VALUE, "review_score"
    )
    return revenue.payment_impact(fact)


def installment_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the value and review score of credit card orders by installment count."""
    columns = [PAYMENT_TYPE, PAYMENT_VALUE, INSTALLMENTS, "avg_review_score"]
    deduplicated_tables = deduplicate_payments_and_geolocation(
        load_catalog(spark, source), columns
    )
    return revenue.build_installment_profile(fact_orders(deduplicated_tables, columns))


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category at both fact row grain and order grain."""
    return categories.category_revenue(
        load_fact(spark, source, "order_id", CATEGORY, PAYMENT_VALUE)
    )


def top_bottom_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten and bottom five categories by revenue, with each group's share."""
    return categories.top_bottom_categories(stage(category_revenue(spark, source)))


def worst_rated_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bottom five categories by mean score, among those with at least 50 orders."""
    fact = load_fact(spark, source, "order_id", CATEGORY, "review_score")
    return categories.worst_rated_categories(fact)


def category_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean review score and delivery time across the top ten categories by row count."""
    fact = load_fact(
        spark, source, "order_id", CATEGORY, "review_score", "delivery_time"
    )
    return categories.category_impact(fact)


def top_category_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly orders, late rate and review score for the top ten categories by row count."""
    fact = load_fact(
        spark, source, "order_id", CATEGORY, PURCHASED_AT, "delay", "review_score"
    )
    return categories.top_category_trend(stage(fact))


def category_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Return category pairs purchased in the same order, as candidates for bundling."""
    return categories.category_pair_affinity(
        load_fact_items(spark, source, "order_id", CATEGORY)
    )
