"""Delivery performance, seller performance and review score queries."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import delivery, measures, open_orders, reviews, sellers
from cartlens.queries.inputs import load_fact, load_fact_items, load_fact_orders
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import PURCHASED_AT
from cartlens.sources.scratch import stage


def delivery_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean and median delivery time, late and on-time rates, and mean delay when late."""
    return delivery.delivery_kpis(
        stage(load_fact(spark, source, "delivery_time", "delay"))
    )


def state_delay_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customer states by late delivery rate."""
    orders_df = load_fact_orders(
        spark, source, "customer_state", "delivery_time", "delay"
    )
    return delivery.compute_state_delay_rates(orders_df)


def route_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute distance, delivery time and late rate by seller state and customer state."""
    return delivery.compute_route_performance(
        load_fact_items(spark, source, *delivery.ROUTE_INPUTS)
    )


def route_delivery_promises(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the promised delivery days each route needs for a 95% on-time rate."""
    return delivery.compute_route_delivery_promises(
        load_fact_items(spark, source, *delivery.PROMISE_INPUTS)
    )


def monthly_service_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order growth, on-time rate, delivery time and review score by month."""
    orders_df = load_fact_orders(
        spark, source, PURCHASED_AT, "delivery_time", "delay", "avg_review_score"
    )
    return delivery.compute_monthly_service_levels(orders_df)


def measure_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute equal-width histograms of payment value, delivery time and delay."""
    return measures.measure_histograms(
        stage(load_fact(spark, source, *measures.HISTOGRAMS))
    )


def review_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of review scores across fact table rows."""
    return reviews.review_distribution(load_fact(spark, source, "review_score"))


def review_by_delivery_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean review score by delivery time in days."""
    return reviews.review_by_delivery_day(
        load_fact(spark, source, "delivery_time", "review_score")
    )


def review_by_delay_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean review score by delay band for early, on-time and late deliveries."""
    return reviews.review_by_delay_band(
        load_fact(spark, source, "delay", "review_score")
    )


def review_by_freight_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean review score by freight cost quintile."""
    return reviews.review_by_freight_band(
        load_fact(spark, source, "freight_value", "review_score")
    )


def score_histogram_by_timeliness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute separate review score histograms for on-time and late deliveries."""
    fact_df = stage(load_fact(spark, source, "delay", "review_score"))
    return reviews.score_histogram_by_timeliness(fact_df)


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sales, response time, missed deadlines, late rate and review score per seller."""
    tables = load_catalog(spark, source)
    items_df = load_fact_items(spark, tables, *sellers.SCORECARD_INPUTS)
    return sellers.build_seller_scorecard(items_df, tables["sellers"])


def seller_performance_score(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sellers by a composite score and flag those that need attention."""
    return sellers.compute_seller_performance_score(seller_scorecard(spark, source))


def open_order_watchlist(spark: SparkSession, source: Source) -> DataFrame:
    """List open orders with their fulfillment stage, days overdue and value."""
    return open_orders.build_open_order_watchlist(load_catalog(spark, source))
