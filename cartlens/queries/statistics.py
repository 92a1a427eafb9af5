"""Significance tests, correlations and regressions for the drivers of review score."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import measures, reviews, significance
from cartlens.plans.fact import FACT_KEY
from cartlens.queries.inputs import load_fact
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import APPROVED_AT, SHIPPED_AT


def late_delivery_welch_test(spark: SparkSession, source: Source) -> DataFrame:
    """Compare review scores of late and on-time deliveries using Welch's t-test."""
    return reviews.late_delivery_welch_test(
        load_fact(spark, source, "delay", "review_score")
    )


def delivery_review_pearson_test(spark: SparkSession, source: Source) -> DataFrame:
    """Test the Pearson correlation between delivery time and review score."""
    fact = load_fact(spark, source, "delivery_time", "review_score")
    return reviews.delivery_review_pearson_test(fact)


def delivery_review_linear_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a simple linear regression of review score on delivery time."""
    fact = load_fact(spark, source, "delivery_time", "review_score")
    return reviews.delivery_review_linear_fit(fact)


def delivery_review_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a reproducible uniform sample of 5,000 delivery times and review scores."""
    fact = load_fact(spark, source, *FACT_KEY, "delivery_time", "review_score")
    return reviews.delivery_review_sample(fact)


def correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairwise correlations among seven delivery, review and monetary measures."""
    return measures.compute_measure_correlations(
        load_fact(spark, source, *measures.CORRELATION_COLUMNS)
    )


def review_score_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress review score on delivery time, delay, seller response time, freight and weight."""
    columns = [
        "review_score",
        "delivery_time",
        "delay",
        "freight_value",
        "product_weight_g",
    ]
    return reviews.fit_review_score_regression(
        load_fact(spark, source, *columns, APPROVED_AT, SHIPPED_AT)
    )


def category_payment_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Test category against score and retention, and payment type against score and order value."""
    return significance.compute_category_payment_significance(
        load_catalog(spark, source)
    )
