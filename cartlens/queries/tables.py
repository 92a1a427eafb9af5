"""Intermediate tables used to build the fact table and churn mart from the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import marts, order_rows, raw_tables
from cartlens.queries.inputs import load_fact
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import JOINED_COLUMNS


def zip_centroids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the centroid of each zip code prefix."""
    return raw_tables.compute_zip_centroids(load_catalog(spark, source)["geolocation"])


def order_payment_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment total, installment count and dominant payment method per order."""
    return raw_tables.aggregate_payments(load_catalog(spark, source)["order_payments"])


def city_name_standardization(spark: SparkSession, source: Source) -> DataFrame:
    """Map each spelling of a city to a canonical name within its state."""
    return raw_tables.build_city_name_mapping(load_catalog(spark, source))


def joined_order_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Left join orders to customers, items, products, sellers, payments and reviews, uncleaned."""
    return order_rows.build_joined_rows_with_duplicates(load_catalog(spark, source))


def cleaned_order_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return usable joined rows, deduplicated, with nulls imputed and price and freight clipped."""
    return load_fact(spark, source, *JOINED_COLUMNS)


def order_line_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return churn mart lines with value, delivery days, late flag and customer coordinates."""
    return marts.build_order_line_features(load_catalog(spark, source))
