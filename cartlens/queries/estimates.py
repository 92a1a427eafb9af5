"""Single-pass approximate aggregations for tables where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import sketches
from cartlens.plans import churn
from cartlens.plans.order_rows import build_usable_rows
from cartlens.queries.inputs import load_fact_orders
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import (
    GEOLOCATION_ZIP,
    PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)

QUANTILE_MEASURES = ("price", "freight_value", PAYMENT_VALUE, "delivery_time")
PERCENTILES = (1, 25, 50, 75, 99)

# Raw columns that tend to be skewed toward a few values.
CONCENTRATED_COLUMNS = {
    "geolocation": (GEOLOCATION_ZIP,),
    "order_items": ("seller_id", "product_id"),
    "shop_customers": ("customer_city",),
}


def approx_fact_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate clipping bounds and quartiles of the fact table's main measures before clipping."""
    unclipped_df = build_usable_rows(load_catalog(spark, source), QUANTILE_MEASURES)
    return sketches.approx_quantiles(unclipped_df, QUANTILE_MEASURES, PERCENTILES)


def approx_distinct_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of each string column in the raw tables."""
    return sketches.approx_distinct_counts(load_catalog(spark, source))


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily counts of customers with a purchase in the trailing 90-day churn window."""
    return churn.estimate_active_customers(
        load_fact_orders(spark, source, CUSTOMER_UNIQUE_ID, PURCHASED_AT)
    )


def approx_frequent_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find zip prefixes, sellers, products and cities in at least 1% of their table's rows."""
    tables = load_catalog(spark, source)
    projected_tables = {
        name: tables[name].select(*columns)
        for name, columns in CONCENTRATED_COLUMNS.items()
    }
    return sketches.frequent_values(projected_tables).drop("table_name")
