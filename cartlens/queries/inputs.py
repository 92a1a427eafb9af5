"""Shared query input loaders that select only the requested columns."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.fact import analysis_fact
from cartlens.plans.order_rows import build_fact_items, fact_orders
from cartlens.sources.catalog import Source, load_catalog


def load_fact(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Load the analysis fact table, with one row per delivered order, priced item and review."""
    return analysis_fact(load_catalog(spark, source), columns)


def load_fact_items(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Load one row per order item in the fact table, without clipping outliers."""
    return build_fact_items(load_catalog(spark, source), columns)


def load_fact_orders(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Load one row per order in the fact table."""
    return fact_orders(load_catalog(spark, source), columns)
