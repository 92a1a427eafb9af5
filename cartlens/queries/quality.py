"""Profiling queries for the raw tables, and data quality checks for cleaning and its outputs."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import profiling
from cartlens.plans import marts, order_rows, quality
from cartlens.queries.inputs import load_fact
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import CATEGORY, CUSTOMER_UNIQUE_ID, RAW_SCHEMAS, TEXT
from cartlens.sources.scratch import stage


def table_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row and column counts of each raw table without reading any values."""
    return profiling.table_shapes(load_catalog(spark, source))


def column_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data type and null count of each raw column."""
    return profiling.null_counts(load_catalog(spark, source)).drop("row_count")


def numeric_column_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each raw numeric column."""
    tables = load_catalog(spark, source)
    numeric_tables = [
        name for name in tables if any(f.dataType != TEXT for f in RAW_SCHEMAS[name])
    ]
    return profiling.describe_numeric({name: tables[name] for name in numeric_tables})


def text_column_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, exact distinct count and most frequent value of each raw text column."""
    return profiling.describe_categorical(load_catalog(spark, source))


def order_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last five orders by purchase time."""
    return quality.preview_orders(load_catalog(spark, source)["shop_orders"])


def raw_table_previews(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last five rows of each raw table, unpivoted to one row per cell."""
    return profiling.preview_cells(load_catalog(spark, source))


def foreign_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null keys, orphans and unreferenced parent keys for each raw table foreign key."""
    return quality.build_foreign_key_report(load_catalog(spark, source))


def joined_missing_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the joined columns with missing values, before and after filtering and imputation."""
    return quality.build_missing_values_report(
        order_rows.build_joined_rows(load_catalog(spark, source))
    )


def cleaning_stage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count input, output and dropped rows per cleaning stage of the churn mart and fact table."""
    return quality.audit_cleaning_stages(load_catalog(spark, source))


def outlier_bounds_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return percentile bounds and outlier counts for price, freight and delivery time."""
    usable_rows = order_rows.build_usable_rows(
        load_catalog(spark, source), quality.OUTLIER_MEASURES
    )
    return quality.build_outlier_report(stage(usable_rows))


def fact_validation_report(spark: SparkSession, source: Source) -> DataFrame:
    """Check the fact table for negative delivery times, missing fields and incomplete features."""
    columns = [
        CUSTOMER_UNIQUE_ID,
        CATEGORY,
        *quality.CRITICAL_FIELDS,
        *quality.REQUIRED_FEATURES,
    ]
    return quality.validate_fact(load_fact(spark, source, *columns))


def mart_value_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranges of recency, order count and revenue across churn mart customers."""
    return marts.mart_value_ranges(marts.compute_mart_kpis(load_catalog(spark, source)))
