"""Queries that run each batch job end to end in a scratch directory kept while Spark is running."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs import exports
from cartlens.jobs.churn_mart import run_churn_mart
from cartlens.jobs.cleaning import run_cleaning, save_fact
from cartlens.jobs.exploration import run_exploration
from cartlens.jobs.profile import run_profile
from cartlens.jobs.quarantine import run_quarantine
from cartlens.jobs.refresh import run_refresh
from cartlens.jobs.statistics import run_statistics
from cartlens.sources.catalog import Source
from cartlens.sources.scratch import create_scratch_dir


def customer_churn_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with spend, review score, preferences and a 90-day churn flag."""
    return run_churn_mart(spark, source, create_scratch_dir(spark))


def raw_data_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, columns, missing values and duplicate rows in each raw table."""
    return run_profile(spark, source, create_scratch_dir(spark))


def raw_data_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine raw rows that fail validation and return failure counts per column."""
    return run_quarantine(spark, source, create_scratch_dir(spark))


def analysis_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Clean, validate, save and return the 50-column fact table used by all analyses."""
    return run_cleaning(spark, source, create_scratch_dir(spark))


def exploration_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report key metrics for trends, retention, order value, delivery, categories and payments."""
    return run_exploration(spark, _prepare_target_with_fact(spark, source))


def statistics_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the results of the two significance tests on delivery and review scores."""
    return run_statistics(spark, _prepare_target_with_fact(spark, source))


def bi_order_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the order-level dataset for BI dashboards."""
    return exports.run_order_export(spark, _prepare_target_with_fact(spark, source))


def bi_customer_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the customer-level dataset for BI dashboards."""
    return exports.run_customer_export(spark, _prepare_target_with_fact(spark, source))


def fact_csv_reload(spark: SparkSession, source: Source) -> DataFrame:
    """Round-trip the fact table through CSV, restoring its column types and review text."""
    return exports.run_fact_export(spark, _prepare_target_with_fact(spark, source))


def order_kpi_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Return value, freight share, delay and review score per order, without double counting."""
    return exports.run_order_kpi_mart(spark, source, create_scratch_dir(spark))


def full_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Run the pipeline from raw tables to BI exports and return each stage's output size."""
    return run_refresh(spark, source, create_scratch_dir(spark))


def _prepare_target_with_fact(spark: SparkSession, source: Source) -> str:
    target_dir = create_scratch_dir(spark)
    save_fact(spark, source, target_dir)
    return target_dir
