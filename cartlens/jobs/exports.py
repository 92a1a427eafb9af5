"""Jobs that export dashboard datasets, mainly as CSV from the saved fact table."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.labels import CHURN_DAYS
from cartlens.plans.fact import Grain
from cartlens.plans.marts import (
    build_customer_export,
    build_order_export,
    order_kpi_mart,
)
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.csv_files import write_csv
from cartlens.sources.saved_fact import read_fact, read_fact_csv, write_fact_csv
from cartlens.sources.storage import join_path, write_table

ORDER_EXPORT = "bi_order_export"
CUSTOMER_EXPORT = "bi_customer_export"
FACT_EXPORT = "analysis_fact_csv"
ORDER_KPI_MART = "order_kpi_mart"


def run_order_export(spark: SparkSession, target: str) -> DataFrame:
    """Write and return the order-level dashboard export. Requires a saved fact table."""
    export = build_order_export(read_fact(spark, target))
    write_csv(export, join_path(target, ORDER_EXPORT))
    return export


def run_customer_export(
    spark: SparkSession, target: str, churn_days: int = CHURN_DAYS, grain: Grain = "row"
) -> DataFrame:
    """Write and return the customer-level dashboard export. Requires a saved fact table."""
    export = build_customer_export(read_fact(spark, target), churn_days, grain)
    write_csv(export, join_path(target, CUSTOMER_EXPORT))
    return export


def run_fact_export(spark: SparkSession, target: str) -> DataFrame:
    """Export the saved fact table as CSV and return the data read back from the export."""
    path = join_path(target, FACT_EXPORT)
    write_fact_csv(read_fact(spark, target), path)
    return read_fact_csv(spark, path)


def run_order_kpi_mart(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write and return the dashboard KPI mart, with one row per order and no double counting."""
    mart = order_kpi_mart(load_catalog(spark, source))
    return write_table(mart, join_path(target, ORDER_KPI_MART))
