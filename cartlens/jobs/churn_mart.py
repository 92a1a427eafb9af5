"""Main ETL job that builds the customer churn mart from the nine raw exports."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.labels import CHURN_DAYS
from cartlens.jobs.outputs import log_report, write_reports
from cartlens.operators.frames import run_concurrently
from cartlens.plans.churn import churn_rate
from cartlens.plans.fact import Grain
from cartlens.plans.marts import customer_churn_mart, mart_value_ranges
from cartlens.plans.quality import audit_cleaning_stages
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.csv_files import write_csv
from cartlens.sources.storage import join_path, write_table

CHURN_MART = "customer_churn_mart"


def run_churn_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    churn_days: int = CHURN_DAYS,
    grain: Grain = "row",
) -> DataFrame:
    """Build the customer churn mart, write it as CSV and return it.

    Nothing is written if an input is missing. The job also writes and logs input row counts, rows
    dropped per cleaning step, churn counts and the mart's value ranges.
    """
    tables = load_catalog(spark, source).require_all()

    def write_audit() -> None:
        report = write_table(
            audit_cleaning_stages(tables), join_path(target, "cleaning_stage_audit")
        )
        log_report("Rows read and dropped", report.filter(report.job == CHURN_MART))

    def write_mart() -> DataFrame:
        mart = customer_churn_mart(tables, churn_days, grain)
        write_csv(mart, join_path(target, CHURN_MART))
        report_builders = {
            "churn_rate": lambda: churn_rate(mart),
            "mart_value_ranges": lambda: mart_value_ranges(mart),
        }
        for name, report in write_reports(spark, target, report_builders).items():
            log_report(name, report)
        return mart

    return run_concurrently(spark, {"mart": write_mart, "audit": write_audit})["mart"]
