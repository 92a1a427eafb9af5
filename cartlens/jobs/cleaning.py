"""Cleaning job that builds and saves the analysis fact table from the nine raw exports."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs.outputs import log_report, write_reports
from cartlens.operators.cleaning import COPIES
from cartlens.operators.frames import materialize_report
from cartlens.operators.profiling import schema_report
from cartlens.plans import quality
from cartlens.plans.fact import (
    analysis_fact,
    compute_cleaning_stats,
    build_fact_from_rows,
    get_input_columns,
)
from cartlens.plans.order_rows import (
    build_joined_rows,
    has_no_skewed_orders,
    stage_by_order,
    usable,
)
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.saved_fact import read_fact, write_fact
from cartlens.sources.schemas import FACT_COLUMNS, JOINED_COLUMNS
from cartlens.sources.scratch import scratch_scope


def run_cleaning(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Build, save and return the fact table, and write its data quality reports.

    The tables are joined once, and the result is reused for the fact table, null counts before and
    after cleaning, duplicate counts and clipping bounds. Validation runs after the fact table is
    saved, so failed checks are reported but never block the write.
    """
    tables = load_catalog(spark, source).require_all()
    columns = dict.fromkeys([*JOINED_COLUMNS, COPIES, *get_input_columns(FACT_COLUMNS)])
    with scratch_scope(spark):
        joined = build_joined_rows(tables, list(columns))
        no_skew = has_no_skewed_orders(tables)
        joined = stage_by_order(joined, orders_fit=no_skew)
        usable_rows = usable(joined)
        stats = compute_cleaning_stats(usable_rows, quality.OUTLIER_MEASURES)
        totals = materialize_report(
            quality.compute_joined_totals(
                joined, *quality.outlier_count_aggs(stats.bounds)
            )
        )
        latest_purchase = totals.filter("usable").select("latest_purchase").scalar()

        def save_and_validate() -> DataFrame:
            cleaned = build_fact_from_rows(
                usable_rows, figures=stats, orders_fit=no_skew, latest=latest_purchase
            )
            fact = write_fact(cleaned, target, by_order=no_skew)
            log_report("Columns of the fact", schema_report(fact))
            return quality.validate_fact(fact)

        report_builders = {
            "fact_validation_report": save_and_validate,
            "joined_missing_report": lambda: quality.build_missing_values_report(
                joined, totals
            ),
            "joined_duplicates_report": lambda: quality.build_duplicates_report(totals),
            "outlier_bounds_report": lambda: quality.build_outlier_report(
                usable_rows, stats, totals
            ),
        }
        for name, report in write_reports(spark, target, report_builders).items():
            log_report(name, report)
    return read_fact(spark, target)


def save_fact(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Build, save and return the fact table without the data quality reports."""
    tables = load_catalog(spark, source).require_all()
    with scratch_scope(spark):
        return write_fact(
            analysis_fact(tables), target, by_order=has_no_skewed_orders(tables)
        )
