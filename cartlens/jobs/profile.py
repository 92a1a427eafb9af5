"""Jobs that profile and preview the raw tables before cleaning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs.outputs import log_report, write_reports
from cartlens.operators import profiling
from cartlens.operators.frames import materialize_report
from cartlens.sources.catalog import Source, load_catalog

RAW_PROFILE = "raw_data_profile"


def run_profile(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write null counts and statistics for each raw column and return a per-table summary."""
    tables = load_catalog(spark, source).require_all()
    column_stats = materialize_report(profiling.compute_column_stats(tables))
    report_builders = {
        RAW_PROFILE: lambda: profiling.catalog_summary(tables, column_stats),
        "column_null_counts": lambda: profiling.null_counts(tables, column_stats).drop(
            "row_count"
        ),
        "numeric_column_summary": lambda: profiling.describe_numeric(
            tables, column_stats
        ),
        "text_column_summary": lambda: profiling.describe_categorical(tables),
    }
    summary = write_reports(spark, target, report_builders)[RAW_PROFILE]
    log_report("Raw tables", summary)
    return summary


def run_preview(
    spark: SparkSession, source: Source, target: str, rows: int = 5
) -> None:
    """Write and log the first and last rows of each raw table, ordered by its columns."""
    tables = load_catalog(spark, source).require_all()
    previews = {
        f"{n}_preview": partial(profiling.both_ends, df, rows)
        for n, df in tables.items()
    }
    for name, report in write_reports(spark, target, previews).items():
        log_report(name, report)
