"""Helpers for writing and logging job reports."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.frames import run_concurrently
from cartlens.sources.storage import join_path, write_table

log = logging.getLogger("cartlens")


def write_reports(
    spark: SparkSession,
    target: str,
    report_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write independent reports concurrently, and return the saved tables by name."""

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), join_path(target, name))

    return run_concurrently(
        spark, {name: partial(write_report, name) for name in report_builders}
    )


def log_report(title: str, report: DataFrame) -> None:
    """Collect a saved report to the driver and log it. Its row count must be small and bounded."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s\n%s", title, report.toPandas().to_string(index=False))
