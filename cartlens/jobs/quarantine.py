"""Job that quarantines raw rows that fail validation rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs.outputs import log_report
from cartlens.operators.frames import run_concurrently, union_all
from cartlens.plans.value_rules import (
    build_failure_report,
    split_by_rules,
    build_validation_rules,
)
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.storage import join_path, write_table

PASSED = "passed"
QUARANTINED = "quarantined"
REPORT = "raw_data_quarantine"


def run_quarantine(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write each table's valid and invalid rows separately and return failure counts per column.

    Every row, including duplicates, is written unchanged to either `passed` or `quarantined`.
    Quarantined rows also list the columns that failed validation. Invalid rows never fail the job.
    """
    tables = load_catalog(spark, source)
    rules = build_validation_rules()

    def get_output_paths(name: str) -> list[str]:
        return [
            join_path(target, status, f"{name}.parquet")
            for status in (PASSED, QUARANTINED)
        ]

    def validate_and_write(name: str) -> DataFrame:
        passed, failed = map(
            write_table,
            split_by_rules(tables[name], rules[name]),
            get_output_paths(name),
        )
        return build_failure_report(name, rules[name], passed, failed)

    for name in rules:
        tables.require_apart(name, *get_output_paths(name))
    reports = run_concurrently(
        spark, {name: partial(validate_and_write, name) for name in rules}
    )
    report = write_table(union_all(reports.values()), join_path(target, REPORT))
    log_report("Rows that break a value rule", report)
    return report
