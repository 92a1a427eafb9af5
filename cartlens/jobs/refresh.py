"""Resumable full refresh that runs the profiling, cleaning, exploration, statistics and export jobs.

Progress is tracked with empty marker files in `_refresh/RUN/` under the target. A stage's marker
is written only after all its outputs, so a partially written stage is always rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.jobs.cleaning import run_cleaning
from cartlens.jobs.exploration import EXPLORATION_REPORT, run_exploration
from cartlens.jobs.exports import (
    CUSTOMER_EXPORT,
    ORDER_EXPORT,
    run_customer_export,
    run_order_export,
)
from cartlens.jobs.outputs import log
from cartlens.jobs.profile import RAW_PROFILE, run_profile
from cartlens.jobs.statistics import STATISTICS_REPORT, run_statistics
from cartlens.operators.frames import union_all
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.csv_files import read_csv_table
from cartlens.sources.saved_fact import FACT_TABLE
from cartlens.sources.schemas import FACT_SCHEMA, CUSTOMER_UNIQUE_ID
from cartlens.sources.scratch import scratch_scope
from cartlens.sources.storage import (
    exists,
    is_write_complete,
    join_path,
    list_dir,
    read_table,
    write_marker,
)

_COMPLETE = "complete"


def run_refresh(
    spark: SparkSession, source: Source, target: str, resume: bool = True
) -> DataFrame:
    """Run all stages in order and return size metrics read back from each stage's main output.

    If the previous run was interrupted, its completed stages are skipped. Everything is rebuilt if
    it finished or `resume` is False. Disable `resume` if the source changed after the interruption.
    """
    tables = load_catalog(spark, source)
    stages = {
        RAW_PROFILE: lambda: run_profile(spark, tables, target),
        FACT_TABLE: lambda: run_cleaning(spark, tables, target),
        EXPLORATION_REPORT: lambda: run_exploration(spark, target),
        STATISTICS_REPORT: lambda: run_statistics(spark, target),
        ORDER_EXPORT: lambda: run_order_export(spark, target),
        CUSTOMER_EXPORT: lambda: run_customer_export(spark, target),
    }
    checkpoint_dir = _resolve_checkpoint_dir(spark, target, resume)
    can_skip = True
    for name, run_stage in stages.items():
        marker_path = join_path(checkpoint_dir, name)
        can_skip &= exists(spark, marker_path) and is_write_complete(
            spark, join_path(target, name)
        )
        log.info("%s: %s", name, "kept from the stopped run" if can_skip else "running")
        if not can_skip:
            with scratch_scope(spark):
                run_stage()
            write_marker(spark, marker_path)
    write_marker(spark, join_path(checkpoint_dir, _COMPLETE))
    return union_all(_compute_output_metrics(spark, target, name) for name in stages)


def _resolve_checkpoint_dir(spark: SparkSession, target: str, resume: bool) -> str:
    """Return the checkpoint directory of the run to resume, or create one for a new run."""
    runs_dir = join_path(target, "_refresh")
    last_run = max(
        (int(name) for name in list_dir(spark, runs_dir) if name.isdigit()), default=0
    )
    interrupted = last_run > 0 and not exists(
        spark, join_path(runs_dir, str(last_run), _COMPLETE)
    )
    checkpoint_dir = join_path(
        runs_dir, str(last_run if interrupted and resume else last_run + 1)
    )
    write_marker(spark, join_path(checkpoint_dir, "started"))
    return checkpoint_dir


def _compute_output_metrics(spark: SparkSession, target: str, name: str) -> DataFrame:
    path = join_path(target, name)
    if name in (ORDER_EXPORT, CUSTOMER_EXPORT):
        df = read_csv_table(spark, path, infer_types=False)
    elif name == FACT_TABLE:
        # Empty buckets produce no files, so the schema of an empty fact table cannot be inferred.
        df = read_table(spark, path, FACT_SCHEMA)
    else:
        df = read_table(spark, path)
    customer_count = (
        F.count_distinct(CUSTOMER_UNIQUE_ID)
        if CUSTOMER_UNIQUE_ID in df.columns
        else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        customer_count.cast("bigint").alias("customers"),
    )
