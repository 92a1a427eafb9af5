"""Build, union and reshape DataFrames, and run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# One output row, keyed by column name. Plain values are literals, not column names.
Record = Mapping[str, Column | str | int | bool | None]

CONCURRENT_JOBS = 8


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a small, fixed-size report into a `literal_table` so it is computed only once."""
    return literal_table(
        report.sparkSession, report.collect(), report.schema.toNullable().toDDL()
    )


def materialize_aggregates(summaries: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute single-row aggregates of the same table in one scan and return them by name.

    They run as scalar subqueries of one query, which Spark merges into one aggregation.
    """
    spark = next(iter(summaries.values())).sparkSession
    subqueries = [
        df.select(F.struct("*")).scalar().alias(name) for name, df in summaries.items()
    ]
    combined = materialize_report(spark.range(1, numPartitions=1).select(*subqueries))
    return {name: combined.select(f"{name}.*") for name in summaries}


def union_all(
    frames: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), frames)


def explode_records(records: Iterable[Record]) -> Column:
    """Build a generator for `select` that expands each input row into one row per record."""
    records = list(records)
    values = [F.lit(value) for record in records for value in record.values()]
    return F.stack(F.lit(len(records)), *values).alias(*records[0])


def summarize(df: DataFrame, records: Iterable[Record]) -> DataFrame:
    """Compute global aggregates in a single pass, returning one row per record."""
    rows = [
        F.struct(*(F.lit(value).alias(name) for name, value in r.items()))
        for r in records
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def attach_scalars(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row using a single scalar subquery.

    The input is read twice, so it should be a materialized table.
    """
    totals = df.agg(
        F.struct(*(value.alias(name) for name, value in aggregates.items()))
    )
    return df.withColumn("_totals", totals.scalar()).select(*df.columns, "_totals.*")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently and return their results by name.

    A job's last tasks leave most executors idle, so submitting several improves utilization.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
