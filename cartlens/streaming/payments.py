"""Per-order payment totals from the stream of raw payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.plans.raw_tables import aggregate_payments
from cartlens.sources.batched_tables import UpsertTable
from cartlens.sources.schemas import ROW_KEYS
from cartlens.sources.storage import join_path
from cartlens.streaming.runtime import StreamOptions, deduplicate_stream, start_job

PAYMENT_TOTALS = "payment_totals"


def start_payment_totals(
    payments: DataFrame, target: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Deduplicate payments and upsert the totals of the orders updated in each micro-batch."""
    deduplicated_df = deduplicate_stream(payments, ROW_KEYS["order_payments"])
    totals_df = aggregate_payments(deduplicated_df, F.count("*").alias("payment_count"))
    table = _get_payment_totals_table(payments.sparkSession, target)
    return start_job(
        PAYMENT_TOTALS, totals_df, table.write, [table], target, options, "update"
    )


def read_payment_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read each order's current payment count, total, installments and dominant method."""
    return _get_payment_totals_table(spark, target).read()


def _get_payment_totals_table(spark: SparkSession, target: str) -> UpsertTable:
    return UpsertTable(spark, join_path(target, PAYMENT_TOTALS), "order_id")
