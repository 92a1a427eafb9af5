"""Streaming jobs on raw orders: intake, the monthly trend and customer churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.labels import CHURN_DAYS, churn_flag
from cartlens.functions.numbers import sum_or_zero
from cartlens.functions.times import month_start
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.prefilter import prefilter
from cartlens.plans.customers import with_recency
from cartlens.plans.order_rows import get_priced_order_ids
from cartlens.plans.raw_tables import typed
from cartlens.plans.revenue import compute_row_revenue_per_order
from cartlens.sources.batched_tables import AppendTable, AggregateTable
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import DELIVERED_AT, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from cartlens.sources.scratch import stage
from cartlens.sources.storage import join_path
from cartlens.streaming.runtime import (
    StreamOptions,
    deduplicate_stream,
    staged,
    start_job,
)

ACCEPTED_ORDERS = "accepted_orders"
REJECTED_ORDERS = "rejected_orders"
MONTHLY_TOTALS = "monthly_totals"
CUSTOMER_ACTIVITY = "customer_activity"


def start_order_intake(
    orders: DataFrame, target: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Cast and deduplicate orders, then route each to the accepted or rejected table by outcome."""
    outcome = (
        F.when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull(DELIVERED_AT), "not_delivered")
        .otherwise("accepted")
    )
    classified = deduplicate_stream(typed(orders), ["order_id"]).withColumn(
        "outcome", outcome
    )
    accepted = AppendTable(orders.sparkSession, join_path(target, ACCEPTED_ORDERS))
    rejected = AppendTable(orders.sparkSession, join_path(target, REJECTED_ORDERS))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as df:
            accepted.write(df.filter("outcome = 'accepted'"), batch_id)
            rejected.write(df.filter("outcome <> 'accepted'"), batch_id)

    return start_job(
        "order_intake", classified, write_batch, [accepted, rejected], target, options
    )


def read_order_intake(spark: SparkSession, target: str) -> DataFrame:
    """Read the union of accepted and rejected orders."""
    accepted, rejected = (
        AppendTable(spark, join_path(target, name)).read()
        for name in (ACCEPTED_ORDERS, REJECTED_ORDERS)
    )
    return accepted.unionByName(rejected)


def start_monthly_trend(
    orders: DataFrame,
    tables: Tables,
    target: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain monthly order counts and revenue. Late-arriving orders update their purchase month.

    Items, payments and reviews are pre-aggregated to revenue per order when the job starts, so each
    batch joins a single narrow table.
    """
    order_revenue = stage(compute_row_revenue_per_order(tables))
    table = _get_monthly_totals_table(orders.sparkSession, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as df:
            joined = df.join(prefilter(order_revenue, df, "order_id"), "order_id")
            monthly_totals = joined.groupBy(
                month_start(PURCHASED_AT).alias("order_month")
            ).agg(
                F.count("*").alias("total_orders"),
                sum_or_zero("revenue").alias("total_revenue"),
            )
            table.write(monthly_totals, batch_id)

    delivered = drop_null_rows(typed(orders), [PURCHASED_AT, DELIVERED_AT]).select(
        "order_id", PURCHASED_AT
    )
    new_orders = deduplicate_stream(delivered, ["order_id"])
    return start_job(MONTHLY_TOTALS, new_orders, write_batch, [table], target, options)


def read_monthly_trend(spark: SparkSession, target: str) -> DataFrame:
    """Read the current order count and revenue for each month."""
    return _get_monthly_totals_table(spark, target).read()


def start_customer_churn(
    orders: DataFrame,
    tables: Tables,
    target: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain each customer's order count and last purchase timestamp.

    Orders from unknown customers are grouped under a null key, because they also advance the
    overall latest purchase timestamp.
    """
    priced_ids = stage(get_priced_order_ids(tables))
    customers = tables["shop_customers"]
    table = _get_customer_activity_table(orders.sparkSession, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as df:
            priced_orders = df.join(
                prefilter(priced_ids, df, "order_id"), "order_id", "left_semi"
            )
            order_stats = priced_orders.groupBy("customer_id").agg(
                F.count("*").alias("orders"), F.max(PURCHASED_AT).alias("latest")
            )
            activity = (
                order_stats.join(
                    prefilter(customers, df, "customer_id"), "customer_id", "left"
                )
                .groupBy(CUSTOMER_UNIQUE_ID)
                .agg(
                    F.sum("orders").alias("total_orders"),
                    F.max("latest").alias("last_purchase"),
                )
            )
            table.write(activity, batch_id)

    delivered = drop_null_rows(typed(orders), ["customer_id", DELIVERED_AT])
    columns = ["order_id", "customer_id", PURCHASED_AT]
    new_orders = deduplicate_stream(delivered.select(*columns), ["order_id"])
    return start_job(
        CUSTOMER_ACTIVITY, new_orders, write_batch, [table], target, options
    )


def read_customer_churn(
    spark: SparkSession, target: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Read customer activity, adding recency and a churn flag as of the overall latest purchase.

    Any batch can change both for all customers, so they are derived on read rather than stored.
    """
    activity = with_recency(_get_customer_activity_table(spark, target).read())
    return activity.withColumn("churn_flag", churn_flag("recency", churn_days))


def _get_monthly_totals_table(spark: SparkSession, target: str) -> AggregateTable:
    """Return the monthly totals table, which is small enough to snapshot after every batch."""
    totals = {"total_orders": F.sum, "total_revenue": F.sum}
    path = join_path(target, MONTHLY_TOTALS)
    return AggregateTable(
        spark, path, "order_month", totals, snapshot_every=1, snapshot_growth=0
    )


def _get_customer_activity_table(spark: SparkSession, target: str) -> AggregateTable:
    totals = {"total_orders": F.sum, "last_purchase": F.max}
    return AggregateTable(
        spark, join_path(target, CUSTOMER_ACTIVITY), CUSTOMER_UNIQUE_ID, totals
    )
