"""Revenue trends, concentration and breakdowns by payment method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import ratio, round_even, sum_or_zero
from cartlens.functions.times import month_start
from cartlens.operators.cleaning import COPIES, drop_null_rows, without_nan
from cartlens.operators.distributions import TOP_FRACTION, top_share
from cartlens.operators.quantiles import OrderStatistics
from cartlens.operators.ranking import (
    with_percent,
    with_row_number,
    with_distributed_row_number,
)
from cartlens.plans.fact import Grain, aggregate_to_grain
from cartlens.plans.order_rows import get_priced_items, build_usable_rows
from cartlens.plans.raw_tables import (
    deduplicate_order_rows,
    hot_orders,
    aggregate_payments,
    aggregate_reviews,
)
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    INSTALLMENTS,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage

CREDIT_CARD = "credit_card"


def monthly_trend(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Aggregate orders and revenue by purchase month.

    `is_peak` flags the month with the most orders. Ties go to the earliest month.
    """
    df = aggregate_to_grain(fact.select("order_id", PURCHASED_AT, PAYMENT_VALUE), grain)
    monthly_totals = (
        drop_null_rows(df, [PURCHASED_AT])
        .groupBy(month_start(PURCHASED_AT).alias("order_month"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            sum_or_zero(PAYMENT_VALUE).alias("total_revenue"),
        )
    )
    ranked = with_row_number(monthly_totals, F.desc("total_orders"), "order_month")
    return (
        ranked.withColumn("is_peak", F.col("place") == 1)
        .drop("place")
        .orderBy("order_month")
    )


def compute_row_revenue_per_order(tables: Tables) -> DataFrame:
    """Compute each order's `revenue` summed over the fact rows it would have once delivered.

    Only orders with a priced item are included.
    """
    items = get_priced_items(tables).select("order_id", "order_item_id")
    return (
        deduplicate_order_rows(items, hot_orders(tables, "order_items"))
        .groupBy("order_id")
        .agg(F.count("*").alias("item_count"))
        .join(aggregate_reviews(tables), "order_id", "left")
        .join(aggregate_payments(tables["order_payments"]), "order_id", "left")
        .selectExpr(
            "order_id",
            f"item_count * nvl(review_count, 1) * {PAYMENT_VALUE} AS revenue",
        )
    )


def revenue_concentration(
    fact: DataFrame,
    fraction: float = TOP_FRACTION,
    ranked: OrderStatistics | None = None,
) -> DataFrame:
    """Return the revenue share of the top `fraction` of rows in a materialized fact table."""
    shares = top_share(fact, PAYMENT_VALUE, fraction, ranked)
    return shares.withColumnsRenamed(
        {"top_sum": "top_revenue", "total_sum": "total_revenue"}
    )


def compare_revenue_grains(tables: Tables) -> DataFrame:
    """Compare monthly revenue at three grains: fact row, order and deduplicated payment."""
    orders = (
        drop_null_rows(
            build_usable_rows(tables, ["order_id", PURCHASED_AT]), [PURCHASED_AT]
        )
        .groupBy("order_id")
        .agg(
            month_start(F.max(PURCHASED_AT)).alias("order_month"),
            F.count("*").alias("fact_rows"),
        )
    )
    payments = tables["order_payments"].select(
        "order_id", "payment_sequential", "payment_value"
    )
    payment_totals = (
        deduplicate_order_rows(
            without_nan(payments), hot_orders(tables, "order_payments")
        )
        .groupBy("order_id")
        .agg(
            F.sum(F.col("payment_value") * F.col(COPIES)).alias("recorded"),
            F.sum("payment_value").alias("paid"),
        )
    )
    monthly_totals = (
        orders.join(payment_totals, "order_id", "left")
        .groupBy("order_month")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("*").alias("order_count"),
            sum_or_zero(F.col("recorded") * F.col("fact_rows")).alias("row_revenue"),
            sum_or_zero("recorded").alias("order_revenue"),
            sum_or_zero("paid").alias("paid_revenue"),
        )
    )
    return monthly_totals.select(
        "*",
        ratio("row_revenue", "paid_revenue").alias("overcount_factor"),
        ratio("paid_revenue", "order_count").alias("avg_order_value"),
    )


def payment_mix(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Aggregate row count, revenue and mean installments by primary payment method.

    The percentage denominator includes rows with a null method, so percentages may sum to under 100.
    """
    df = aggregate_to_grain(
        fact.select("order_id", PAYMENT_TYPE, PAYMENT_VALUE, INSTALLMENTS), grain
    )
    method_stats = df.groupBy(PAYMENT_TYPE).agg(
        F.count("*").alias("row_count"),
        sum_or_zero(PAYMENT_VALUE).alias("revenue"),
        F.avg(INSTALLMENTS).alias("avg_installments"),
    )
    shares = with_percent(stage(method_stats), "row_count", "row_pct")
    return drop_null_rows(shares, [PAYMENT_TYPE]).orderBy(
        F.desc("row_count"), PAYMENT_TYPE
    )


def build_installment_profile(
    orders: DataFrame, payment_type: str = CREDIT_CARD
) -> DataFrame:
    """Aggregate orders with the given primary payment method by number of installments."""
    profile = (
        orders.filter(F.col(PAYMENT_TYPE) == payment_type)
        .groupBy(F.col(INSTALLMENTS).alias("installments"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum(PAYMENT_VALUE).alias("revenue"),
            F.avg(PAYMENT_VALUE).alias("avg_order_value"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
    )
    return with_percent(stage(profile), "order_count", "order_pct")


def payment_impact(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Rank payment methods by mean review score, including mean payment value and order count."""
    df = aggregate_to_grain(
        fact.select("order_id", PAYMENT_TYPE, PAYMENT_VALUE, "review_score"), grain
    )
    method_stats = (
        drop_null_rows(df, [PAYMENT_TYPE])
        .groupBy(PAYMENT_TYPE)
        .agg(
            F.avg("review_score").alias("score"),
            F.avg(PAYMENT_VALUE).alias("payment"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    return with_distributed_row_number(
        stage(method_stats), F.desc_nulls_last("score"), PAYMENT_TYPE
    ).select(
        PAYMENT_TYPE,
        F.col("position").cast("int").alias("place"),
        round_even("score", 2).alias("avg_review_score"),
        round_even("payment", 2).alias("avg_order_value"),
        "order_count",
    )
