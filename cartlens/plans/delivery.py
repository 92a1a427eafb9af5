"""Delivery time and on-time performance: overall, by state, by route and by month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.labels import is_late
from cartlens.functions.numbers import double, percent, percent_where, ratio
from cartlens.functions.places import great_circle_km
from cartlens.functions.times import month_start, month_range
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.quantiles import PrecomputedStats, column_quantiles
from cartlens.operators.ranking import global_window, with_distributed_row_number
from cartlens.sources.schemas import PURCHASED_AT
from cartlens.sources.scratch import stage

ROUTE_KEYS = ("seller_state", "customer_state")
ROUTE_COORDINATES = ("seller_lat", "seller_lng", "geolocation_lat", "geolocation_lng")
ROUTE_INPUTS = (
    "order_id",
    "seller_id",
    *ROUTE_KEYS,
    *ROUTE_COORDINATES,
    "delivery_time",
    "delay",
)
PROMISE_INPUTS = (
    "order_id",
    "seller_id",
    *ROUTE_KEYS,
    "delivery_time",
    "delay",
    "promised_days",
)


def delivery_kpis(fact: DataFrame, precomputed: PrecomputedStats = None) -> DataFrame:
    """Compute delivery time, late rate and mean delay when late over materialized fact rows."""
    median = double(*column_quantiles(fact, "delivery_time", [0.5], precomputed))
    return fact.agg(
        F.avg("delivery_time").alias("avg_delivery_time"),
        median.alias("median_delivery_time"),
        F.count_if(is_late()).alias("late_rows"),
        percent_where(is_late()).alias("late_pct"),
        percent_where(~is_late()).alias("on_time_pct"),
        _avg_late_delay().alias("avg_delay_when_late"),
    )


def compute_state_delay_rates(orders: DataFrame) -> DataFrame:
    """Rank customer states by their percentage of late orders."""
    states = (
        drop_null_rows(orders, ["customer_state"])
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_late()).alias("late_orders"),
            percent_where(is_late()).alias("late_pct"),
            F.avg("delivery_time").alias("avg_delivery_time"),
            _avg_late_delay().alias("avg_delay_when_late"),
        )
    )
    ranked = with_distributed_row_number(
        stage(states), F.desc_nulls_last("late_pct"), "customer_state"
    )
    rank = F.col("position").cast("int").alias("place")
    return ranked.select("customer_state", rank, *states.columns[1:])


def compute_route_performance(items: DataFrame) -> DataFrame:
    """Compute distance, delivery time and late rate by seller state and customer state.

    A shipment consists of one seller's items in one order.
    """
    shipments = (
        drop_null_rows(items.select(*ROUTE_INPUTS), ROUTE_KEYS)
        .distinct()
        .withColumn("distance", great_circle_km(*ROUTE_COORDINATES))
    )
    return shipments.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("shipments"),
        F.count("distance").alias("located_shipments"),
        F.avg("distance").alias("avg_distance_km"),
        F.avg("delivery_time").alias("avg_delivery_time"),
        percent_where(is_late()).alias("late_pct"),
    )


def compute_route_delivery_promises(
    items: DataFrame, service_level_pct: int = 95
) -> DataFrame:
    """Compute each route's recommended delivery promise, current promise and on-time rate.

    `days_to_promise` is the minimum number of whole days within which `service_level_pct` percent
    of the route's shipments arrived. It is exact, and uses cumulative counts per day to avoid
    sorting shipments. `is_supported` is true if the route has enough shipments for one to miss the
    promise (20 at 95%). Below that, `days_to_promise` just reflects the slowest shipment.
    """
    shipments = drop_null_rows(items.select(*PROMISE_INPUTS), ROUTE_KEYS).distinct()
    histogram = (
        shipments.filter(F.col("delivery_time") >= 0)
        .groupBy(*ROUTE_KEYS, F.ceil("delivery_time").alias("days"))
        .agg(
            F.count("*").alias("shipments"),
            F.sum("promised_days").alias("promised"),
            F.count("promised_days").alias("promises"),
            F.count_if(~is_late()).alias("kept"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_KEYS)
    running_count = F.sum("shipments").over(route_window.orderBy("days"))
    meets_target = (
        running_count * 100 >= F.sum("shipments").over(route_window) * service_level_pct
    )
    return (
        histogram.withColumn("enough_days", F.when(meets_target, F.col("days")))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum("shipments").alias("shipments"),
            ratio(F.sum("promised"), F.sum("promises")).alias("avg_promised_days"),
            percent(F.sum("kept"), F.sum("promises")).alias("on_time_pct"),
            F.min("enough_days").alias("days_to_promise"),
            (F.sum("shipments") * (100 - service_level_pct) >= 100).alias(
                "is_supported"
            ),
        )
    )


def compute_monthly_service_levels(orders: DataFrame) -> DataFrame:
    """Compute order growth, on-time rate, delivery time and review score per calendar month."""
    metrics = {
        "on_time_pct": percent_where(~is_late()),
        "avg_delivery_time": F.avg("delivery_time"),
        "avg_review_score": F.avg("avg_review_score"),
    }
    monthly_stats = (
        drop_null_rows(orders, [PURCHASED_AT])
        .groupBy(month_start(PURCHASED_AT).alias("busy_month"))
        .agg(
            F.count("*").alias("orders"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )

    # Fill calendar gaps: each month with orders also generates the empty months that follow it.
    next_order_month = F.lead("busy_month").over(global_window().orderBy("busy_month"))
    end_month = F.coalesce(F.add_months(next_order_month, -1), "busy_month")
    calendar = monthly_stats.withColumn("last", end_month).withColumn(
        "order_month", F.explode(month_range("busy_month", "last"))
    )
    has_orders = F.col("order_month") == F.col("busy_month")
    order_count = F.when(has_orders, F.col("orders")).otherwise(0)
    previous_count = F.lag(order_count).over(global_window().orderBy("order_month"))
    return calendar.select(
        "order_month",
        order_count.alias("order_count"),
        percent(order_count - previous_count, previous_count).alias("growth_pct"),
        *(F.when(has_orders, F.col(name)).alias(name) for name in metrics),
    )


def _avg_late_delay() -> Column:
    return F.avg(F.when(is_late(), F.col("delay")))
