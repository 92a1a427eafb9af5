"""Open order tracking for delay notifications and priority fulfilment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import round_even
from cartlens.functions.times import days_between
from cartlens.operators.cleaning import dedup_rows, drop_null_rows
from cartlens.operators.frames import attach_scalars
from cartlens.operators.prefilter import prefilter
from cartlens.plans.lookups import with_customers
from cartlens.plans.raw_tables import typed
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    ROW_KEYS,
)
from cartlens.sources.scratch import stage

CLOSED_STATUSES = ("delivered", "canceled", "unavailable")
IN_TRANSIT = "in_transit"
WITH_SELLER = "with_seller"
AWAITING_APPROVAL = "awaiting_approval"


def get_open_orders(orders: DataFrame) -> DataFrame:
    """Return orders open at the latest purchase time (`as_of`), with their stage and days overdue.

    An order is open if it is delivered after that time, or has neither a delivery date nor a
    closed status. `days_overdue` is negative until the estimated delivery date is reached.
    """
    orders_as_of = drop_null_rows(
        attach_scalars(typed(orders), as_of=F.max(PURCHASED_AT)), ["as_of"]
    )
    as_of = F.col("as_of")
    is_closed = F.col("order_status").isin(*CLOSED_STATUSES)
    is_open = F.coalesce(F.col(DELIVERED_AT) > as_of, ~is_closed, F.lit(True))
    order_stage = (
        F.when(F.col(SHIPPED_AT) <= as_of, IN_TRANSIT)
        .when(F.col(APPROVED_AT) <= as_of, WITH_SELLER)
        .otherwise(AWAITING_APPROVAL)
    )
    status_columns = [
        order_stage.alias("stage"),
        days_between(ESTIMATED_DELIVERY_AT, as_of).alias("days_overdue"),
    ]
    return dedup_rows(
        orders_as_of.filter(is_open).select(
            "order_id", "customer_id", "as_of", *status_columns
        )
    )


def build_open_order_watchlist(
    tables: Tables, high_value_threshold: float = 1000.0
) -> DataFrame:
    """Enrich the output of `get_open_orders` with the customer, order value and action flags.

    Payments and items are deduplicated. A flag is false when its input is null. Few orders are
    open, so prefiltering drops most rows of the other tables at scan time, before any shuffle.
    """
    orders = stage(get_open_orders(tables["shop_orders"]))

    def read_open_order_rows(table_name: str, *columns: str) -> DataFrame:
        projected = tables[table_name].select(*ROW_KEYS[table_name], *columns)
        return dedup_rows(typed(prefilter(projected, orders, "order_id")))

    payments = read_open_order_rows("order_payments", "payment_value")
    items = read_open_order_rows("order_items", "freight_value", "shipping_limit_date")
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    shipping = items.groupBy("order_id").agg(
        F.sum("freight_value").alias("freight"),
        F.min("shipping_limit_date").alias("deadline"),
    )
    paid_value = round_even(F.zeroifnull("paid"), 2)
    seller_overdue = (F.col("stage") != IN_TRANSIT) & (
        F.col("deadline") < F.col("as_of")
    )
    return (
        with_customers(
            orders, prefilter(tables["shop_customers"], orders, "customer_id")
        )
        .join(payment_totals, "order_id", "left")
        .join(shipping, "order_id", "left")
        .select(
            "order_id",
            CUSTOMER_UNIQUE_ID,
            "as_of",
            "stage",
            "days_overdue",
            paid_value.alias("paid_value"),
            round_even(F.zeroifnull("freight"), 2).alias("freight_value"),
            seller_overdue.eqNullSafe(True).alias("seller_overdue"),
            (F.col("days_overdue") > 0).eqNullSafe(True).alias("notify_customer"),
            (paid_value >= high_value_threshold).alias("high_value"),
        )
    )
