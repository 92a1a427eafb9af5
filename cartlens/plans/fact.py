"""The analysis fact table: one cleaned row per delivered order, priced item and review.

An order's payment total is repeated on each of its rows, so summing rows counts an order with
three items three times. Reports do that by default and take `grain="order"` to count it once.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import line_value, ratio, sum_or_zero
from cartlens.functions.times import days_between
from cartlens.operators.cleaning import (
    CLIP_QUANTILES,
    COPIES,
    clip_columns,
    fill_constants,
    fill_numeric,
    drop_null_rows,
)
from cartlens.operators.prefilter import find_duplicate_candidates
from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.skew import HotKeys, find_hot_keys, salted_join
from cartlens.plans.order_rows import (
    has_no_skewed_orders,
    stage_by_order,
    build_usable_rows,
)
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    FACT_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage

Grain = Literal["row", "order"]

FACT_KEY = ("order_id", "order_item_id", "review_id")

# Columns that are clipped to their 1st and 99th percentile.
CLIPPED_COLUMNS = ("price", "freight_value")

# Default values for nulls in these columns.
FILL_DEFAULTS = {
    "product_photos_qty": 0,
    "review_comment_title": "No Title",
    "review_comment_message": "No Message",
}

# Order-level and customer-level aggregate features, and their input columns.
_ORDER_COUNT = "customer_total_orders"
_TOTAL_SPENT = "customer_total_spent"
_LAST_PURCHASE = "last_purchase_date"
_TOTALS_COLUMNS = (
    "total_order_value",
    _ORDER_COUNT,
    _TOTAL_SPENT,
    _LAST_PURCHASE,
    "customer_avg_order_value",
    "recency",
)
_TOTALS_INPUTS = (*FACT_KEY, CUSTOMER_UNIQUE_ID, PURCHASED_AT, *CLIPPED_COLUMNS)


class CleaningStats(NamedTuple):
    """Per-column medians for imputation and lower and upper bounds for outlier clipping."""

    medians: dict[str, float | None]
    bounds: dict[str, list[float | None]]


def analysis_fact(tables: Tables, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Build the fact table, or a subset of its columns, from the raw tables.

    Runs only the joins and cleaning steps those columns require. The joined rows are staged if a
    column needs a median, a percentile or a total; otherwise the plan stays fully lazy.
    """
    df = build_usable_rows(tables, get_input_columns(columns))
    if set(columns).intersection(_TOTALS_COLUMNS):
        no_skew = has_no_skewed_orders(tables)
        return build_fact_from_rows(
            stage_by_order(df, orders_fit=no_skew), columns, orders_fit=no_skew
        )
    needs_statistics = set(df.columns).intersection(
        [*MEDIAN_IMPUTED_COLUMNS, *CLIPPED_COLUMNS]
    )
    return build_fact_from_rows(stage(df) if needs_statistics else df, columns)


def get_input_columns(columns: Sequence[str]) -> list[str]:
    """Return the joined input columns required to build the given fact columns."""
    requested = set(columns)
    required = [
        name for name in columns if name not in ("order_value", *_TOTALS_COLUMNS)
    ]
    if "order_value" in requested:
        required += CLIPPED_COLUMNS
    if requested.intersection(_TOTALS_COLUMNS):
        required += _TOTALS_INPUTS
    if requested.intersection(MEDIAN_IMPUTED_COLUMNS):
        required.append(COPIES)
    return list(dict.fromkeys(required))


def compute_cleaning_stats(
    df: DataFrame, outlier_cols: Sequence[str] = CLIPPED_COLUMNS
) -> CleaningStats:
    """Compute medians and outlier bounds for the columns present, in one quantile search.

    Expects materialized `build_usable_rows` output. Medians are weighted to include duplicate raw
    rows; bounds use the deduplicated rows.
    """
    imputed_cols = [name for name in MEDIAN_IMPUTED_COLUMNS if name in df.columns]
    outlier_cols = [name for name in outlier_cols if name in df.columns]
    weights = dict.fromkeys(imputed_cols, COPIES)
    quantiles = exact_quantiles(
        df, [*imputed_cols, *outlier_cols], [0.5, *CLIP_QUANTILES], weights
    )
    return CleaningStats(
        {c: quantiles[c][0] for c in imputed_cols},
        {c: quantiles[c][1:] for c in outlier_cols},
    )


def build_fact_from_rows(
    df: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
    figures: CleaningStats | None = None,
    orders_fit: bool = False,
    latest: Column | None = None,
) -> DataFrame:
    """Impute nulls, clip outliers and add derived columns to materialized usable rows.

    `df` must have the columns from `get_input_columns`. Passing `orders_fit=True` (see
    `has_no_skewed_orders`) and passing the `latest` purchase timestamp each avoid a scan.
    """
    medians, bounds = figures or compute_cleaning_stats(df)
    cleaned = fill_constants(fill_numeric(df, medians), FILL_DEFAULTS)
    cleaned = clip_columns(
        cleaned, {name: bounds[name] for name in CLIPPED_COLUMNS if name in bounds}
    )
    if set(columns).intersection(["order_value", *_TOTALS_COLUMNS]):
        cleaned = cleaned.withColumn(
            "order_value", line_value("price", "freight_value")
        )
    if set(columns).intersection(_TOTALS_COLUMNS):
        cleaned = _with_totals(cleaned, orders_fit, latest)
    return cleaned.select(*columns)


def aggregate_to_grain(fact: DataFrame, grain: Grain, *keys: str) -> DataFrame:
    """Aggregate to one row per order and key, or return `fact` unchanged at row grain.

    Review scores are averaged. All other non-key columns must be constant within an order.
    """
    if validate_grain(grain) == "row":
        return fact
    aggs = [
        (F.avg if name == "review_score" else F.first)(name).alias(name)
        for name in fact.columns
        if name not in ("order_id", *keys)
    ]
    return fact.groupBy("order_id", *keys).agg(*aggs)


def validate_grain(grain: Grain) -> Grain:
    """Return `grain`, raising `ValueError` unless it is 'row' or 'order'."""
    if grain not in ("row", "order"):
        raise ValueError(f"The grain is 'row' or 'order', not {grain!r}")
    return grain


def _with_totals(df: DataFrame, orders_fit: bool, latest: Column | None) -> DataFrame:
    """Add the order total and customer lifetime metrics to each row.

    Both are computed on narrow order-level rows. Wide rows from `stage_by_order` need no shuffle;
    any other input is shuffled once.
    """
    orders = df.groupBy("order_id", CUSTOMER_UNIQUE_ID).agg(
        sum_or_zero("order_value").alias("total_order_value"),
        F.count("*").alias("row_count"),
        F.max(PURCHASED_AT).alias(PURCHASED_AT),
    )
    repeat_orders = stage(
        find_duplicate_candidates(
            drop_null_rows(orders, [CUSTOMER_UNIQUE_ID]), CUSTOMER_UNIQUE_ID
        )
    )
    hot_customers = find_hot_keys(repeat_orders, CUSTOMER_UNIQUE_ID, ["order_id"])
    hot_orders = None if orders_fit else find_hot_keys(df, "order_id", FACT_KEY)
    if latest is None:
        latest = df.agg(F.max(PURCHASED_AT)).scalar()
    totals = (
        _with_lifetime_metrics(orders, repeat_orders, hot_customers)
        .withColumn("customer_avg_order_value", ratio(_TOTAL_SPENT, _ORDER_COUNT))
        .withColumn("recency", days_between(_LAST_PURCHASE, latest))
    )
    return salted_join(
        df, totals.select("order_id", *_TOTALS_COLUMNS), "order_id", "left", hot_orders
    )


def _with_lifetime_metrics(
    orders: DataFrame, repeat_orders: DataFrame, hot_customers: HotKeys
) -> DataFrame:
    """Add lifetime order count, spend and last purchase to each order with a customer ID.

    Only `repeat_orders`, which holds all orders of potential repeat customers, is shuffled by
    customer. Any other order is that customer's only one, so its own values are used.
    """
    spend = F.col("total_order_value") * F.col("row_count")
    customers = repeat_orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.count("*").alias(_ORDER_COUNT),
        F.sum(spend).alias(_TOTAL_SPENT),
        F.max(PURCHASED_AT).alias(_LAST_PURCHASE),
    )
    metrics = salted_join(
        repeat_orders.select("order_id", CUSTOMER_UNIQUE_ID),
        customers,
        CUSTOMER_UNIQUE_ID,
        left_hot=hot_customers,
    )
    defaults = {
        _ORDER_COUNT: F.lit(1),
        _TOTAL_SPENT: spend,
        _LAST_PURCHASE: F.col(PURCHASED_AT),
    }
    return orders.join(
        metrics.drop(CUSTOMER_UNIQUE_ID), "order_id", "left"
    ).withColumns(
        {
            name: F.when(F.isnotnull(CUSTOMER_UNIQUE_ID), F.coalesce(name, default))
            for name, default in defaults.items()
        }
    )
