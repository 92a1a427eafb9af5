"""Joins of the raw tables at order, item and item-review grain.

Each function takes the columns that its caller needs and reads only the tables that supply them:
Spark cannot eliminate an unused lookup join, because it doesn't know that the join key is unique.

Customer, product and seller lookups are joined first. Each input is then shuffled once by
`order_id`, which both deduplicates it and co-partitions it for all subsequent joins. Skewed orders
(too many rows for one task, in a single table or in the item-review join) are detected and salted.
"""

from collections import ChainMap
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.times import days_between
from cartlens.operators.cleaning import (
    COPIES,
    collapse_duplicates,
    convert_columns,
    dedup_rows,
    expand_duplicates,
    drop_null_rows,
    select_existing,
    without_nan,
)
from cartlens.operators.frames import run_concurrently
from cartlens.operators.skew import HotKeys, find_join_hot_keys, salted_join
from cartlens.plans import lookups
from cartlens.plans.raw_tables import (
    deduplicate_order_rows,
    hot_orders,
    aggregate_payments,
    aggregate_reviews,
    typed,
)
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    APPROVED_AT,
    CATEGORY,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    INSTALLMENTS,
    JOINED_COLUMNS,
    GEOLOCATION_ZIP,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    PURCHASED_AT,
    RAW_SCHEMAS,
    ROW_KEYS,
)
from cartlens.sources.scratch import stage, stage_bucketed

# Start and end timestamp columns of each order duration, measured in fractional days.
DURATIONS = {
    "delivery_time": (PURCHASED_AT, DELIVERED_AT),
    "delay": (ESTIMATED_DELIVERY_AT, DELIVERED_AT),
    "response_days": (APPROVED_AT, SHIPPED_AT),
    "promised_days": (PURCHASED_AT, ESTIMATED_DELIVERY_AT),
}


def _get_non_key_columns(table_name: str) -> set[str]:
    return set(RAW_SCHEMAS[table_name].names) - set(ROW_KEYS[table_name])


_LOOKUP_KEYS = ("customer_id", "product_id", "seller_id")

# The columns that each optional join supplies.
_CUSTOMER_GEO_COLUMNS = {GEOLOCATION_ZIP, "geolocation_lat", "geolocation_lng"}
_SELLER_GEO_COLUMNS = {"seller_lat", "seller_lng"}
_GEOLOCATION_COLUMNS = _CUSTOMER_GEO_COLUMNS | _SELLER_GEO_COLUMNS
_CUSTOMER_COLUMNS = _get_non_key_columns("shop_customers") | _CUSTOMER_GEO_COLUMNS
_SELLER_COLUMNS = _get_non_key_columns("sellers") | _SELLER_GEO_COLUMNS
_PRODUCT_COLUMNS = _get_non_key_columns("products") | {CATEGORY}
_PAYMENT_COLUMNS = {PAYMENT_VALUE, INSTALLMENTS, PAYMENT_TYPE}
_REVIEW_ROLLUP_COLUMNS = {"avg_review_score", "one_star"}


def build_joined_rows(
    tables: Tables, columns: Sequence[str] = (*JOINED_COLUMNS, COPIES)
) -> DataFrame:
    """Return one row per distinct order, item and review, keeping orders without items or reviews.

    `COPIES` is the number of times the row would appear if the raw tables were not deduplicated.
    """
    return _JoinInputs(tables, columns, only_usable=False).rows()


def build_joined_rows_with_duplicates(tables: Tables) -> DataFrame:
    """Return the left join of the raw tables, including the fan-out from duplicate rows."""
    is_skewed = any(
        hot_orders(tables, t) for t in ("shop_orders", "order_items", "order_reviews")
    )
    return expand_duplicates(build_joined_rows(tables), rebalance=is_skewed)


def usable(df: DataFrame) -> DataFrame:
    """Keep the joined rows with a delivery date and a price, regardless of order status."""
    return drop_null_rows(df, [DELIVERED_AT, "price"])


def build_usable_rows(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Return one row per delivered order, priced item and review, with no imputing or clipping."""
    return _JoinInputs(tables, columns).rows()


def stage_by_order(df: DataFrame, *, orders_fit: bool) -> DataFrame:
    """Materialize joined rows, bucketed by `order_id` if `orders_fit` is true.

    Bucketing avoids later shuffles by order. Use `has_no_skewed_orders` to determine `orders_fit`.
    """
    return stage_bucketed(df, "order_id") if orders_fit else stage(df)


def has_no_skewed_orders(tables: Tables) -> bool:
    """Return True if no order needs salting, so bucketing by order will not overload a task."""
    table_names = ("shop_orders", "order_items", "order_reviews")
    order_hot_keys, item_hot_keys, review_hot_keys = (
        hot_orders(tables, name) for name in table_names
    )
    join_hot_keys = find_join_hot_keys(
        tables["order_items"], tables["order_reviews"], item_hot_keys, review_hot_keys
    )
    return not any([order_hot_keys, item_hot_keys, review_hot_keys, *join_hot_keys])


def build_fact_items(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Return one row per delivered order and priced item, with no imputing or clipping."""
    return _JoinInputs(tables, columns).order_items().select(*columns)


def fact_orders(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Return one row per order that has a delivery date and a priced item."""
    orders = _JoinInputs(tables, columns).orders()
    return orders.join(get_priced_order_ids(tables), "order_id", "left_semi").select(
        *columns
    )


def build_fact_baskets(
    tables: Tables,
    columns: Sequence[str],
    item_columns: Sequence[str],
    **totals: Column,
) -> DataFrame:
    """Return the `fact_orders` rows with named per-order aggregates over `item_columns`."""
    inputs = _JoinInputs(tables, [*columns, *item_columns])
    item_aggs = [agg.alias(name) for name, agg in totals.items()]
    baskets = inputs.items().groupBy("order_id").agg(*item_aggs)
    return inputs.orders().join(baskets, "order_id").select(*columns, *totals)


def get_priced_items(tables: Tables) -> DataFrame:
    """Return the typed items with a non-null price, including duplicates."""
    return _cast_and_drop_nulls(tables["order_items"], "price")


def get_priced_order_ids(tables: Tables) -> DataFrame:
    """Return the distinct IDs of orders with at least one priced item."""
    return get_priced_items(tables).select("order_id").distinct()


def deduplicate_payments_and_geolocation(
    tables: Tables, columns: Collection[str]
) -> Tables:
    """Deduplicate the payments and geolocation tables where `columns` depend on them.

    Otherwise duplicates count toward order totals and zip centroids, as in the analysis fact table.
    """
    deduped_tables = {}
    if _PAYMENT_COLUMNS.intersection(columns):
        hot_keys = hot_orders(tables, "order_payments")
        deduped_tables["order_payments"] = deduplicate_order_rows(
            tables["order_payments"], hot_keys
        ).drop(COPIES)
    if _GEOLOCATION_COLUMNS.intersection(columns):
        deduped_tables["geolocation"] = dedup_rows(without_nan(tables["geolocation"]))
    return ChainMap(deduped_tables, tables)


def with_durations(orders: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add the `DURATIONS` listed in `columns` to typed orders, ignoring other column names."""
    duration_columns = [name for name in DURATIONS if name in columns]
    return convert_columns(
        orders, duration_columns, lambda name: days_between(*DURATIONS[name])
    )


def _cast_and_drop_nulls(table: DataFrame, column: str) -> DataFrame:
    """Cast the table and drop rows where `column` is null.

    The first filter is pushed down to the scan; the second drops nulls introduced by casting.
    """
    return drop_null_rows(typed(drop_null_rows(table, [column])), [column])


@dataclass
class _JoinInputs:
    """The inputs of a join, each pruned to the requested columns and the lookups they require."""

    tables: Tables
    columns: Sequence[str]
    only_usable: bool = True

    def rows(self) -> DataFrame:
        """Return the requested columns for each order, item and review."""
        table_names = ["order_items", "order_reviews"] + ["shop_orders"] * self._wants(
            _CUSTOMER_COLUMNS
        )
        raw_items, raw_reviews, *_ = (self.tables[name] for name in table_names)
        hot_key_jobs = {
            name: partial(hot_orders, self.tables, name) for name in table_names
        }
        review_hot_keys = run_concurrently(raw_items.sparkSession, hot_key_jobs)[
            "order_reviews"
        ]
        join_hot_keys = find_join_hot_keys(
            raw_items, raw_reviews, self._hot_items, review_hot_keys
        )

        reviews = typed(select_existing(raw_reviews, self._kept(review_hot_keys)))
        reviews = deduplicate_order_rows(reviews, review_hot_keys).withColumnRenamed(
            COPIES, "review_copies"
        )
        joined = salted_join(
            self.order_items(), reviews, "order_id", "left", *join_hot_keys
        )
        copies = F.expr(
            f"{COPIES} * nvl(item_copies, 1) * nvl(review_copies, 1) AS {COPIES}"
        )
        return joined.select(
            *(copies if name == COPIES else name for name in self.columns)
        )

    def order_items(self) -> DataFrame:
        """Join orders to their items."""
        items = self.items().withColumnRenamed(COPIES, "item_copies")
        how = "inner" if self.only_usable else "left"
        return salted_join(
            self.orders(), items, "order_id", how, right_hot=self._hot_items
        )

    def orders(self) -> DataFrame:
        """Return deduplicated orders with customer, duration, payment and review columns."""
        orders = with_durations(self._typed("shop_orders", DELIVERED_AT), self.columns)
        if self._wants(_CUSTOMER_COLUMNS.difference(orders.columns)):
            hot_keys = hot_orders(self.tables, "shop_orders")
            orders = self._distinct(orders, self._with_buyer, hot_keys)
        else:
            projected = select_existing(orders, ["order_id", *self.columns])
            orders = collapse_duplicates(projected, ["order_id"])
        if self._wants(_PAYMENT_COLUMNS):
            orders = orders.join(
                aggregate_payments(self.tables["order_payments"]), "order_id", "left"
            )
        if self._wants(_REVIEW_ROLLUP_COLUMNS):
            orders = orders.join(aggregate_reviews(self.tables), "order_id", "left")
        return orders

    def items(self) -> DataFrame:
        """Return deduplicated items with seller, product and category columns."""
        items = self._typed("order_items", "price")
        return self._distinct(items, self._with_seller_and_product, self._hot_items)

    def _with_buyer(self, orders: DataFrame) -> DataFrame:
        zip_lookup = self._points if self._wants(_CUSTOMER_GEO_COLUMNS) else None
        return lookups.with_customers(orders, self.tables["shop_customers"], zip_lookup)

    def _with_seller_and_product(self, items: DataFrame) -> DataFrame:
        if self._wants(_SELLER_COLUMNS):
            zip_lookup = self._points if self._wants(_SELLER_GEO_COLUMNS) else None
            items = lookups.with_sellers(items, self.tables["sellers"], zip_lookup)
        if self._wants(_PRODUCT_COLUMNS):
            items = lookups.with_products(items, self.tables["products"])
        if CATEGORY in self.columns:
            items = lookups.translate_category(
                items, self.tables["category_translation"]
            )
        return items

    def _distinct(
        self,
        df: DataFrame,
        join_lookups: Callable[[DataFrame], DataFrame],
        hot_keys: HotKeys,
    ) -> DataFrame:
        """Join the lookups and deduplicate, in whichever order is cheaper.

        A hot key may be a single heavily duplicated row, so skewed input is deduplicated first
        to keep the duplicates out of the lookup joins.
        """
        columns = self._kept(hot_keys)
        if not hot_keys:
            return deduplicate_order_rows(
                select_existing(join_lookups(df), columns), hot_keys
            )
        deduped = deduplicate_order_rows(
            select_existing(df, [*columns, *_LOOKUP_KEYS]), hot_keys
        )
        return select_existing(join_lookups(deduped), [*columns, COPIES])

    def _typed(self, table_name: str, required_column: str) -> DataFrame:
        table = self.tables[table_name]
        return (
            _cast_and_drop_nulls(table, required_column)
            if self.only_usable
            else typed(table)
        )

    def _wants(self, columns: set[str]) -> bool:
        return not columns.isdisjoint(self.columns)

    def _kept(self, hot_keys: HotKeys) -> list[str]:
        return [*hot_keys.spread_by, *self.columns]

    @cached_property
    def _hot_items(self) -> HotKeys:
        return hot_orders(self.tables, "order_items")

    @cached_property
    def _points(self) -> DataFrame:
        return lookups.build_zip_lookup(self.tables["geolocation"])
