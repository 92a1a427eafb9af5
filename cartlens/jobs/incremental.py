"""Incremental churn mart refresh from new loads of orders, items, payments and reviews."""

from collections import ChainMap
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.labels import CHURN_DAYS
from cartlens.jobs.outputs import log
from cartlens.operators.cleaning import dedup_rows, drop_null_rows
from cartlens.operators.frames import run_concurrently, union_all
from cartlens.operators.prefilter import prefilter
from cartlens.plans.lookups import with_customers
from cartlens.plans.marts import build_churn_mart_from_profiles, build_mart_profiles
from cartlens.plans.raw_tables import typed
from cartlens.sources.batched_tables import AppendTable, UpsertTable
from cartlens.sources.catalog import Source, Tables, load_catalog
from cartlens.sources.schemas import (
    DELIVERED_AT,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    RAW_SCHEMAS,
)
from cartlens.sources.scratch import scratch_scope, stage
from cartlens.sources.storage import (
    exists,
    join_path,
    list_dir,
    read_table,
    write_marker,
    write_table,
)

_ORDER_COLUMNS = ("order_id", "customer_id", PURCHASED_AT, DELIVERED_AT)
_CUSTOMER_COLUMNS = (CUSTOMER_UNIQUE_ID, "customer_city", "customer_state")

# Columns retained for each incrementally loaded table. Orders include their customer columns.
INPUT_COLUMNS = {
    "shop_orders": (*_ORDER_COLUMNS, *_CUSTOMER_COLUMNS),
    "order_items": ("order_id", "order_item_id", "product_id", "price"),
    "order_payments": tuple(RAW_SCHEMAS["order_payments"].names),
    "order_reviews": ("order_id", "review_id", "review_score"),
}


def run_incremental(
    spark: SparkSession, source: Source, loads: str, target: str
) -> DataFrame:
    """Merge new loads into the stored churn mart by name and return the mart.

    Each subdirectory of `loads` holds one load of orders, items, payments and reviews in the source
    layout. `source` provides the full customer, product and category translation tables.
    """
    mart = IncrementalChurnMart(spark, load_catalog(spark, source), target)
    load_names = [
        name for name in list_dir(spark, loads) if not name.startswith(("_", "."))
    ]
    for name in [*mart.unfinished(), *load_names]:
        mart.apply(name, load_catalog(spark, join_path(loads, name)))
    return mart.read()


class IncrementalChurnMart:
    """An incrementally maintained churn mart, equivalent to a full rebuild over all loads.

    An order's items, payments, reviews and duplicates may arrive in any load, before or after the
    order itself. Each load is therefore appended to the history tables, and only the affected
    customers' profiles are recomputed from that history and upserted. Any load can change recency
    and the churn flag for all customers, so the mart is then rebuilt from the profiles and written
    as the plain Parquet table `incremental_churn_mart/mart`.

    `lookups` holds the full customer, product and category translation tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        lookups: Tables,
        target: str,
        churn_days: int = CHURN_DAYS,
    ):
        self._spark = spark
        self._lookups = lookups
        self._folder = join_path(target, "incremental_churn_mart")
        self._mart = join_path(self._folder, "mart")
        self._churn_days = churn_days
        self._profiles = UpsertTable(
            spark, join_path(self._folder, "profiles"), CUSTOMER_UNIQUE_ID
        )

    def apply(self, name: str, load: Tables) -> None:
        """Merge the load identified by `name`, which must include every table in `INPUT_COLUMNS`.

        Already merged loads are skipped. An interrupted load is completed by applying it again,
        which must happen before any new load is applied.
        """
        load = {table: load[table] for table in INPUT_COLUMNS}
        batch_id = self._number_of(name)
        commit_marker = join_path(self._folder, "merged", str(batch_id))
        if exists(self._spark, commit_marker):
            log.info("Load %s is already merged", name)
            return
        append_tasks = {
            table: partial(self._receive, table, load[table], batch_id)
            for table in INPUT_COLUMNS
        }
        history = run_concurrently(self._spark, append_tasks)
        with scratch_scope(self._spark):
            profiles = (
                self._changes(history, load)
                if batch_id > 0
                else self._profiles_of(history)
            )
            self._profiles.write(profiles, batch_id)
        mart = build_churn_mart_from_profiles(
            self._profiles.read(), self._churn_days, self._latest_purchase()
        )
        write_table(mart, self._mart)
        write_marker(self._spark, commit_marker)
        log.info("Load %s is merged", name)

    def read(self) -> DataFrame:
        """Read the stored mart as of the last merged load."""
        return read_table(self._spark, self._mart)

    def unfinished(self) -> list[str]:
        """Return the names of loads that were started but not merged (at most one)."""
        merged = list_dir(self._spark, join_path(self._folder, "merged"))
        return [
            name
            for name, batch_id in self._numbers().items()
            if str(batch_id) not in merged
        ]

    def _numbers(self) -> dict[str, int]:
        """Map each started load's name to its batch ID, assigned in arrival order."""
        markers = list_dir(self._spark, join_path(self._folder, "begun"))
        return {
            name: int(batch_id) for batch_id, name in (m.split("-", 1) for m in markers)
        }

    def _number_of(self, name: str) -> int:
        """Return the load's batch ID, assigning and recording the next one for a new load."""
        batch_ids = self._numbers()
        if name in batch_ids:
            return batch_ids[name]
        if not name or not set(name).isdisjoint("/:"):
            raise ValueError(
                f"A load's name must be usable as a file name, got {name!r}"
            )
        if unfinished := self.unfinished():
            raise RuntimeError(
                f"Load {unfinished[0]} is unfinished; apply it again before {name}"
            )
        write_marker(
            self._spark, join_path(self._folder, "begun", f"{len(batch_ids)}-{name}")
        )
        return len(batch_ids)

    def _receive(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a load's rows to a history table and return the full history."""
        if table == "shop_orders":
            customers = prefilter(self._lookups["shop_customers"], df, "customer_id")
            df = with_customers(dedup_rows(df.select(*_ORDER_COLUMNS)), customers)
        batch = typed(df.select(*INPUT_COLUMNS[table]))
        history = AppendTable(
            self._spark, join_path(self._folder, "history", table), batch.schema
        )
        history.write(batch, batch_id)
        return history.read()

    def _latest_purchase(self) -> Column:
        """Return the latest purchase timestamp across all profiles as a scalar subquery.

        `last_purchase` never decreases, so old profile versions need not be deduplicated first.
        """
        return self._profiles.versions().agg(F.max("last_purchase")).scalar()

    def _profiles_of(self, history: Tables) -> DataFrame:
        return build_mart_profiles(ChainMap(history, self._lookups))

    def _changes(self, history: Tables, load: Tables) -> DataFrame:
        """Recompute the profiles of customers with an order referenced by the load.

        Orders from unknown customers only affect the latest purchase timestamp. It never decreases,
        so their shared null-key row carries it forward without reprocessing unaffected orders.
        """
        orders = stage(_find_affected_orders(history["shop_orders"], load))
        # Scan each history table once so that later steps only process the small staged subset.
        scan_tasks = {
            table: partial(stage, prefilter(df, orders, "order_id"))
            for table, df in history.items()
            if table != "shop_orders"
        }
        affected_history = run_concurrently(self._spark, scan_tasks) | {
            "shop_orders": orders
        }
        items = affected_history["order_items"]
        affected_history["products"] = prefilter(
            self._lookups["products"], items, "product_id"
        )
        last_purchase = F.greatest(
            "last_purchase",
            F.when(F.isnull(CUSTOMER_UNIQUE_ID), self._latest_purchase()),
        )
        return self._profiles_of(affected_history).withColumn(
            "last_purchase", last_purchase
        )


def _find_affected_orders(orders: DataFrame, load: Tables) -> DataFrame:
    """Return stored orders referenced by the load, plus all other orders from those customers.

    Only Bloom filters are used, which avoids shuffling orders. False positives are harmless: all
    of that customer's orders are included, so the recomputed profile is unchanged.
    """
    order_ids = union_all(df.select("order_id") for df in load.values())
    customer_orders = drop_null_rows(orders, [CUSTOMER_UNIQUE_ID])
    affected = prefilter(
        customer_orders,
        prefilter(customer_orders, order_ids, "order_id"),
        CUSTOMER_UNIQUE_ID,
    )
    return affected.unionByName(
        prefilter(orders.filter(F.isnull(CUSTOMER_UNIQUE_ID)), order_ids, "order_id")
    )
