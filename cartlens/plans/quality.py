"""Data quality reports on what cleaning drops, imputes and clips, and validation of its output."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import (
    TOLERANCE,
    double,
    percent,
    round_even,
    sum_or_zero,
)
from cartlens.operators.cleaning import (
    CLIP_QUANTILES,
    COPIES,
    dedup_rows,
    drop_null_rows,
    without_nan,
)
from cartlens.operators.frames import Record, summarize, union_all
from cartlens.operators.profiling import ForeignKey, link_report
from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.ranking import preview
from cartlens.operators.skew import find_hot_keys
from cartlens.plans.fact import CLIPPED_COLUMNS, FILL_DEFAULTS, CleaningStats
from cartlens.plans.raw_tables import deduplicate_order_rows, typed, with_padded_zips
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    CATEGORY,
    DELIVERED_AT,
    JOINED_COLUMNS,
    GEOLOCATION_ZIP,
    MEDIAN_IMPUTED_COLUMNS,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    ROW_KEYS,
)
from cartlens.sources.scratch import stage

# The foreign keys between the raw tables.
FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_payments", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "shop_customers", "customer_zip_code_prefix", "geolocation", GEOLOCATION_ZIP
    ),
)

# Fact table fields that must be non-null, and derived feature columns that must be present.
CRITICAL_FIELDS = ("order_id", "customer_id", "price", DELIVERED_AT)
REQUIRED_FEATURES = (
    "order_value",
    "total_order_value",
    "delivery_time",
    "delay",
    "customer_total_orders",
    "customer_total_spent",
    "customer_avg_order_value",
    "last_purchase_date",
    "recency",
    PAYMENT_VALUE,
    PAYMENT_TYPE,
)

OUTLIER_MEASURES = (*CLIPPED_COLUMNS, "delivery_time")

# Maps each measure to its lower and upper percentile bounds.
Bounds = Mapping[str, Sequence[float | None]]

# Sequences of cleaning steps. Each gives an order's row count initially and after every step, as
# SQL expressions over the output of `_count_rows_per_order`. Joining deduplicated inputs produces
# no duplicates, so the churn mart's second deduplication never drops a row.
_MART = "customer_churn_mart"
_FACT = "analysis_fact"
_MART_JOIN_ROWS_EXPR = (
    "with_customer * delivered * greatest(items, 1) * greatest(reviews, 1)"
)
_ROWS_PER_ORDER = (
    (_MART, {"raw": "raw_items", "dedup_order_items": "items"}),
    (_MART, {"raw": "raw_payments", "dedup_order_payments": "payments"}),
    (_MART, {"raw": "raw_reviews", "dedup_order_reviews": "reviews"}),
    (
        _MART,
        {
            "raw": "raw_orders",
            "dedup_shop_orders": "orders",
            "require_ids": "with_customer",
            "require_delivery": "with_customer * delivered",
            "join": _MART_JOIN_ROWS_EXPR,
            "dedup_joined": _MART_JOIN_ROWS_EXPR,
            "require_price": "with_customer * delivered * priced * greatest(reviews, 1)",
        },
    ),
    (
        _FACT,
        {
            "raw": "raw_orders",
            "join": "raw_orders * greatest(raw_items, 1) * greatest(raw_reviews, 1)",
            "require_delivery_and_price": "raw_delivered * raw_priced * greatest(raw_reviews, 1)",
            "dedup_joined": "delivered * priced * greatest(reviews, 1)",
        },
    ),
)


def preview_orders(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the first and last distinct raw orders by purchase time, labeled 'head' and 'tail'.

    These must fall on the first or last `count` purchase dates, so only orders from those dates
    are shuffled for deduplication.
    """
    columns = ["order_id", "customer_id", "order_status", PURCHASED_AT]
    dated_orders = drop_null_rows(typed(orders.select(*columns)), [PURCHASED_AT])
    day = F.col(PURCHASED_AT).cast("date")
    days = stage(dated_orders.select(day.alias("day")).distinct())
    head_end = days.orderBy("day").limit(count).agg(F.max("day")).scalar()
    tail_start = days.orderBy(F.desc("day")).limit(count).agg(F.min("day")).scalar()
    candidates = stage(
        dedup_rows(dated_orders.filter((day <= head_end) | (day >= tail_start)))
    )
    return union_all(
        preview(
            candidates, [PURCHASED_AT, "order_id"], count, last=side == "tail"
        ).select(F.lit(side).alias("side"), "place", *columns)
        for side in ("head", "tail")
    )


def build_foreign_key_report(tables: Tables) -> DataFrame:
    """Report null keys, orphans and unreferenced parents for each foreign key in the raw tables."""
    return link_report(
        {name: with_padded_zips(table) for name, table in tables.items()}, FOREIGN_KEYS
    )


def compute_joined_totals(joined: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute row counts, latest purchase, null counts and `extra_aggs`, grouped by `usable`.

    This takes one scan. Pass the result to reports as `totals` to avoid repeating it.
    """
    copies = F.col(COPIES)
    is_usable = F.isnotnull(DELIVERED_AT) & F.isnotnull("price")
    return joined.groupBy(is_usable.alias("usable")).agg(
        F.sum(copies).alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.max(PURCHASED_AT).alias("latest_purchase"),
        F.array(
            *(F.sum(F.when(F.isnull(name), copies)) for name in JOINED_COLUMNS)
        ).alias("nulls"),
        *extra_aggs,
    )


def build_missing_values_report(
    joined: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Report the joined columns that contain nulls 'before' and 'after' cleaning.

    Both stages are computed in one pass. Cleaning drops unusable rows and fills all nulls in
    columns that have a default or an imputed median. A median needs at least one non-null value.
    """
    if totals is None:
        totals = compute_joined_totals(joined)
    stages = F.when(F.col("usable"), F.lit(["before", "after"])).otherwise(
        F.lit(["before"])
    )
    nulls_by_column = F.map_from_arrays(F.lit(list(JOINED_COLUMNS)), "nulls")
    null_counts = (
        totals.withColumn("stage", F.explode(stages))
        .select(
            "stage", "rows", F.explode(nulls_by_column).alias("column_name", "missing")
        )
        .groupBy("stage", "column_name")
        .agg(F.sum("missing").alias("missing_count"), F.sum("rows").alias("rows"))
    )
    name = F.col("column_name")
    missing_count = F.col("missing_count")
    is_imputed = name.isin(*FILL_DEFAULTS) | (
        name.isin(*MEDIAN_IMPUTED_COLUMNS) & (missing_count < F.col("rows"))
    )
    missing_pct = round_even(percent(missing_count, "rows"), 2)
    return (
        null_counts.filter(
            (missing_count > 0) & ~(is_imputed & (F.col("stage") == "after"))
        )
        .select("stage", name, missing_count, missing_pct.alias("missing_pct"))
        .orderBy(F.desc("stage"), missing_count.desc(), name)
    )


def build_duplicates_report(totals: DataFrame) -> DataFrame:
    """Report usable row counts before and after deduplication, from `compute_joined_totals`."""
    return totals.filter("usable").agg(
        sum_or_zero("rows").alias("rows_in"),
        sum_or_zero("distinct_rows").alias("rows_out"),
        sum_or_zero(F.col("rows") - F.col("distinct_rows")).alias("duplicates_removed"),
    )


def outlier_count_aggs(bounds: Bounds) -> list[Column]:
    """Build aggregates counting each measure's values and those below and above its bounds."""
    aggs = []
    for name in OUTLIER_MEASURES:
        low, high = _get_reported_bounds(bounds, name)
        aggs += [
            F.count(name).alias(f"{name}_values"),
            F.count_if(F.col(name) < low - TOLERANCE).alias(f"{name}_below"),
            F.count_if(F.col(name) > high + TOLERANCE).alias(f"{name}_above"),
        ]
    return aggs


def build_outlier_report(
    df: DataFrame, stats: CleaningStats | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Report percentile bounds and outlier counts for materialized usable rows before clipping.

    Delivery time is only reported, never clipped; its lower bound is 0. The output of
    `compute_joined_totals` with `outlier_count_aggs(stats.bounds)` may be passed as `totals`.
    """
    bounds = (
        stats.bounds if stats else exact_quantiles(df, OUTLIER_MEASURES, CLIP_QUANTILES)
    )
    counts = (
        df.agg(*outlier_count_aggs(bounds))
        if totals is None
        else totals.filter("usable")
    )

    def summarize_measure(name: str) -> Record:
        low, high = _get_reported_bounds(bounds, name)
        return {
            "measure": name,
            "value_count": sum_or_zero(f"{name}_values"),
            "lower_bound": low,
            "upper_bound": high,
            "rows_below": sum_or_zero(f"{name}_below"),
            "rows_above": sum_or_zero(f"{name}_above"),
        }

    return summarize(counts, map(summarize_measure, OUTLIER_MEASURES))


def validate_fact(fact: DataFrame) -> DataFrame:
    """Validate the fact table and report each count as `observed`. Failed checks do not raise.

    Negative delivery times and null critical fields must not occur. A feature check passes if its
    column exists. Row and distinct counts are informational, so their `passed` value is null.
    """
    violation_counts = {
        "negative_delivery_times": F.count_if(F.col("delivery_time") < 0)
    }
    violation_counts |= {
        f"nulls_{name}": F.count_if(F.isnull(name)) for name in CRITICAL_FIELDS
    }
    summary_counts = {
        "rows": F.count("*"),
        "orders": F.count_distinct("order_id"),
        "customers": F.count_distinct(CUSTOMER_UNIQUE_ID),
        "categories": F.count_distinct(CATEGORY),
    }
    checks = [(name, count, count == 0) for name, count in violation_counts.items()]
    checks += [
        (name, count, F.lit(None).cast("boolean"))
        for name, count in summary_counts.items()
    ]
    for name in REQUIRED_FEATURES:
        is_present = name in fact.columns
        null_count = F.count_if(F.isnull(name)) if is_present else F.count("*")
        checks.append((f"nulls_{name}", null_count, F.lit(is_present)))

    return summarize(
        fact, (dict(zip(("check_name", "observed", "passed"), c)) for c in checks)
    )


def audit_cleaning_stages(tables: Tables) -> DataFrame:
    """Report input and output row counts for each cleaning step of the churn mart and fact table.

    The joins are not executed: their output sizes are derived from per-order row counts.
    """
    lookup_tables = (
        "shop_customers",
        "products",
        "sellers",
        "geolocation",
        "category_translation",
    )
    audits = [
        _audit_order_tables(tables),
        *(_audit_deduplication(name, tables[name]) for name in lookup_tables),
    ]
    return union_all(audits).withColumn(
        "rows_dropped", F.col("rows_in") - F.col("rows_out")
    )


def _get_reported_bounds(bounds: Bounds, name: str) -> tuple[Column, Column]:
    low, high = bounds[name]
    return double(0.0 if name == "delivery_time" else low), double(high)


def _audit_deduplication(name: str, table: DataFrame) -> DataFrame:
    key_counts = without_nan(table).groupBy(*ROW_KEYS.get(name, table.columns)).count()
    return key_counts.agg(
        F.lit(_MART).alias("job"),
        F.lit(f"dedup_{name}").alias("stage"),
        sum_or_zero("count").alias("rows_in"),
        F.count("*").alias("rows_out"),
    )


def _audit_order_tables(tables: Tables) -> DataFrame:
    """Audit the row counts of the four tables keyed by order, and of their joins."""
    steps = [
        {
            "job": job,
            "stage": step,
            "rows_in": sum_or_zero(F.expr(rows_in)),
            "rows_out": sum_or_zero(F.expr(rows_out)),
        }
        for job, row_count_exprs in _ROWS_PER_ORDER
        for (_, rows_in), (step, rows_out) in pairwise(row_count_exprs.items())
    ]
    return summarize(_count_rows_per_order(tables), steps)


def _count_rows_per_order(tables: Tables) -> DataFrame:
    """Count the distinct and total (`raw_`) rows matching each flag, for every order in any table.

    The four tables are unioned rather than joined, so they share one shuffle.
    """

    def flag_rows(table_name: str, **flags: Column) -> DataFrame:
        df = typed(tables[table_name])
        return df.select(
            *ROW_KEYS[table_name],
            *(condition.alias(flag) for flag, condition in flags.items()),
        )

    always_true = F.lit(True)
    has_customer = F.isnotnull("customer_id")
    is_delivered = F.isnotnull(DELIVERED_AT)
    flagged_tables = [
        flag_rows(
            "shop_orders",
            orders=always_true,
            with_customer=has_customer,
            delivered=is_delivered,
        ),
        flag_rows("order_items", items=always_true, priced=F.isnotnull("price")),
        flag_rows("order_payments", payments=always_true),
        flag_rows("order_reviews", reviews=always_true),
    ]
    unioned = union_all(flagged_tables, allow_missing_columns=True)
    deduped = deduplicate_order_rows(
        unioned, find_hot_keys(unioned, "order_id", spread_by=unioned.columns)
    )
    flag_columns = [name for name, dtype in unioned.dtypes if dtype == "boolean"]
    return deduped.groupBy("order_id").agg(
        *(F.expr(f"count_if({flag}) AS {flag}") for flag in flag_columns),
        *(
            F.expr(f"sum(if({flag}, {COPIES}, 0)) AS raw_{flag}")
            for flag in flag_columns
        ),
    )
