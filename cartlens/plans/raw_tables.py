"""Type casting for the raw tables, and the pre-aggregations that prevent join fan-out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numbers import sum_or_zero
from cartlens.functions.places import city_key, pad_zip
from cartlens.functions.times import parse_timestamp
from cartlens.operators.cleaning import (
    collapse_duplicates,
    convert_columns,
    drop_null_rows,
    without_nan,
)
from cartlens.operators.frames import union_all
from cartlens.operators.skew import HotKeys, find_hot_keys
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    INSTALLMENTS,
    GEOLOCATION_ZIP,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    ROW_KEYS,
    TIME_COLUMNS,
    ZIP_COLUMNS,
)


def typed(table: DataFrame) -> DataFrame:
    """Parse timestamp columns that are still strings, and replace NaN with null."""
    timestamp_columns = [
        name
        for name, dtype in table.dtypes
        if name in TIME_COLUMNS and dtype == "string"
    ]
    return convert_columns(without_nan(table), timestamp_columns, parse_timestamp)


def with_padded_zips(table: DataFrame) -> DataFrame:
    """Left-pad zip codes to restore missing leading zeros."""
    return convert_columns(
        table, [name for name in table.columns if name in ZIP_COLUMNS], pad_zip
    )


def hot_orders(tables: Tables, name: str) -> HotKeys:
    """Find the named table's hot `order_id` keys: those with too many rows for one task."""
    return find_hot_keys(tables[name], "order_id", spread_by=ROW_KEYS[name])


def deduplicate_order_rows(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate items, payments or reviews.

    Without hot keys, rows are partitioned by `order_id` alone, so the next aggregation or join
    needs no extra shuffle. With hot keys, rows are pre-aggregated and partitioned by the full key.
    """
    return collapse_duplicates(
        df if hot_keys else df.repartition("order_id"), hot_keys.spread_by
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the mean latitude and longitude of each padded zip code."""
    points = with_padded_zips(
        without_nan(drop_null_rows(geolocation, [GEOLOCATION_ZIP]))
    )
    return points.groupBy(GEOLOCATION_ZIP).agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
    )


def aggregate_payments(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each order's payment total, max installments, primary payment type and `extra_aggs`.

    The primary type is that of the largest single payment, with ties going to the earliest.
    """
    sort_key = F.struct("payment_value", F.bitwise_not("payment_sequential"))
    return (
        without_nan(payments)
        .groupBy("order_id")
        .agg(
            *extra_aggs,
            sum_or_zero("payment_value").alias(PAYMENT_VALUE),
            F.max("payment_installments").alias(INSTALLMENTS),
            F.max_by("payment_type", sort_key).alias(PAYMENT_TYPE),
        )
    )


def aggregate_reviews(tables: Tables) -> DataFrame:
    """Compute each order's review count, mean score and one-star flag from deduplicated reviews."""
    scores = tables["order_reviews"].select("order_id", "review_id", "review_score")
    return (
        deduplicate_order_rows(scores, hot_orders(tables, "order_reviews"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("review_score").alias("avg_review_score"),
            F.max((F.col("review_score") == 1).cast("int")).alias("one_star"),
        )
    )


def build_city_name_mapping(tables: Tables) -> DataFrame:
    """Map each spelling of a city to the most frequent spelling of that city in its state."""
    prefixes = {
        "shop_customers": "customer",
        "sellers": "seller",
        "geolocation": "geolocation",
    }
    locations = union_all(
        tables[name]
        .select(f"{prefix}_state", f"{prefix}_city")
        .toDF("state", "raw_city")
        for name, prefix in prefixes.items()
    )
    spelling_counts = (
        drop_null_rows(locations, ["state", "raw_city"])
        .groupBy("state", "raw_city")
        .agg(F.count("*").alias("row_count"))
        .withColumn("city_key", city_key("raw_city"))
    )
    # Each window partition holds only a city's distinct spellings, not all of its source rows.
    frequency_window = Window.partitionBy("state", "city_key").orderBy(
        F.desc("row_count"), "raw_city"
    )
    return spelling_counts.withColumn(
        "standard_city", F.first("raw_city").over(frequency_window)
    )
