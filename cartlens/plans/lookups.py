"""Left joins that enrich rows with customer, product, category, seller or geolocation data.

Each joins a lookup table on its unique key, without a join hint. Spark broadcasts the table if it
is small enough, and otherwise uses a shuffle join and splits skewed partitions automatically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import category_name
from cartlens.operators.cleaning import without_nan
from cartlens.operators.skew import as_lookup
from cartlens.plans.raw_tables import with_padded_zips, compute_zip_centroids
from cartlens.sources.schemas import CATEGORY, GEOLOCATION_ZIP


def with_customers(
    orders: DataFrame, customers: DataFrame, zip_centroids: DataFrame | None = None
) -> DataFrame:
    """Add each order's unique customer ID and address, plus coordinates given `zip_centroids`."""
    customers = with_padded_zips(customers)
    if zip_centroids is not None:
        join_condition = F.col("customer_zip_code_prefix") == F.col(GEOLOCATION_ZIP)
        customers = customers.join(zip_centroids, join_condition, "left")
    return orders.join(customers, "customer_id", "left")


def with_sellers(
    items: DataFrame, sellers: DataFrame, zip_centroids: DataFrame | None = None
) -> DataFrame:
    """Add each item's seller address, plus `seller_lat` and `seller_lng` given `zip_centroids`."""
    sellers = with_padded_zips(sellers)
    if zip_centroids is not None:
        seller_locations = zip_centroids.toDF(
            "seller_zip_code_prefix", "seller_lat", "seller_lng"
        )
        sellers = sellers.join(seller_locations, "seller_zip_code_prefix", "left")
    return items.join(sellers, "seller_id", "left")


def with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the untranslated category and numeric attributes of each item's product."""
    return items.join(without_nan(products), "product_id", "left")


def translate_category(items: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name, falling back to the original and then to 'Unknown'."""
    translated = items.join(translation, "product_category_name", "left")
    return translated.withColumn(
        CATEGORY, category_name(CATEGORY, "product_category_name")
    )


def build_zip_lookup(geolocation: DataFrame) -> DataFrame:
    """Build the `zip_centroids` lookup table for `with_customers` and `with_sellers`."""
    return as_lookup(compute_zip_centroids(geolocation))
