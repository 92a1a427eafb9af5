"""Schemas for the nine raw exports and the tables derived from them."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE, TIME = DoubleType(), TimestampNTZType()

# Column names. `customer_id` is issued per order; `customer_unique_id` identifies the customer.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
REVIEW_ANSWERED_AT = "review_answer_timestamp"
CATEGORY = "product_category_name_english"
PAYMENT_VALUE = "total_payment_value"
INSTALLMENTS = "payment_installments_total"
PAYMENT_TYPE = "dominant_payment_type"
GEOLOCATION_ZIP = "geolocation_zip_code_prefix"

ZIP_COLUMNS = ("customer_zip_code_prefix", "seller_zip_code_prefix", GEOLOCATION_ZIP)


def _build_schema(columns: Mapping[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_TABLE_COLUMN_TYPES = {
    "shop_orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    "shop_customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": INT,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": DOUBLE,
        "freight_value": DOUBLE,
    },
    "order_payments": {
        "order_id": TEXT,
        "payment_sequential": INT,
        "payment_type": TEXT,
        "payment_installments": INT,
        "payment_value": DOUBLE,
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INT,
        "product_description_lenght": INT,
        "product_photos_qty": INT,
        "product_weight_g": DOUBLE,
        "product_length_cm": DOUBLE,
        "product_height_cm": DOUBLE,
        "product_width_cm": DOUBLE,
    },
    "sellers": {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": DOUBLE,
        "geolocation_lng": DOUBLE,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
}

# Key columns per table. Keys are never null, and rows with the same key are exact duplicates.
# Orders, items, payments and reviews may contain duplicates; lookup table keys are unique. The
# geolocation table has no key.
ROW_KEYS = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

# Product measurements whose nulls are imputed with the median, which makes them doubles.
MEDIAN_IMPUTED_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

_JOINED_COLUMN_TYPES = (
    _TABLE_COLUMN_TYPES["shop_orders"]
    | _TABLE_COLUMN_TYPES["shop_customers"]
    | _TABLE_COLUMN_TYPES["order_items"]
    | _TABLE_COLUMN_TYPES["products"]
    | _TABLE_COLUMN_TYPES["sellers"]
    | {PAYMENT_VALUE: DOUBLE, INSTALLMENTS: INT, PAYMENT_TYPE: TEXT}
    | _TABLE_COLUMN_TYPES["order_reviews"]
    | {GEOLOCATION_ZIP: TEXT, "geolocation_lat": DOUBLE, "geolocation_lng": DOUBLE}
)

_FACT_COLUMN_TYPES = (
    {
        name: dtype
        for name, dtype in _JOINED_COLUMN_TYPES.items()
        if name != "product_category_name"
    }
    | dict.fromkeys(MEDIAN_IMPUTED_COLUMNS, DOUBLE)
    | {
        "order_value": DOUBLE,
        "total_order_value": DOUBLE,
        "delivery_time": DOUBLE,
        "delay": DOUBLE,
        "customer_total_orders": LONG,
        "customer_total_spent": DOUBLE,
        "last_purchase_date": TIME,
        "customer_avg_order_value": DOUBLE,
        "recency": DOUBLE,
        CATEGORY: TEXT,
    }
)


def with_string_timestamps(schema: StructType) -> StructType:
    """Return the schema with timestamp columns typed as strings, as they are in exports."""
    return _build_schema(
        {f.name: TEXT if f.dataType == TIME else f.dataType for f in schema}
    )


TABLE_NAMES = tuple(_TABLE_COLUMN_TYPES)
TYPED_SCHEMAS = {
    name: _build_schema(columns) for name, columns in _TABLE_COLUMN_TYPES.items()
}
RAW_SCHEMAS = {
    name: with_string_timestamps(schema) for name, schema in TYPED_SCHEMAS.items()
}
TIME_COLUMNS = tuple(
    name for name, dtype in _JOINED_COLUMN_TYPES.items() if dtype == TIME
)
JOINED_COLUMNS = tuple(_JOINED_COLUMN_TYPES)
FACT_COLUMNS = tuple(_FACT_COLUMN_TYPES)
FACT_SCHEMA = _build_schema(_FACT_COLUMN_TYPES)
