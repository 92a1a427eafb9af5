"""Data quality rules for the raw tables, with row-level validation and failure reporting.

Strings are validated as is: checks are case- and whitespace-sensitive, and an empty string is not
treated as null. Missing values (null or NaN) pass unless the rule requires a value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import nan_to_null
from cartlens.functions.times import parse_timestamp
from cartlens.operators.frames import summarize
from cartlens.sources.schemas import (
    REVIEW_ANSWERED_AT,
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    PURCHASED_AT,
)

FAILED_COLUMNS = "failed_columns"

# Allowed values for the two categorical columns, as documented by the marketplace.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")

# Maps each column name to its validation predicate. Only false fails; a null result passes.
Rules = Mapping[str, Column]


def build_validation_rules() -> dict[str, Rules]:
    """Return validation rules keyed by raw table name, omitting tables without rules."""
    is_valid_delivery = _is_null_or_timestamp(DELIVERED_AT) & (
        _parse_timestamp_column(DELIVERED_AT) >= _parse_timestamp_column(PURCHASED_AT)
    )
    return {
        "shop_orders": {
            "customer_id": F.isnotnull("customer_id"),
            "order_status": F.col("order_status").isin(*ORDER_STATUSES),
            PURCHASED_AT: _is_null_or_timestamp(PURCHASED_AT),
            APPROVED_AT: _is_null_or_timestamp(APPROVED_AT),
            SHIPPED_AT: _is_null_or_timestamp(SHIPPED_AT),
            DELIVERED_AT: is_valid_delivery,
            ESTIMATED_DELIVERY_AT: _is_null_or_timestamp(ESTIMATED_DELIVERY_AT),
        },
        "shop_customers": _build_address_rules("customer"),
        "order_items": {
            "shipping_limit_date": _is_null_or_timestamp("shipping_limit_date"),
            "price": nan_to_null("price").isNotNull() & (F.col("price") >= 0),
            "freight_value": nan_to_null("freight_value") >= 0,
        },
        "order_payments": {
            "payment_type": F.col("payment_type").isin(*PAYMENT_TYPES),
            "payment_installments": F.col("payment_installments") >= 0,
            "payment_value": nan_to_null("payment_value") >= 0,
        },
        "order_reviews": {
            "review_score": F.col("review_score").between(1, 5),
            "review_creation_date": _is_null_or_timestamp("review_creation_date"),
            REVIEW_ANSWERED_AT: _is_null_or_timestamp(REVIEW_ANSWERED_AT),
        },
        "products": {"product_weight_g": nan_to_null("product_weight_g") > 0},
        "sellers": _build_address_rules("seller"),
        "geolocation": _build_address_rules("geolocation"),
    }


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Return (valid, invalid) rows, with each invalid row's failures in `FAILED_COLUMNS`."""
    violations = {name: rule.eqNullSafe(False) for name, rule in rules.items()}
    is_invalid = F.greatest(F.lit(False), *violations.values())
    failed_columns = F.array_compact(
        F.array(*(F.when(violation, name) for name, violation in violations.items()))
    )
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        FAILED_COLUMNS, failed_columns
    )


def build_failure_report(
    table_name: str, rules: Rules, valid_df: DataFrame, invalid_df: DataFrame
) -> DataFrame:
    """Return one row per validated column with its failure count and table-level row counts."""
    records = [
        {
            "column_name": column,
            "failed_rows": F.count_if(F.array_contains(FAILED_COLUMNS, column)),
            "quarantined_rows": F.count(FAILED_COLUMNS),
            "row_count": F.count("*"),
        }
        for column in rules
    ]
    return summarize(
        invalid_df.unionByName(valid_df, allowMissingColumns=True), records
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "failed_rows",
        "quarantined_rows",
        (F.col("row_count") - F.col("quarantined_rows")).alias("passed_rows"),
    )


def _parse_timestamp_column(column: str) -> Column:
    return parse_timestamp(F.col(column).cast("string"))


def _is_null_or_timestamp(column: str) -> Column:
    return F.isnull(column) | _parse_timestamp_column(column).isNotNull()


def _build_address_rules(prefix: str) -> Rules:
    patterns = {
        f"{prefix}_zip_code_prefix": r"\A[0-9]{1,5}\z",
        f"{prefix}_state": r"\A[A-Z]{2}\z",
    }
    return {name: F.col(name).rlike(pattern) for name, pattern in patterns.items()}
