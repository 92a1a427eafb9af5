"""Predictions of churn, one-star reviews and delivery time.

Each model uses a time-based split, with a cutoff a given number of days before the latest purchase.
It trains on earlier data and scores later data. Actual outcomes are returned with the predictions,
so accuracy is always measured on held-out data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import CHURN_DAYS, late_flag
from cartlens.functions.numbers import clip
from cartlens.functions.places import great_circle_km
from cartlens.functions.times import days_before, days_between
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.frames import attach_scalars, explode_records
from cartlens.operators.models import (
    TRAINING,
    Features,
    predict_number,
    predict_probability,
)
from cartlens.operators.ranking import first_row, first_value
from cartlens.plans.delivery import ROUTE_COORDINATES
from cartlens.plans.order_rows import build_fact_baskets
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    REVIEW_ANSWERED_AT,
    CATEGORY,
    DELIVERED_AT,
    INSTALLMENTS,
    PAYMENT_TYPE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage

HOLDOUT_DAYS = 90

_EXPERIENCE_COLUMNS = ("delivery_time", "delay", "review_score")
CHURN_INPUTS = (
    CUSTOMER_UNIQUE_ID,
    "order_id",
    PURCHASED_AT,
    DELIVERED_AT,
    REVIEW_ANSWERED_AT,
    CATEGORY,
    *_EXPERIENCE_COLUMNS,
)


def predict_churn(fact: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Predict each customer's probability of making no purchase in the last `churn_days`.

    Expects a materialized fact table. The model trains on the preceding period: features are taken
    as of `churn_days` before the cutoff, and a customer is labeled as churned if they made no
    purchase between then and the cutoff.
    """
    df = drop_null_rows(
        _with_cutoff(fact, churn_days), [CUSTOMER_UNIQUE_ID, PURCHASED_AT]
    )
    snapshots = explode_records(
        [
            {TRAINING: True, "seen_at": days_before("cutoff", churn_days)},
            {TRAINING: False, "seen_at": F.col("cutoff")},
        ]
    )

    def as_of_snapshot(column: str, event_time_column: str = PURCHASED_AT) -> Column:
        snapshot_time = F.col("seen_at")
        return F.when(
            (F.col(PURCHASED_AT) < snapshot_time)
            & (F.col(event_time_column) < snapshot_time),
            F.col(column),
        )

    # Aggregate by order first to avoid leakage: a review adds fact rows, so it would otherwise
    # change its order's weight even if it was answered after the snapshot.
    orders = (
        df.select("*", snapshots)
        .filter(~F.col(TRAINING) | (F.col(PURCHASED_AT) < F.col("cutoff")))
        .groupBy(CUSTOMER_UNIQUE_ID, TRAINING, "order_id")
        .agg(
            F.min(days_between(as_of_snapshot(PURCHASED_AT), "seen_at")).alias("idle"),
            F.min(as_of_snapshot("delivery_time", DELIVERED_AT)).alias("delivery_time"),
            F.min(as_of_snapshot("delay", DELIVERED_AT)).alias("delay"),
            F.avg(as_of_snapshot("review_score", REVIEW_ANSWERED_AT)).alias(
                "review_score"
            ),
            F.min(as_of_snapshot(CATEGORY)).alias(CATEGORY),
        )
    )
    customers = orders.groupBy(CUSTOMER_UNIQUE_ID, TRAINING).agg(
        F.min("idle").alias("days_idle"),
        F.bool_and(F.isnotnull("idle")).cast("int").alias("churned"),
        F.count("idle").alias("orders"),
        *(F.avg(name).alias(name) for name in _EXPERIENCE_COLUMNS),
        first_value(CATEGORY, "idle").alias("last_category"),
    )
    numeric_features = {
        "idle": F.sqrt("days_idle"),
        "orders": F.log("orders"),
        "delivery_time": _log_amount("delivery_time"),
        "days_late": _log_amount("delay"),
        "review_score": F.col("review_score"),
    }
    features = Features(CUSTOMER_UNIQUE_ID, numeric_features, ["last_category"])
    scored = predict_probability(
        stage(drop_null_rows(customers, ["days_idle"])), "churned", features
    )
    probability = F.col("prediction").alias("churn_probability")
    return scored.select(CUSTOMER_UNIQUE_ID, "days_idle", "churned", probability)


def predict_one_star_risk(
    tables: Tables, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict the probability of a one-star review for each order in the holdout period.

    The model trains on rated orders purchased before the cutoff. Reviews are never features.
    """
    orders = build_fact_baskets(
        tables,
        [
            "order_id",
            PURCHASED_AT,
            "delivery_time",
            "delay",
            INSTALLMENTS,
            PAYMENT_TYPE,
            "one_star",
        ],
        ["price", "freight_value", CATEGORY],
        items=F.count("*"),
        price=F.sum("price"),
        freight=F.sum("freight_value"),
        main_category=first_value(CATEGORY, -F.col("price")),
    )
    model_input = (
        _with_cutoff(stage(orders), holdout_days)
        .withColumn(TRAINING, F.col(PURCHASED_AT) < F.col("cutoff"))
        .filter(~F.col(TRAINING) | F.isnotnull("one_star"))
    )
    numeric_features = {
        "late": late_flag(),
        "delay": clip("delay", -30.0, 30.0),
        "days_late": _log_amount("delay"),
        "delivery_time": clip("delivery_time", 0.0, 60.0),
        "items": F.log("items"),
        **{name: _log_amount(name) for name in ("price", "freight", INSTALLMENTS)},
    }
    features = Features("order_id", numeric_features, ["main_category", PAYMENT_TYPE])
    scored = predict_probability(model_input, "one_star", features)
    return scored.select(
        "order_id", "delay", "one_star", F.col("prediction").alias("risk")
    )


def predict_delivery_time(
    tables: Tables, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict delivery days for each holdout order from features available at purchase time.

    The model trains on orders delivered before the cutoff; `baseline_days` is their mean
    delivery time.
    """
    origin_columns = ["seller_id", "seller_state", "seller_lat", "seller_lng"]
    destination_columns = ["customer_state", "geolocation_lat", "geolocation_lng"]
    baskets = build_fact_baskets(
        tables,
        [
            "order_id",
            *destination_columns,
            PURCHASED_AT,
            DELIVERED_AT,
            "delivery_time",
            "promised_days",
        ],
        [*origin_columns, "freight_value", "product_weight_g"],
        freight=F.avg("freight_value"),
        weight=F.sum("product_weight_g"),
        origin=first_row(["order_item_id"], origin_columns),
    )
    orders = baskets.select("*", "origin.*").drop("origin")
    model_input = (
        _with_cutoff(stage(orders), holdout_days)
        .filter(F.col("delivery_time") >= 0)
        .withColumn(TRAINING, F.col(DELIVERED_AT) < F.col("cutoff"))
        .filter(F.col(TRAINING) | (F.col(PURCHASED_AT) >= F.col("cutoff")))
    )
    distance = great_circle_km(*ROUTE_COORDINATES)
    numeric_features = {
        "distance": distance,
        "root_distance": F.sqrt(distance),
        "same_state": (F.col("seller_state") == F.col("customer_state")).cast("int"),
        "promised_days": clip("promised_days", 0.0, 120.0),
        "freight": _log_amount("freight"),
        "weight": _log_amount("weight"),
    }
    features = Features("order_id", numeric_features, ["seller_id", "customer_state"])
    scored = drop_null_rows(
        predict_number(model_input, "delivery_time", features), ["baseline"]
    )
    return scored.select(
        "order_id",
        "delivery_time",
        F.col("baseline").alias("baseline_days"),
        clip("prediction", low=0.0).alias("predicted_days"),
    )


def _with_cutoff(df: DataFrame, days: int) -> DataFrame:
    return attach_scalars(df, cutoff=days_before(F.max(PURCHASED_AT), days))


def _log_amount(column: str) -> Column:
    """Log-transform a long-tailed column for use in a linear model, clipping negatives to 0."""
    return F.log1p(clip(column, low=0))
