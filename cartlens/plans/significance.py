"""Significance tests for differences between product categories and between payment methods."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.cleaning import dedup_rows, drop_null_rows
from cartlens.operators.frames import run_concurrently, union_all
from cartlens.operators.ranking import first_value
from cartlens.operators.statistics import one_way_anova
from cartlens.plans.order_rows import (
    deduplicate_payments_and_geolocation,
    build_fact_items,
)
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    CATEGORY,
    PAYMENT_VALUE,
    PAYMENT_TYPE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage

_SCORE = "avg_review_score"
_ITEM_SORT_KEYS = (PURCHASED_AT, "order_id", "order_item_id")


def compute_category_payment_significance(tables: Tables) -> DataFrame:
    """Run four one-way ANOVAs: score and repurchase by category, score and value by payment method.

    Each order is one observation per category regardless of its item and review counts, so large
    orders do not inflate the sample size. For repurchase, each customer is one observation,
    assigned to the category of the first item they bought.
    """
    columns = [
        CUSTOMER_UNIQUE_ID,
        *_ITEM_SORT_KEYS,
        CATEGORY,
        PAYMENT_TYPE,
        PAYMENT_VALUE,
        _SCORE,
    ]
    items = stage(
        build_fact_items(deduplicate_payments_and_geolocation(tables, columns), columns)
    )

    def get_order_observations(factor: str, measure: str) -> DataFrame:
        return dedup_rows(items.select("order_id", factor, measure))

    is_repeat_buyer = (F.min("order_id") < F.max("order_id")).cast("int")
    by_customer = drop_null_rows(items, [CUSTOMER_UNIQUE_ID]).groupBy(
        CUSTOMER_UNIQUE_ID
    )
    samples = {
        ("category", _SCORE): get_order_observations(CATEGORY, _SCORE),
        ("category", "repeat_buyer"): by_customer.agg(
            first_value(CATEGORY, *_ITEM_SORT_KEYS), is_repeat_buyer
        ),
        ("payment_type", _SCORE): get_order_observations(PAYMENT_TYPE, _SCORE),
        ("payment_type", "paid_value"): get_order_observations(
            PAYMENT_TYPE, PAYMENT_VALUE
        ),
    }

    def run_anova(factor: str, measure: str) -> DataFrame:
        sample = samples[factor, measure].toDF("unit", "group", "value")
        label_columns = F.lit(factor).alias("factor"), F.lit(measure).alias("measure")
        return one_way_anova(sample, "group", "value").select(*label_columns, "*")

    anova_tasks = {
        " ".join(sample_key): partial(run_anova, *sample_key) for sample_key in samples
    }
    return union_all(run_concurrently(items.sparkSession, anova_tasks).values())
