"""Repeat purchase rates, cohort retention and retention campaign targeting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.labels import UNKNOWN, is_late, timeliness
from cartlens.functions.numbers import double, percent, sum_or_zero
from cartlens.functions.times import calendar_month_diff, whole_days_between
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.frames import explode_records
from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.ranking import first_row
from cartlens.operators.skew import find_hot_keys, salted_join
from cartlens.plans.churn import get_monthly_last_purchases
from cartlens.plans.customers import SPEND_TOLERANCE, with_recency
from cartlens.plans.fact import FACT_KEY
from cartlens.sources.schemas import (
    CATEGORY,
    PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.scratch import stage

# Reviews are negative at or below BAD_SCORE and positive at or above GOOD_SCORE.
BAD_SCORE, GOOD_SCORE = 2, 4


def count_orders_per_customer(orders: DataFrame) -> DataFrame:
    """Return `total_orders` per customer, excluding null customer ids."""
    return (
        drop_null_rows(orders, [CUSTOMER_UNIQUE_ID])
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.count("*").alias("total_orders"))
    )


def repeat_rate(customers: DataFrame) -> DataFrame:
    """Return the counts and percentages of one-time and repeat buyers."""
    customer_count = F.count("*")
    one_time_count = F.count_if(F.col("total_orders") == 1)
    return customers.agg(
        customer_count.alias("customers"),
        one_time_count.alias("one_time_buyers"),
        (customer_count - one_time_count).alias("repeat_buyers"),
        percent(one_time_count, customer_count).alias("one_time_pct"),
        percent(customer_count - one_time_count, customer_count).alias("repeat_pct"),
    )


def order_frequency(customers: DataFrame, limit: int = 8) -> DataFrame:
    """Count customers by number of orders, keeping the `limit` lowest observed order counts."""
    by_order_count = customers.groupBy(F.col("total_orders").alias("num_orders"))
    return (
        by_order_count.agg(F.count("*").alias("customers"))
        .orderBy("num_orders")
        .limit(limit)
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase month cohort."""
    cohort_month = F.min("order_month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    cohort_activity = (
        get_monthly_last_purchases(orders)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            calendar_month_diff("cohort_month", "order_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
    )


def compute_first_order_repeat_rates(fact: DataFrame) -> DataFrame:
    """Compute repeat rates by the timeliness, score and category of each customer's first row."""
    customers = (
        drop_null_rows(fact, [CUSTOMER_UNIQUE_ID])
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            first_row(
                [PURCHASED_AT, *FACT_KEY], ["delay", "review_score", CATEGORY]
            ).alias("first"),
            (F.min("order_id") < F.max("order_id")).alias("came_back"),
        )
    )
    factors = {
        "timeliness": timeliness("first.delay"),
        "review_score": F.coalesce(
            F.col("first.review_score").cast("string"), F.lit(UNKNOWN)
        ),
        "category": F.col("first")[CATEGORY],
    }
    exploded_factors = explode_records(
        {"factor": name, "factor_value": v} for name, v in factors.items()
    )
    return (
        customers.select(exploded_factors, "came_back")
        .groupBy("factor", "factor_value")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("came_back").alias("repeat_buyers"),
        )
        .withColumn("repeat_pct", percent("repeat_buyers", "customers"))
    )


def compute_days_to_repurchase(orders: DataFrame) -> DataFrame:
    """Return one row per customer with first-order `timeliness`, `came_back` and `duration_days`.

    The duration is the number of whole days from the first purchase to the next strictly later
    one. Customers without one are right-censored at the latest purchase across all customers.
    Orders with a null customer id or purchase timestamp are excluded.
    """
    valid_orders = stage(drop_null_rows(orders, [CUSTOMER_UNIQUE_ID, PURCHASED_AT]))
    customers = stage(
        valid_orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
            timeliness(first_row([PURCHASED_AT, "order_id"], ["delay"])["delay"]).alias(
                "timeliness"
            ),
            F.min(PURCHASED_AT).alias("first"),
            F.max(PURCHASED_AT).alias("last"),
        )
    )
    has_repurchased = F.col("last") > F.col("first")
    hot_keys = find_hot_keys(valid_orders, CUSTOMER_UNIQUE_ID, ["order_id"])
    repeat_buyers = (
        salted_join(
            valid_orders,
            customers.filter(has_repurchased),
            CUSTOMER_UNIQUE_ID,
            left_hot=hot_keys,
        )
        .filter(F.col(PURCHASED_AT) > F.col("first"))
        .groupBy(*customers.columns)
        .agg(F.min(PURCHASED_AT).alias("end"))
    )
    censored = customers.filter(~has_repurchased).withColumn(
        "end", customers.agg(F.max("last")).scalar()
    )
    duration_days = whole_days_between("first", "end").alias("duration_days")
    all_customers = repeat_buyers.unionByName(censored)
    return all_customers.select(
        CUSTOMER_UNIQUE_ID,
        "timeliness",
        has_repurchased.alias("came_back"),
        duration_days,
    )


def compute_repeat_purchase_survival(orders: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves of time to repurchase, by timeliness and for 'All'.

    Customers who have not repurchased are censored at the end of the observation period, so recent
    buyers are not mistaken for churned ones.
    """
    strata = F.explode(F.array("timeliness", F.lit("All"))).alias("timeliness")
    event_counts = (
        compute_days_to_repurchase(orders)
        .select(strata, "duration_days", "came_back")
        .groupBy("timeliness", "duration_days")
        .agg(F.count("*").alias("people"), F.count_if("came_back").alias("returned"))
    )
    # Window partitions stay small: they hold one row per day rather than one per customer.
    window = Window.partitionBy("timeliness")
    at_risk = F.sum("people").over(window.orderBy(F.desc("duration_days")))
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    return event_counts.withColumn("at_risk", at_risk).select(
        "timeliness",
        "duration_days",
        "at_risk",
        "returned",
        (F.col("people") - F.col("returned")).alias("censored"),
        F.product(conditional_survival)
        .over(window.orderBy("duration_days"))
        .alias("survival"),
    )


def build_retention_target_list(fact: DataFrame) -> DataFrame:
    """Select one-time buyers for retention campaigns.

    A negative review qualifies for service recovery, and a positive review of an on-time order
    qualifies for re-engagement.
    """
    lowest_score = F.min("review_score")
    max_delay = F.max("delay")
    campaign = (
        F.when(F.min("order_id") < F.max("order_id"), None)
        .when(lowest_score <= BAD_SCORE, "service_recovery")
        .when((lowest_score >= GOOD_SCORE) & ~is_late(max_delay), "re_engagement")
    )
    customers = fact.groupBy(CUSTOMER_UNIQUE_ID).agg(
        campaign.alias("campaign"),
        F.min("order_id").alias("order_id"),
        lowest_score.alias("lowest_score"),
        max_delay.alias("delay"),
        F.max(PAYMENT_VALUE).alias(PAYMENT_VALUE),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )
    targets = drop_null_rows(with_recency(stage(customers)), ["campaign"])
    return targets.select(
        CUSTOMER_UNIQUE_ID,
        "campaign",
        "order_id",
        "lowest_score",
        "delay",
        "recency",
        PAYMENT_VALUE,
    )


def find_high_value_customers_at_risk(
    order_mart: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Return high-value customers whose latest order was late or negatively reviewed.

    A high-value customer's total spend is at or above the given quantile across all customers.
    Losing one costs far more than losing a typical buyer, so they take priority for outreach.
    """
    order_outcome = F.struct(
        F.col("order_id").alias("last_order_id"), "delay", "avg_review_score"
    )
    customer_totals = order_mart.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.count("*").alias("total_orders"),
        sum_or_zero("paid_value").alias("total_paid"),
        F.max(PURCHASED_AT).alias("last_purchase"),
        F.max_by(order_outcome, F.struct(PURCHASED_AT, "order_id")).alias("latest"),
    )
    customers = with_recency(stage(customer_totals))
    threshold = double(
        *exact_quantiles(customers, ["total_paid"], [quantile])["total_paid"]
    )
    was_late = is_late("latest.delay")
    has_low_score = F.col("latest.avg_review_score") <= BAD_SCORE
    reason = (
        F.when(was_late & has_low_score, "late_and_unhappy")
        .when(was_late, "late")
        .when(has_low_score, "unhappy")
    )
    is_high_value = F.col("total_paid") >= threshold - SPEND_TOLERANCE
    return customers.filter(is_high_value & reason.isNotNull()).select(
        CUSTOMER_UNIQUE_ID,
        "total_orders",
        "total_paid",
        "recency",
        "latest.*",
        reason.alias("reason"),
    )
