"""Seller performance metrics for sales, shipping and customer satisfaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import is_late
from cartlens.functions.numbers import clip, percent, percent_where, ratio, round_even
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.frames import attach_scalars
from cartlens.operators.ranking import with_rank
from cartlens.sources.schemas import SHIPPED_AT
from cartlens.sources.scratch import stage

_ORDER_MEASURES = ("response_days", "delay", "avg_review_score")
_ITEM_MEASURES = ("price", "shipping_limit_date", SHIPPED_AT)
SCORECARD_INPUTS = ("seller_id", "order_id", *_ITEM_MEASURES, *_ORDER_MEASURES)

# Weight of each component in the performance score.
SCORE_COMPONENT_WEIGHTS = {
    "reviews": 0.4,
    "punctuality": 0.3,
    "deadlines": 0.2,
    "response": 0.1,
}

# Taking this many days or more to hand an order to the carrier earns no response points.
SLOWEST_RESPONSE_DAYS = 10


def build_seller_scorecard(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate sales, response time, missed deadlines, late deliveries and reviews per seller.

    Revenue and shipping deadlines are measured at item grain. The other metrics use order grain,
    and an order with multiple sellers counts for each of them.
    """
    missed_deadline = F.col(SHIPPED_AT) > F.col("shipping_limit_date")
    seller_orders = (
        drop_null_rows(items, ["seller_id"])
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("revenue"),
            F.count_if(missed_deadline).alias("missed"),
            F.count(missed_deadline).alias("deadlines"),
            *(F.first(name).alias(name) for name in _ORDER_MEASURES),
        )
    )
    seller_metrics = seller_orders.groupBy("seller_id").agg(
        F.count("*").alias("order_count"),
        F.sum("items").alias("item_count"),
        F.sum("revenue").alias("item_revenue"),
        F.avg("response_days").alias("avg_response_days"),
        percent(F.sum("missed"), F.sum("deadlines")).alias("missed_limit_pct"),
        percent_where(is_late()).alias("late_pct"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )
    scorecard = seller_metrics.join(sellers, "seller_id", "left")
    return scorecard.select("seller_id", "seller_state", *seller_metrics.columns[1:])


def compute_seller_performance_score(
    scorecard: DataFrame, prior_orders: int = 10, attention_threshold: float = 5.0
) -> DataFrame:
    """Rank sellers by a weighted score from 0 to 100 and identify their weakest component.

    Each component earns 0 to 100 points and is smoothed toward the marketplace mean using a
    Bayesian average with a prior weight of `prior_orders`, so one bad order does not rank a new
    seller last. `weakest_area` is the component with the largest weighted shortfall against the
    marketplace, or null if there is none. `needs_attention` flags sellers more than
    `attention_threshold` points below `marketplace_score`.
    """
    raw_points = {
        "reviews": clip((F.col("avg_review_score") - 1) * 25, 0.0, 100.0),
        "punctuality": 100 - F.col("late_pct"),
        "deadlines": 100 - F.col("missed_limit_pct"),
        "response": clip(
            100 - percent("avg_response_days", F.lit(SLOWEST_RESPONSE_DAYS)), 0, 100
        ),
    }
    order_count = F.col("order_count")

    def compute_marketplace_mean(component: str) -> Column:
        measured_orders = F.sum(F.when(raw_points[component].isNotNull(), order_count))
        return F.coalesce(
            ratio(F.sum(raw_points[component] * order_count), measured_orders),
            F.lit(50.0),
        )

    def smooth_points(component: str) -> Column:
        prior_mean = F.col(f"typical_{component}")
        smoothed = (raw_points[component] * order_count + prior_mean * prior_orders) / (
            order_count + prior_orders
        )
        return F.coalesce(smoothed, prior_mean)

    def compute_weighted_score(column_template: str) -> Column:
        total = sum(
            F.col(column_template.format(component)) * weight
            for component, weight in SCORE_COMPONENT_WEIGHTS.items()
        )
        return round_even(total, 2)

    def compute_shortfall(component: str) -> Column:
        gap = (
            F.col(f"typical_{component}") - F.col(f"{component}_points")
        ) * SCORE_COMPONENT_WEIGHTS[component]
        return F.struct(round_even(gap, 6).alias("gap"), F.lit(component).alias("area"))

    marketplace_means = {
        f"typical_{component}": compute_marketplace_mean(component)
        for component in SCORE_COMPONENT_WEIGHTS
    }
    smoothed_points = {
        f"{component}_points": smooth_points(component)
        for component in SCORE_COMPONENT_WEIGHTS
    }
    scored = (
        attach_scalars(stage(scorecard), **marketplace_means)
        .withColumns(smoothed_points)
        .withColumn("performance_score", compute_weighted_score("{}_points"))
        .withColumn("marketplace_score", compute_weighted_score("typical_{}"))
    )
    max_shortfall = F.greatest(*map(compute_shortfall, SCORE_COMPONENT_WEIGHTS))
    score_gap = round_even(F.col("marketplace_score") - F.col("performance_score"), 2)
    return with_rank(scored, "performance_score", "score_rank").select(
        "seller_id",
        "seller_state",
        "order_count",
        *smoothed_points,
        "performance_score",
        "marketplace_score",
        "score_rank",
        F.when(max_shortfall["gap"] > 0, max_shortfall["area"]).alias("weakest_area"),
        (score_gap > attention_threshold).alias("needs_attention"),
    )
