"""Review scores and their relationship to delivery time, delay and freight cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import LATE, ON_TIME, bin_label, fixed_bins, is_late
from cartlens.functions.numbers import clip, percent
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.distributions import (
    HistogramSeries,
    histogram,
    quantile_bins,
    series_ranges,
)
from cartlens.operators.quantiles import PrecomputedStats
from cartlens.operators.ranking import sample_rows, global_window
from cartlens.operators.statistics import (
    group_moments,
    least_squares,
    linear_fit,
    pair_moments,
    pearson_test,
    welch_test,
)
from cartlens.plans.fact import FACT_KEY
from cartlens.plans.order_rows import with_durations

# Delay bin edges (days after the estimated delivery date) and labels.
DELAY_EDGES = (-50, -10, -5, 0, 5, 10, 50)
DELAY_LABELS = (
    "Very Early",
    "Early",
    "On Time",
    "Slight Delay",
    "Moderate Delay",
    "Severe Delay",
)

FREIGHT_BANDS = 5
SCORE_BINS = 5

SCORE_PREDICTORS = (
    "delivery_time",
    "delay",
    "freight_value",
    "product_weight_g",
    "response_days",
)


def review_distribution(fact: DataFrame) -> DataFrame:
    """Return the row count and percentage per score. The denominator includes null scores."""
    score_counts = fact.groupBy("review_score").agg(F.count("*").alias("row_count"))
    row_pct = percent("row_count", F.sum("row_count").over(global_window()))
    distribution = drop_null_rows(
        score_counts.withColumn("row_pct", row_pct), ["review_score"]
    )
    return distribution.orderBy("review_score")


def review_by_delivery_day(fact: DataFrame, max_days: int = 30) -> DataFrame:
    """Return the mean score by delivery time, capped at `max_days` and rounded to whole days."""
    delivery_day = (
        F.rint(clip("delivery_time", high=max_days)).cast("int").alias("delivery_day")
    )
    return (
        drop_null_rows(fact, ["delivery_time"])
        .groupBy(delivery_day)
        .agg(*_count_and_score_aggs())
    )


def review_by_delay_band(fact: DataFrame) -> DataFrame:
    """Return the mean score per delivery delay bin."""
    binned = fact.withColumn("bin", fixed_bins("delay", DELAY_EDGES, DELAY_LABELS))
    binned_scores = drop_null_rows(binned, ["bin"]).select("bin.*", "review_score")
    return binned_scores.groupBy("band", "label").agg(*_count_and_score_aggs())


def review_by_freight_band(
    fact: DataFrame, bins: int = FREIGHT_BANDS, known: PrecomputedStats = None
) -> DataFrame:
    """Return the mean score per freight cost quantile bin from a materialized fact table."""
    label = bin_label("lo", "hi").alias("label")
    binned = quantile_bins(fact, "freight_value", bins, known)
    return binned.groupBy("band", "lo", "hi", label).agg(*_count_and_score_aggs())


def compute_delivery_review_totals(fact: DataFrame) -> DataFrame:
    """Compute one `totals` row for reuse by both hypothesis tests, the linear fit and histograms."""
    return fact.agg(
        *group_moments("review_score", on_time=~is_late(), late=is_late()),
        *pair_moments("delivery_time", "review_score"),
        series_ranges(_build_score_series_by_timeliness(SCORE_BINS)),
    )


def score_histogram_by_timeliness(
    fact: DataFrame, bins: int = SCORE_BINS, totals: DataFrame | None = None
) -> DataFrame:
    """Build score histograms for on-time and late deliveries from a materialized fact table."""
    return histogram(
        fact, _build_score_series_by_timeliness(bins), label="timeliness", totals=totals
    )


def late_delivery_welch_test(
    fact: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Test whether on-time and late deliveries differ in their mean score."""
    return welch_test(fact, "review_score", totals, on_time=~is_late(), late=is_late())


def delivery_review_pearson_test(
    fact: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Test the linear association between delivery time and score."""
    return pearson_test(fact, "delivery_time", "review_score", totals)


def delivery_review_linear_fit(
    fact: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Fit a least-squares line of score on delivery time, using rows where both are non-null."""
    return linear_fit(fact, "delivery_time", "review_score", totals)


def delivery_review_sample(
    fact: DataFrame, sample_size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of delivery times and scores for a scatter plot."""
    measures = ["delivery_time", "review_score"]
    pairs = drop_null_rows(fact, measures).select(*FACT_KEY, *measures)
    return sample_rows(pairs, FACT_KEY, sample_size, seed)


def fit_review_score_regression(fact: DataFrame) -> DataFrame:
    """Regress review score on delivery time, delay, freight, weight and seller response time."""
    return least_squares(
        with_durations(fact, ["response_days"]), "review_score", SCORE_PREDICTORS
    )


def _build_score_series_by_timeliness(bins: int) -> dict[str, HistogramSeries]:
    score = F.col("review_score")
    return {
        ON_TIME: HistogramSeries(F.when(~is_late(), score), bins),
        LATE: HistogramSeries(F.when(is_late(), score), bins),
    }


def _count_and_score_aggs() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.avg("review_score").alias("avg_review_score"),
    ]
