"""Distributions and correlations of the fact table's numeric measures."""

from pyspark.sql import DataFrame

from cartlens.operators.distributions import (
    HistogramSeries,
    box_stats,
    histogram,
    series_ranges,
)
from cartlens.operators.quantiles import PrecomputedStats
from cartlens.operators.statistics import correlation_matrix
from cartlens.sources.schemas import INSTALLMENTS, PAYMENT_VALUE

# Bin counts for the charted measures, with range limits to keep the charts readable.
HISTOGRAMS = {
    PAYMENT_VALUE: HistogramSeries(PAYMENT_VALUE, bins=60, high=500),
    "delivery_time": HistogramSeries("delivery_time", bins=40, high=40),
    "delay": HistogramSeries("delay", bins=50, low=-20, high=30),
}

# Measures in the correlation matrix, in output order.
CORRELATION_COLUMNS = (
    "delivery_time",
    "delay",
    "review_score",
    "freight_value",
    "price",
    PAYMENT_VALUE,
    INSTALLMENTS,
)


def compute_measure_ranges(fact: DataFrame) -> DataFrame:
    """Return one row with each histogram's range, to pass to `measure_histograms` as `totals`."""
    return fact.agg(series_ranges(HISTOGRAMS))


def measure_histograms(fact: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Compute payment, delivery time and delay histograms from a materialized fact table."""
    return histogram(fact, HISTOGRAMS, label="measure", totals=totals)


def order_value_box_stats(
    fact: DataFrame, precomputed: PrecomputedStats = None
) -> DataFrame:
    """Compute box plot statistics for payment values from a materialized fact table."""
    return box_stats(fact, PAYMENT_VALUE, precomputed)


def compute_measure_correlations(fact: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the delivery, satisfaction and monetary measures."""
    return correlation_matrix(fact, CORRELATION_COLUMNS)
