"""Compute summary tables for histograms, box plots and concentration metrics.

Each operator computes statistics on its input before aggregating it, so pass a materialized table.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column
from cartlens.functions.numbers import (
    TOLERANCE,
    clip,
    double,
    nan_to_null,
    percent,
    sum_or_zero,
)
from cartlens.operators.frames import explode_records, literal_table
from cartlens.operators.quantiles import (
    PrecomputedStats,
    OrderStatistics,
    column_quantiles,
    order_statistics,
)

# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

QUARTILES = (0.25, 0.5, 0.75)

TOP_FRACTION = 0.1


class HistogramSeries(NamedTuple):
    """A histogram definition: the value to bin, the number of bins and inclusive bounds."""

    value: ColumnOrName
    bins: int
    low: float = -math.inf
    high: float = math.inf

    def kept_value(self) -> Column:
        """Return the value if it is finite and within bounds, otherwise null."""
        value = as_column(self.value).cast("double")
        in_bounds = value.between(self.low - TOLERANCE, self.high + TOLERANCE)
        return F.when(in_bounds & (F.abs(value) < math.inf), value)


def series_ranges(series: Mapping[str, HistogramSeries]) -> Column:
    """Build a `ranges` aggregate with the minimum and maximum valid value of each series."""
    values = (spec.kept_value() for spec in series.values())
    return F.array(*(F.array(F.min(value), F.max(value)) for value in values)).alias(
        "ranges"
    )


def histogram(
    df: DataFrame,
    series: Mapping[str, HistogramSeries],
    label: str = "series",
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute equal-width histograms for any number of named series in two passes.

    Bins span the minimum to the maximum valid value, or 0.5 to either side if those are equal.
    Each bin includes its lower edge, and the last also includes its upper edge. Returns `label`,
    `bin` (1-based), `lo`, `hi` and `row_count`. Empty bins are included; empty series are omitted.
    Pass a single-row `totals` containing `series_ranges` to skip the first pass.
    """
    values = df.select(
        explode_records(
            {label: name, "value": spec.kept_value()} for name, spec in series.items()
        )
    ).filter("value IS NOT NULL")

    if totals is None:
        totals = df.agg(series_ranges(series))
    bins, bin_number = [], F.lit(None).cast("int")
    for name, (low, high) in zip(series, totals.first().ranges, strict=True):
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        num_bins = series[name].bins
        width = (high - low) / num_bins
        edges = [low + i * width for i in range(num_bins)] + [high]
        bins += [(name, i, edges[i - 1], edges[i]) for i in range(1, num_bins + 1)]
        position = (
            F.floor(F.try_divide(F.col("value") - low + TOLERANCE, F.lit(width))) + 1
        )
        series_bin = clip(position, high=num_bins).cast("int")
        bin_number = F.when(F.col(label) == name, series_bin).otherwise(bin_number)

    counts = values.groupBy(label, bin_number.alias("bin")).agg(
        F.count("*").alias("row_count")
    )
    all_bins = literal_table(
        df.sparkSession, bins, f"{label} string, bin int, lo double, hi double"
    )
    return all_bins.join(F.broadcast(counts), [label, "bin"], "left").fillna(
        {"row_count": 0}
    )


def quantile_bin_probabilities(num_bins: int) -> list[float]:
    """Return the quantile probabilities that `quantile_bins` uses for its bin edges."""
    return [i / num_bins for i in range(num_bins + 1)]


def quantile_bins(
    df: DataFrame, column: str, num_bins: int, stats: PrecomputedStats = None
) -> DataFrame:
    """Bin a column by exact quantiles, adding `band` (1-based) and its edges `lo` and `hi`.

    Each bin includes its upper edge, and the first also includes the minimum. Duplicate edges are
    merged, so equal values always share a bin, which `ntile` does not guarantee. Rows with a null
    or NaN value are dropped.
    """
    quantiles = column_quantiles(
        df, column, quantile_bin_probabilities(num_bins), stats
    )
    edges = quantiles[:1]
    for edge in quantiles[1:]:
        if edge is not None and edge > edges[-1] + TOLERANCE:
            edges.append(edge)
    if len(edges) == 1:
        edges.append(quantiles[-1])

    value = nan_to_null(column)
    bin_number = sum(
        ((value > edge + TOLERANCE).cast("int") for edge in edges[1:-1]), F.lit(1)
    )
    edge_array = F.array(*map(double, edges))
    return (
        df.filter(value.isNotNull())
        .withColumn("band", bin_number)
        .withColumns(
            {"lo": edge_array[F.col("band") - 1], "hi": edge_array[F.col("band")]}
        )
    )


def box_stats(df: DataFrame, column: str, stats: PrecomputedStats = None) -> DataFrame:
    """Return one row with a column's count, mean, quartiles, whiskers and outlier counts.

    Whiskers extend to the most extreme values within the fences and never end inside the box.
    """
    q1, median, q3 = map(double, column_quantiles(df, column, QUARTILES, stats))
    value = nan_to_null(column)
    fence_offset = (q3 - q1) * IQR_MULTIPLIER + TOLERANCE
    is_low_outlier = value < q1 - fence_offset
    is_high_outlier = value > q3 + fence_offset
    inlier = F.when(~is_low_outlier & ~is_high_outlier, value)
    return df.agg(
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean_value"),
        q1.alias("q1"),
        median.alias("median_value"),
        q3.alias("q3"),
        F.least(F.min(inlier), q1).alias("whisker_low"),
        F.greatest(F.max(inlier), q3).alias("whisker_high"),
        F.count_if(is_low_outlier).alias("outliers_low"),
        F.count_if(is_high_outlier).alias("outliers_high"),
    )


def nulls_lowest(column: str) -> Column:
    """Replace null and NaN with negative infinity so that `top_share` ranks them lowest."""
    return F.coalesce(nan_to_null(column), F.lit(-math.inf))


def top_share_cutoff_rank(fraction: float = TOP_FRACTION) -> str:
    """Return the SQL expression for the `top_share` cutoff rank, for `order_statistics`."""
    numerator, denominator = _as_ratio(fraction)
    return f"n - greatest(n * {numerator} DIV {denominator}, 1)"


def top_share(
    df: DataFrame,
    column: str,
    fraction: float = TOP_FRACTION,
    stats: OrderStatistics | None = None,
) -> DataFrame:
    """Return one row with the share of a column's total contributed by its largest values.

    Takes the top `fraction` of rows, rounded down; nulls count as rows and rank last. To avoid a
    sort, this finds the cutoff value, sums everything above it, and uses the cutoff for the
    remaining top rows. Pass `stats` to reuse order statistics of `nulls_lowest` that include
    `top_share_cutoff_rank`.
    """
    if stats is None:
        values = df.select(nulls_lowest(column).alias(column))
        stats = order_statistics(values, [column], [top_share_cutoff_rank(fraction)])[
            column
        ]
    numerator, denominator = _as_ratio(fraction)
    top_count = stats.count * numerator // denominator
    cutoff = stats.at_rank.get(stats.count - max(top_count, 1), -math.inf)

    value = nan_to_null(column)
    above_cutoff = value > cutoff
    cutoff_sum = (top_count - F.count_if(above_cutoff)) * (
        0.0 if cutoff == -math.inf or not top_count else cutoff
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(top_count).cast("bigint").alias("top_rows"),
        (sum_or_zero(F.when(above_cutoff, value)) + cutoff_sum).alias("top_sum"),
        sum_or_zero(value).alias("total_sum"),
    ).withColumn("top_pct", percent("top_sum", "total_sum"))


def _as_ratio(fraction: float) -> tuple[int, int]:
    return Fraction(fraction).limit_denominator(10_000).as_integer_ratio()
