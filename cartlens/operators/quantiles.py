"""Exact quantiles without sorting the data or collecting it into a single task.

Spark's `percentile` keeps every distinct value in the memory of a single task. Here, each pass
builds a histogram with a bounded number of buckets (one scan and a small shuffle) and returns only
the bucket containing each target rank. The next pass subdivides those buckets. Monetary amounts
and durations converge in two passes regardless of row count. The input should be materialized.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartlens.functions.numbers import double_sql

# The first pass uses log-scale buckets, so it needs no value range in advance. This gives about
# 10,000 buckets for typical amounts, and under 1.5 million across the full range of a double.
_FIRST_BUCKET = "floor(signum(value) * log1p(abs(value)) * 1024)"
_BUCKETS_PER_SPAN = 16_384

# A column of positive integer frequency weights, or a mapping from value column to weight column.
Weight = str | Mapping[str, str] | None


class OrderStatistics(NamedTuple):
    """A column's value count and its values at selected zero-based ascending ranks."""

    count: int
    at_rank: dict[int, float]

    def quantile(self, probability: float) -> float | None:
        """Return the interpolated quantile, or None if there are no values.

        `at_rank` must include the `quantile_ranks` for this probability.
        """
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.at_rank[math.floor(position)]
        upper = self.at_rank[math.ceil(position)]
        if lower == upper or math.isinf(lower):
            return lower
        return lower + (upper - lower) * (position - math.floor(position))


# Per-column order statistics already computed on the same rows; must cover the target ranks.
PrecomputedStats = Mapping[str, OrderStatistics] | None


class _SearchRange(NamedTuple):
    """A range of one column's values left to search, and the rank of its lowest value."""

    column: int
    low: float
    high: float
    first_rank: int


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: Weight = None,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles, ignoring null and NaN; each is None if no values remain.

    Quantile q of n sorted values is interpolated linearly at zero-based position q(n - 1).
    """
    stats = order_statistics(df, columns, quantile_ranks(probabilities), weight)
    return {name: [stats[name].quantile(q) for q in probabilities] for name in columns}


def column_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    known: PrecomputedStats = None,
) -> list[float | None]:
    """Return one column's `exact_quantiles`, reusing precomputed statistics in `known` if given."""
    known = known or order_statistics(df, [column], quantile_ranks(probabilities))
    return [known[column].quantile(q) for q in probabilities]


def quantile_ranks(probabilities: Sequence[float]) -> list[str]:
    """Build the SQL rank expressions that `order_statistics` needs for these quantiles."""
    if not all(0 <= q <= 1 for q in probabilities):
        raise ValueError(f"Probabilities must lie between 0 and 1, got {probabilities}")
    rounding_funcs = ("floor", "ceil")
    return [
        f"{func}({double_sql(q)} * (n - 1))"
        for q in probabilities
        for func in rounding_funcs
    ]


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    rank_exprs: Sequence[str],
    weight: Weight = None,
) -> dict[str, OrderStatistics]:
    """Find each column's values at the given ranks, expressed as SQL over its value count `n`."""
    if not columns:
        return {}
    weight_columns = (
        weight if isinstance(weight, Mapping) else dict.fromkeys(columns, weight)
    )
    value_structs = [
        F.struct(
            F.lit(index).alias("column"),
            F.col(name).cast("double").alias("value"),
            (F.col(weight_columns[name]) if weight_columns.get(name) else F.lit(1))
            .cast("long")
            .alias("weight"),
        )
        for index, name in enumerate(columns)
    ]
    values_df = df.select(F.inline(F.array(*value_structs))).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )

    spans = [
        _SearchRange(column, -math.inf, math.inf, 0) for column in range(len(columns))
    ]
    buckets = _locate_ranks(values_df, "column", _FIRST_BUCKET, _array_sql(rank_exprs))
    counts = {bucket.span: bucket.n for bucket in buckets}
    stats = [
        OrderStatistics(counts.get(column, 0), {}) for column in range(len(columns))
    ]
    while buckets:
        unresolved = defaultdict(list)
        for bucket in buckets:
            column, rank = (
                spans[bucket.span].column,
                spans[bucket.span].first_rank + bucket.rank,
            )
            if bucket.place == 0 or bucket.low == bucket.high:
                stats[column].at_rank[rank] = bucket.low
            elif bucket.place == bucket.size - 1:
                stats[column].at_rank[rank] = bucket.high
            else:
                unresolved[
                    _SearchRange(column, bucket.low, bucket.high, rank - bucket.place)
                ].append(bucket.place)
        spans, buckets = list(unresolved), (
            _subdivide(values_df, unresolved) if unresolved else []
        )
    return dict(zip(columns, stats))


def _subdivide(
    values_df: DataFrame, ranks_by_span: Mapping[_SearchRange, Sequence[int]]
) -> list[Row]:
    """Split all spans into equal-width buckets and locate their target ranks in one pass."""
    when_clauses = " ".join(
        f"WHEN column = {column} AND value BETWEEN {double_sql(low)} AND {double_sql(high)}"
        f" THEN {index}"
        for index, (column, low, high, _) in enumerate(ranks_by_span)
    )
    lower_bounds = _array_sql((span.low for span in ranks_by_span), double_sql)
    widths = _array_sql((span.high - span.low for span in ranks_by_span), double_sql)
    bucket_sql = (
        f"floor((value - {lower_bounds}[span]) / {widths}[span] * {_BUCKETS_PER_SPAN})"
    )
    return _locate_ranks(
        values_df,
        f"CASE {when_clauses} END",
        bucket_sql,
        f"{_array_sql(ranks_by_span.values(), _array_sql)}[span]",
    )


def _locate_ranks(
    values_df: DataFrame, span: str, bucket_sql: str, ranks_sql: str
) -> list[Row]:
    """Return one row per span and target rank, with its bucket and offset within it (`place`).

    `span`, `bucket_sql` and `ranks_sql` are SQL expressions for a value's span, its bucket, and
    the span's array of target ranks.
    """
    return (
        values_df.selectExpr("value", "weight", f"{span} AS span")
        .filter("span IS NOT NULL")
        .groupBy("span", F.expr(bucket_sql))
        .agg(
            *map(
                F.expr,
                ["min(value) AS low", "max(value) AS high", "sum(weight) AS size"],
            )
        )
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY span) AS n",
            "sum(size) OVER (PARTITION BY span ORDER BY low) - size AS below",
        )
        .selectExpr("*", f"explode(array_distinct({ranks_sql})) AS rank")
        .filter("rank >= below AND rank < below + size")
        .selectExpr("span", "n", "rank", "low", "high", "size", "rank - below AS place")
        .collect()
    )


def _array_sql(items: Iterable, as_sql: Callable[..., str] = str) -> str:
    return f"array({', '.join(map(as_sql, items))})"
