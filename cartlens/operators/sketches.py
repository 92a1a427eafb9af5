"""Single-pass approximations using fixed-size sketches, for when exact results are too costly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import sum_or_zero
from cartlens.operators.frames import summarize
from cartlens.operators.profiling import attach_column_names, unpivot_text_columns
from cartlens.operators.ranking import global_window

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_LOG_REGISTERS = 14
# Daily sketches are small but slow to merge, so repartition by month to parallelize the merge.
_MERGE_PARTITIONS = 16


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an `estimate` per `measure` and `percentile`.

    The relative rank error is at most 1 / `accuracy`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        {
            "measure": name,
            "value_count": F.count(name),
            "estimates": F.percentile_approx(name, probabilities, accuracy),
        }
        for name in columns
    ]
    return (
        summarize(df, summaries)
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .withColumn("estimate", F.get("estimates", "index"))
        .select("measure", "percentile", "value_count", "estimate")
    )


def approx_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact `value_count` and a `distinct_estimate` for each string column."""
    unpivoted_df, columns = unpivot_text_columns(tables)
    estimate = F.hll_sketch_estimate(_distinct_sketch("value"))
    summary = unpivoted_df.groupBy("column_number").agg(
        F.count("*").alias("value_count"),
        F.least(estimate, F.count("*")).alias("distinct_estimate"),
    )
    return attach_column_names(summary, columns).fillna(0)


def frequent_values(
    tables: Mapping[str, DataFrame], min_support: float = 0.01
) -> DataFrame:
    """Find values making up at least `min_support` of a string column, each with a `row_estimate`.

    The sketch is sized to keep the error below 25% of `min_support`. A threshold at 75% of
    `min_support` therefore returns every qualifying value, and none below half of `min_support`.
    """
    threshold = 0.75 * min_support
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)
    unpivoted_df, columns = unpivot_text_columns(tables)
    summary = unpivoted_df.groupBy("column_number").agg(
        F.count("*").alias("value_count"),
        F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
    )
    return (
        attach_column_names(summary, columns)
        .select("*", F.inline("top").alias("frequent_value", "row_estimate"))
        .filter(F.col("row_estimate") >= F.col("value_count") * threshold)
        .select(
            "table_name", "column_name", "frequent_value", "value_count", "row_estimate"
        )
    )


def rolling_distinct(
    df: DataFrame, date_column: str, key: str, lookback_days: int
) -> DataFrame:
    """Compute rolling `window_rows` and a `distinct_estimate` of keys for each date.

    Each window covers the date and the preceding `lookback_days` days. Rows are pre-aggregated to
    one sketch per day and only the sketches are replicated across windows, so each row is read
    once regardless of window length. Dates with no rows are included.
    """
    daily_sketches = df.groupBy(date_column).agg(
        F.count("*").alias("rows"), _distinct_sketch(key).alias("sketch")
    )
    last_window_end = F.date_add(date_column, lookback_days)
    # Extend to the next date with data so that dates with an empty window still get a row.
    gap_fill_end = F.greatest(
        last_window_end, F.lead(date_column).over(global_window().orderBy(date_column))
    )
    windows = (
        daily_sketches.withColumn(
            "last", F.least(gap_fill_end, F.max(date_column).over(global_window()))
        )
        .repartition(_MERGE_PARTITIONS, F.trunc(date_column, "month"))
        .withColumn("window_end", F.explode(F.sequence(date_column, "last")))
    )
    is_in_window = F.col("window_end") <= last_window_end
    merged_sketch = F.hll_union_agg(F.when(is_in_window, F.col("sketch")))
    return windows.groupBy(F.col("window_end").alias(date_column)).agg(
        sum_or_zero(F.when(is_in_window, F.col("rows"))).alias("window_rows"),
        F.coalesce(F.hll_sketch_estimate(merged_sketch), F.lit(0)).alias(
            "distinct_estimate"
        ),
    )


def _distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch ignores empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(column), _LOG_REGISTERS)
