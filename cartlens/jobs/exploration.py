"""Exploratory analysis job that builds tables for the trend, value, delivery and review charts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import format_date_label
from cartlens.jobs.outputs import log_report, write_reports
from cartlens.operators.distributions import (
    QUARTILES,
    quantile_bin_probabilities,
    top_share_cutoff_rank,
    nulls_lowest,
)
from cartlens.operators.frames import materialize_aggregates, run_concurrently
from cartlens.operators.quantiles import order_statistics, quantile_ranks
from cartlens.plans import (
    categories,
    customers,
    delivery,
    measures,
    retention,
    revenue,
    reviews,
)
from cartlens.sources.saved_fact import read_fact
from cartlens.sources.schemas import PAYMENT_VALUE, PAYMENT_TYPE, PURCHASED_AT
from cartlens.sources.scratch import scratch_scope
from cartlens.sources.storage import join_path, write_table

EXPLORATION_REPORT = "exploration_report"


def run_exploration(spark: SparkSession, target: str) -> DataFrame:
    """Write exploratory reports from the target's saved fact table and return the key metrics."""
    fact = read_fact(spark, target)
    fact_report_builders = {
        "customer_segments": lambda: customers.customer_segments(fact),
        "monthly_trend": lambda: revenue.monthly_trend(fact),
        "review_by_delivery_day": lambda: reviews.review_by_delivery_day(fact),
        "review_distribution": lambda: reviews.review_distribution(fact),
        "review_by_delay_band": lambda: reviews.review_by_delay_band(fact),
        "category_revenue": lambda: categories.category_revenue(fact),
        "worst_rated_categories": lambda: categories.worst_rated_categories(fact),
        "payment_mix": lambda: revenue.payment_mix(fact),
        "correlation_matrix": lambda: measures.compute_measure_correlations(fact),
    }
    tasks = {
        "distributions": lambda: _write_distributions(fact, target),
        "others": lambda: write_reports(spark, target, fact_report_builders),
    }
    with scratch_scope(spark):
        results = run_concurrently(spark, tasks)
    date_range, tables = results["distributions"]
    tables |= results["others"]

    segments = tables["customer_segments"]
    category_revenue = tables["category_revenue"]
    derived_report_builders = {
        "repeat_rate": lambda: retention.repeat_rate(segments),
        "order_frequency": lambda: retention.order_frequency(segments),
        "segment_profile": lambda: customers.segment_profile(segments),
        "value_tier_profile": lambda: customers.value_tier_profile(segments),
        "top_bottom_categories": lambda: categories.top_bottom_categories(
            category_revenue
        ),
    }
    tables |= write_reports(spark, target, derived_report_builders)

    report = write_table(
        summarize_key_metrics(date_range, tables), join_path(target, EXPLORATION_REPORT)
    )
    log_report("Headline figures", report)
    return report


def fact_date_range(fact: DataFrame) -> DataFrame:
    """Return one row with the fact table's row count and first and last purchase dates."""
    return fact.agg(
        F.count("*").alias("fact_rows"),
        F.min(PURCHASED_AT).cast("date").alias("first_purchase_date"),
        F.max(PURCHASED_AT).cast("date").alias("last_purchase_date"),
    )


def summarize_key_metrics(
    span: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add key metrics to the `fact_date_range` row.

    Metrics are read from the saved reports so that the summary always matches them.
    """

    def select_row(name: str, condition: str = "true") -> Column:
        return (
            tables[name]
            .filter(condition)
            .agg(F.max(F.struct("*")))
            .scalar()
            .alias(name)
        )

    return span.select(
        "*",
        select_row("monthly_trend", "is_peak"),
        select_row("repeat_rate"),
        select_row("order_value_box_stats"),
        select_row("delivery_kpis"),
        select_row("top_bottom_categories", "side = 'top'"),
        select_row("payment_mix", f"{PAYMENT_TYPE} = '{revenue.CREDIT_CARD}'"),
    ).select(
        *span.columns,
        format_date_label("monthly_trend.order_month").alias("peak_month"),
        F.col("monthly_trend.total_orders").alias("peak_orders"),
        F.col("monthly_trend.total_revenue").alias("peak_revenue"),
        "repeat_rate.customers",
        "repeat_rate.one_time_pct",
        F.col("order_value_box_stats.mean_value").alias("avg_order_value"),
        F.col("order_value_box_stats.median_value").alias("median_order_value"),
        "delivery_kpis.avg_delivery_time",
        "delivery_kpis.late_pct",
        F.col("top_bottom_categories.side_pct").alias("top_categories_pct"),
        F.col("payment_mix.avg_installments").alias("avg_card_installments"),
    )


def _write_distributions(
    fact: DataFrame, target: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the histograms and four quantile reports, computing order statistics only once.

    The single-row reports share a scan with the histogram ranges and `fact_date_range`. Return a
    tuple of the date range and the saved reports.
    """
    ranks = [
        *quantile_ranks(
            [*QUARTILES, *quantile_bin_probabilities(reviews.FREIGHT_BANDS)]
        ),
        top_share_cutoff_rank(),
    ]
    quantile_input = fact.select(
        PAYMENT_VALUE,
        "delivery_time",
        "freight_value",
        nulls_lowest(PAYMENT_VALUE).alias("revenue"),
    )
    stats = order_statistics(quantile_input, quantile_input.columns, ranks)
    summaries = materialize_aggregates(
        {
            "span": fact_date_range(fact),
            "ranges": measures.compute_measure_ranges(fact),
            "order_value_box_stats": measures.order_value_box_stats(fact, stats),
            "delivery_kpis": delivery.delivery_kpis(fact, stats),
            "revenue_concentration": revenue.revenue_concentration(
                fact, ranked=stats["revenue"]
            ),
        }
    )
    date_range = summaries.pop("span")
    measure_ranges = summaries.pop("ranges")
    report_builders = {name: partial(summaries.get, name) for name in summaries}
    report_builders["measure_histograms"] = lambda: measures.measure_histograms(
        fact, measure_ranges
    )
    report_builders["review_by_freight_band"] = lambda: reviews.review_by_freight_band(
        fact, known=stats
    )
    return date_range, write_reports(fact.sparkSession, target, report_builders)
