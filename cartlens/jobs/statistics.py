"""The statistics job: customer segments, significance tests and group comparisons."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs.outputs import log_report, write_reports
from cartlens.operators.frames import materialize_report, run_concurrently
from cartlens.plans import categories, churn, revenue, reviews, segmentation
from cartlens.sources.saved_fact import read_fact
from cartlens.sources.scratch import scratch_scope
from cartlens.sources.storage import join_path, write_table

STATISTICS_REPORT = "statistics_report"


def run_statistics(spark: SparkSession, target: str) -> DataFrame:
    """Write the statistics tables from the target's fact table and return both test results."""
    fact = read_fact(spark, target)
    fact_reports = {
        # Start the longest-running report first so the others can use the capacity it leaves idle.
        "rfm_segment_names": lambda: segmentation.label_customer_segments(
            *_write_segments(fact, target)
        ),
        "delivery_review_sample": lambda: reviews.delivery_review_sample(fact),
        "churn_profile": lambda: churn.churn_profile(fact),
        "category_impact": lambda: categories.category_impact(fact),
        "payment_impact": lambda: revenue.payment_impact(fact),
    }
    report_groups = {
        "others": lambda: write_reports(spark, target, fact_reports),
        "scores": lambda: _write_score_reports(fact, target),
    }
    with scratch_scope(spark):
        tables = run_concurrently(spark, report_groups)["scores"]

    test_results = (
        tables["late_delivery_welch_test"],
        tables["delivery_review_pearson_test"],
    )
    report = write_table(
        significance_summary(*test_results), join_path(target, STATISTICS_REPORT)
    )
    log_report("Significance tests", report)
    return report


def significance_summary(welch: DataFrame, pearson: DataFrame) -> DataFrame:
    """Return one row per test with its sample size, statistic, p-value and significance flag."""
    return welch.selectExpr(
        "'welch_late_delivery' AS test_name",
        "on_time_rows + late_rows AS row_count",
        "t_statistic AS statistic",
        "p_value",
        "significant",
    ).union(
        pearson.selectExpr(
            "'pearson_delivery_review'", "pair_count", "r", "p_value", "significant"
        )
    )


def _write_score_reports(fact: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the four delivery and review score reports from totals aggregated in a single scan."""
    totals = materialize_report(reviews.compute_delivery_review_totals(fact))
    plans = {
        "late_delivery_welch_test": reviews.late_delivery_welch_test,
        "delivery_review_pearson_test": reviews.delivery_review_pearson_test,
        "delivery_review_linear_fit": reviews.delivery_review_linear_fit,
        "score_histogram_by_timeliness": reviews.score_histogram_by_timeliness,
    }
    reports = {name: partial(plan, fact, totals=totals) for name, plan in plans.items()}
    return write_reports(fact.sparkSession, target, reports)


def _write_segments(fact: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the RFM features, segments and summaries; return the segments and cluster profile."""
    features = write_table(
        segmentation.rfm_features(fact), join_path(target, "rfm_features")
    )
    feature_reports = {
        "rfm_kmeans_segments": lambda: segmentation.assign_kmeans_segments(features),
        "rfm_summary": lambda: segmentation.rfm_summary(features),
    }
    segments = write_reports(fact.sparkSession, target, feature_reports)[
        "rfm_kmeans_segments"
    ]
    profile = segmentation.build_cluster_profile(segments)
    return segments, write_table(profile, join_path(target, "rfm_cluster_profile"))
