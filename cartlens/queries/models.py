"""K-means customer segmentation and predictions of churn, one-star reviews and delivery time."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import predictions, segmentation
from cartlens.plans.customers import KPI_INPUTS
from cartlens.queries.inputs import load_fact
from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.schemas import CUSTOMER_UNIQUE_ID
from cartlens.sources.scratch import stage


def rfm_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute raw and standardized recency, frequency and monetary (RFM) features per customer."""
    return segmentation.rfm_features(load_fact(spark, source, *KPI_INPUTS))


def rfm_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each RFM feature."""
    return segmentation.rfm_summary(rfm_features(spark, source))


def rfm_kmeans_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer to a segment using the best of ten k-means runs with k=4."""
    return segmentation.assign_kmeans_segments(stage(rfm_features(spark, source)))


def rfm_cluster_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the size and mean recency, frequency and spend of each of the four segments."""
    return segmentation.build_cluster_profile(rfm_kmeans_segments(spark, source))


def rfm_cluster_count_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Return the k-means clusters and costs for k=1 to 6 to validate the choice of k=4."""
    return segmentation.sweep_cluster_counts(
        stage(rfm_features(spark, source).drop(CUSTOMER_UNIQUE_ID))
    )


def rfm_segment_names(spark: SparkSession, source: Source) -> DataFrame:
    """Label each customer with their segment's business name and recommended campaign."""
    return segmentation.label_customer_segments(rfm_kmeans_segments(spark, source))


def churn_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's predicted 90-day churn probability and actual outcome."""
    return predictions.predict_churn(
        stage(load_fact(spark, source, *predictions.CHURN_INPUTS))
    )


def one_star_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the risk of a one-star review for each order from the last 90 days."""
    return predictions.predict_one_star_risk(load_catalog(spark, source))


def delivery_time_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict delivery time as of purchase for each order from the last 90 days."""
    return predictions.predict_delivery_time(load_catalog(spark, source))
