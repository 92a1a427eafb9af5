"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import CHURN_DAYS
from cartlens.functions.numbers import round_even
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.frames import literal_table
from cartlens.operators.kmeans import fit_kmeans
from cartlens.operators.profiling import describe_numeric
from cartlens.operators.ranking import global_window
from cartlens.operators.statistics import standardize
from cartlens.plans.customers import compute_customer_kpis, with_recency
from cartlens.plans.fact import Grain
from cartlens.sources.schemas import CUSTOMER_UNIQUE_ID
from cartlens.sources.scratch import stage

RFM = ("recency", "frequency", "monetary")

# Clusters are numbered by sorting their centroids on these features, in this order.
_SCALED_FEATURES = ("recency_z", "monetary_z", "frequency_z")

# Business names for the segments and their associated campaigns.
LOYAL = "High-Value Loyalists"
AT_RISK = "At-Risk Customers"
NEW = "New Customers"
BIG_TICKET = "High-Value Occasional Buyers"
OCCASIONAL = "Low-Value Occasional Buyers"
CAMPAIGNS = {
    LOYAL: "loyalty_rewards",
    AT_RISK: "win_back",
    NEW: "second_purchase",
    BIG_TICKET: "personal_offer",
    OCCASIONAL: "low_cost_reminder",
}


def rfm_features(fact: DataFrame, grain: Grain = "row") -> DataFrame:
    """Compute each customer's recency (whole days), order count and spend, raw and as z-scores."""
    customers = compute_customer_kpis(fact, grain).select(
        CUSTOMER_UNIQUE_ID,
        "last_purchase",
        F.col("total_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
    )
    return standardize(
        with_recency(stage(customers), whole_days=True).select(
            CUSTOMER_UNIQUE_ID, *RFM
        ),
        RFM,
    )


def rfm_summary(features: DataFrame) -> DataFrame:
    """Return summary statistics, including quartiles, for the materialized raw RFM features."""
    return describe_numeric({"rfm": features.select(*RFM)}).drop("table_name")


def assign_kmeans_segments(
    features: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Cluster materialized features into k segments, numbered by ascending recency.

    Customers with null recency are excluded.
    """
    valid_features = drop_null_rows(features, ["recency"])
    segment = F.lit(None).cast("int")
    for model in fit_kmeans(
        valid_features, _SCALED_FEATURES, [k], n_init, seed
    ).values():
        segment = model.cluster_number(_SCALED_FEATURES)
    return valid_features.select(
        CUSTOMER_UNIQUE_ID, *RFM, segment.alias("customer_segment")
    )


def build_cluster_profile(segments: DataFrame) -> DataFrame:
    """Return each segment's size and mean recency, frequency and spend."""
    return segments.groupBy("customer_segment").agg(
        F.count("*").alias("customers"),
        *(round_even(F.avg(name), 2).alias(f"avg_{name}") for name in RFM),
        F.sum(F.count("*")).over(global_window()).alias("total_customers"),
    )


def sweep_cluster_counts(
    features: DataFrame, cluster_counts: Iterable[int] = range(1, 7), seed: int = 42
) -> DataFrame:
    """Cluster materialized features and return the best fit's centroids, sizes and costs per k."""
    valid_features = drop_null_rows(features, ["recency"])
    cluster_rows = [
        (
            k,
            cluster_number,
            *centroid.tolist(),
            int(size),
            float(cost),
            int(model.sizes.sum()),
        )
        for k, model in fit_kmeans(
            valid_features, _SCALED_FEATURES, cluster_counts, seed=seed
        ).items()
        for cluster_number, (centroid, size, _, cost) in enumerate(zip(*model))
    ]
    schema = (
        f"k int, cluster_number int, {', '.join(f'{name} double' for name in _SCALED_FEATURES)},"
        " customers bigint, cost double, total_customers bigint"
    )
    z_score_columns = [f"{name}_z" for name in RFM]
    sweep = literal_table(features.sparkSession, cluster_rows, schema)
    return sweep.select(
        "k", "cluster_number", *z_score_columns, "customers", "cost", "total_customers"
    )


def with_segment_names(profile: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add a business name and a campaign to each segment from `build_cluster_profile`.

    Names are assigned by rules on the segment's means, so they may repeat or go unused. The first
    matching rule applies:

    - `LOYAL`: at least two orders and spend above the overall mean.
    - `BIG_TICKET`: positive spend of at least twice the overall mean.
    - `NEW`: recency within `churn_days` and fewer than two orders.
    - `AT_RISK`: recency above both `churn_days` and the overall mean.
    - `OCCASIONAL`: all remaining segments.
    """

    def overall_mean(name: str) -> Column:
        weighted_sum = F.sum(F.col(name) * F.col("customers")).over(global_window())
        return weighted_sum / F.sum("customers").over(global_window())

    recency, frequency, spend = (F.col(f"avg_{name}") for name in RFM)
    segment_name = (
        F.when((frequency >= 2) & (spend > overall_mean("avg_monetary")), LOYAL)
        .when((spend > 0) & (spend >= 2 * overall_mean("avg_monetary")), BIG_TICKET)
        .when((recency <= churn_days) & (frequency < 2), NEW)
        .when((recency > churn_days) & (recency > overall_mean("avg_recency")), AT_RISK)
        .otherwise(OCCASIONAL)
    )
    campaign_map = F.map_from_arrays(
        F.lit(list(CAMPAIGNS)), F.lit(list(CAMPAIGNS.values()))
    )
    labelled_profile = profile.withColumn("segment_name", segment_name)
    return labelled_profile.withColumn("campaign", campaign_map[F.col("segment_name")])


def label_customer_segments(
    segments: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add the segment's business name and campaign to each segmented customer.

    Pass a materialized `build_cluster_profile` result as `profile` to avoid recomputing it.
    """
    labelled_profile = with_segment_names(
        build_cluster_profile(segments) if profile is None else profile
    )
    segment_lookup = F.broadcast(
        labelled_profile.select("customer_segment", "segment_name", "campaign")
    )
    labelled_customers = segments.join(segment_lookup, "customer_segment")
    return labelled_customers.select(*segments.columns, "segment_name", "campaign")
