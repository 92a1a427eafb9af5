"""Service-recovery alerts from the streams of raw orders and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.labels import late_flag
from cartlens.operators.cleaning import drop_null_rows
from cartlens.plans.order_rows import with_durations
from cartlens.plans.raw_tables import typed
from cartlens.plans.retention import BAD_SCORE
from cartlens.sources.batched_tables import AppendTable
from cartlens.sources.schemas import REVIEW_ANSWERED_AT, DELIVERED_AT, ROW_KEYS
from cartlens.sources.storage import join_path
from cartlens.streaming.runtime import StreamOptions, deduplicate_stream, start_job

RECOVERY_ALERTS = "service_recovery_alerts"


def start_recovery_alerts(
    orders: DataFrame,
    reviews: DataFrame,
    target: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append one alert per negative review of a delivered order, whichever arrives first.

    Both streams are filtered, projected and deduplicated before they enter the join state.
    """
    delivered = with_durations(drop_null_rows(typed(orders), [DELIVERED_AT]), ["delay"])
    deliveries = deduplicate_stream(
        delivered.select("order_id", "customer_id", "delay"), ["order_id"]
    )
    negative_reviews = typed(reviews).filter(F.col("review_score") <= BAD_SCORE)
    deduped_reviews = deduplicate_stream(
        negative_reviews.select(
            "review_id", "order_id", "review_score", REVIEW_ANSWERED_AT
        ),
        ROW_KEYS["order_reviews"],
    )
    alerts = deduped_reviews.join(deliveries, "order_id").select(
        "review_id",
        "order_id",
        "customer_id",
        "review_score",
        F.col(REVIEW_ANSWERED_AT).alias("answered_at"),
        "delay",
        late_flag().alias("is_late_delivery"),
    )
    table = AppendTable(orders.sparkSession, join_path(target, RECOVERY_ALERTS))
    return start_job(RECOVERY_ALERTS, alerts, table.write, [table], target, options)


def read_recovery_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read all alerts raised so far."""
    return AppendTable(spark, join_path(target, RECOVERY_ALERTS)).read()
