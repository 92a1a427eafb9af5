"""Run a streaming job by name on the Parquet files in an inbox directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.catalog import Source, load_catalog
from cartlens.sources.storage import MissingInputError, join_path
from cartlens.streaming.alerts import start_recovery_alerts
from cartlens.streaming.orders import (
    start_customer_churn,
    start_monthly_trend,
    start_order_intake,
)
from cartlens.streaming.payments import start_payment_totals
from cartlens.streaming.runtime import StreamOptions, read_parquet_stream

# Job name -> (start function, streaming input tables, whether static tables are required).
STREAMS = {
    "order-intake": (start_order_intake, ["shop_orders"], False),
    "monthly-trend": (start_monthly_trend, ["shop_orders"], True),
    "customer-churn": (start_customer_churn, ["shop_orders"], True),
    "payment-totals": (start_payment_totals, ["order_payments"], False),
    "recovery-alerts": (start_recovery_alerts, ["shop_orders", "order_reviews"], False),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    target: str,
    source: Source | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Incrementally update a table from the Parquet files in the inbox's `TABLE` subdirectories.

    Without an interval, the job processes the files added since its last run and stops. The
    monthly trend and customer churn jobs also require a source, whose tables they read once at
    startup. The number of state partitions is fixed on the first run, so size it for future growth.
    """
    start_query, stream_tables, needs_static_tables = STREAMS[stream]
    if needs_static_tables and source is None:
        raise MissingInputError(
            f"The {stream} stream needs a source for its static tables"
        )

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(spark, join_path(inbox, table), table)

    static_inputs = [load_catalog(spark, source)] if needs_static_tables else []
    options = StreamOptions(interval, state_partitions)
    start_query(
        *map(read_stream, stream_tables), *static_inputs, target, options
    ).awaitTermination()
