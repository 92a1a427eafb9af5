"""Check that streaming output matches batch results despite arrival order, restarts and replays."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartlens import cli
from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from cartlens.queries.revenue_sql import MONTHLY_TREND
from cartlens.queries.tables_sql import BASE_CTES, days
from cartlens.sources.batched_tables import AppendTable
from cartlens.sources.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    CUSTOMER_UNIQUE_ID,
)
from cartlens.streaming import alerts, orders, payments
from cartlens.streaming.runner import STREAMS, run_stream
from cartlens.streaming.runtime import (
    CheckpointMismatchError,
    StreamOptions,
    read_parquet_stream,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.shop import Shop, generate_dirty_shop, write_rows

# Maps each job to its output reader and the batch SQL that the output must match on all columns.
FINAL_TABLES = {
    "order-intake": (
        orders.read_order_intake,
        f"""{BASE_CTES} SELECT DISTINCT *,
                CASE WHEN customer_id IS NULL THEN 'no_customer'
                     WHEN {DELIVERED_AT} IS NULL THEN 'not_delivered' ELSE 'accepted' END AS outcome
            FROM typed_orders""",
    ),
    "monthly-trend": (
        orders.read_monthly_trend,
        f"SELECT * EXCLUDE (is_peak) FROM ({MONTHLY_TREND})",
    ),
    "customer-churn": (
        orders.read_customer_churn,
        f"""{BASE_CTES} SELECT customer_unique_id, total_orders, last_purchase, recency,
                if(recency > 90, 'Churned', 'Active') AS churn_flag
            FROM mart_people""",
    ),
    "payment-totals": (
        payments.read_payment_totals,
        f"""{BASE_CTES} SELECT * FROM (
                SELECT order_id, count(DISTINCT payment_sequential) AS payment_count
                FROM order_payments GROUP BY ALL)
            JOIN distinct_payment_totals USING (order_id)""",
    ),
    "recovery-alerts": (
        alerts.read_recovery_alerts,
        f"""{BASE_CTES} SELECT DISTINCT review_id, order_id, customer_id, review_score,
                review_answer_timestamp AS answered_at, {days(ESTIMATED_DELIVERY_AT, DELIVERED_AT)} AS delay,
                if(delay > 0, 1, 0) AS is_late_delivery
            FROM typed_reviews JOIN typed_orders USING (order_id)
            WHERE review_score <= 2 AND {DELIVERED_AT} IS NOT NULL""",
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions_and_large_static_tables(settings):
    settings({"spark.sql.shuffle.partitions": 2, ROWS_PER_TASK_SETTING: 25})


def write_inbox_file(inbox: Path, table: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in the table's inbox directory."""
    table_dir = inbox / table
    table_dir.mkdir(parents=True, exist_ok=True)
    write_rows(table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table, rows)


@pytest.mark.parametrize("job", STREAMS)
def test_job_recovers_from_restarts_and_batch_replay(spark, awkward, tmp_path, job):
    inbox = tmp_path / "inbox"
    target = tmp_path / "target"
    shop = generate_dirty_shop()

    def process_chunk(chunk_index: int) -> None:
        for table in STREAMS[job][1]:
            write_inbox_file(inbox, table, shop.rows[table][chunk_index::3])
        run_stream(spark, job, inbox, target, awkward)

    def write_then_fail(table, df, batch, original_write=AppendTable.write):
        original_write(table, df, batch)
        raise InterruptedError("stopped between writing a batch and recording it")

    process_chunk(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write", write_then_fail)
        process_chunk(1)
    process_chunk(2)

    read_output, expected_sql = FINAL_TABLES[job]
    assert_matches_sql(read_output(spark, target), expected_sql, awkward)


def test_running_job_routes_orders_to_accepted_and_rejected_tables(spark, tmp_path):
    shop = (
        Shop()
        .order("good")
        .order("waiting", delivered=None)
        .add("shop_orders", "nobody's")
    )
    write_inbox_file(tmp_path, "shop_orders", shop.rows["shop_orders"][:1])
    stream_df = read_parquet_stream(spark, tmp_path / "shop_orders", "shop_orders")
    original_conf = spark.conf.getAll
    query = orders.start_order_intake(stream_df, tmp_path, StreamOptions("1 second", 3))
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        write_inbox_file(tmp_path, "shop_orders", shop.rows["shop_orders"])
        query.processAllAvailable()
    finally:
        query.stop()

    def read_outcomes(table_name: str):
        return (
            AppendTable(spark, tmp_path / table_name)
            .read()
            .select("order_id", "outcome")
        )

    assert_rows(read_outcomes(orders.ACCEPTED_ORDERS), [("good", "accepted")])
    expected_rejected = [("waiting", "not_delivered"), ("nobody's", "no_customer")]
    assert_rows(read_outcomes(orders.REJECTED_ORDERS), expected_rejected)


def test_output_tables_update_after_each_batch(spark, tmp_path):
    shop = Shop().order("first", "ana", bought=0, paid=10.0)
    shop.order("much later", person=None, bought=100, delivered=105, paid=1.0)
    shop.order("arrives late", "bo", bought=20, delivered=25, paid=5.0)
    source = shop.save(tmp_path / "source")
    inbox = tmp_path / "inbox"

    def process_batch(rows: list[dict]):
        write_inbox_file(inbox, "shop_orders", rows)
        for job in ("monthly-trend", "customer-churn"):
            run_stream(spark, job, inbox, tmp_path, source)
        churn_df = orders.read_customer_churn(spark, tmp_path).select(
            CUSTOMER_UNIQUE_ID, "churn_flag"
        )
        return orders.read_monthly_trend(spark, tmp_path), churn_df

    trend_df, churn_df = process_batch(shop.rows["shop_orders"][:1])
    assert_rows(trend_df, [(date(2023, 1, 1), 1, 10)])
    assert_rows(churn_df, [("ana", "Active")])
    trend_df, churn_df = process_batch(shop.rows["shop_orders"])
    assert_rows(trend_df, [(date(2023, 1, 1), 2, 15), (date(2023, 4, 1), 1, 1)])
    assert_rows(churn_df, [("ana", "Churned"), ("bo", "Active")])


@pytest.mark.parametrize("lost", ["_checkpoints", orders.ACCEPTED_ORDERS])
def test_job_fails_on_checkpoint_table_mismatch(spark, tmp_path, lost):
    inbox = tmp_path / "inbox"
    target = tmp_path / "target"
    write_inbox_file(inbox, "shop_orders", Shop().order("first").rows["shop_orders"])
    path_args = ["--inbox", str(inbox), "--target", str(target)]
    assert (
        cli.main(["stream", "order-intake", *path_args, "--state-partitions", "3"]) == 0
    )
    assert len(list(target.glob("_checkpoints/order_intake/state/0/[0-9]*"))) == 3

    (target / lost).rename(tmp_path / "elsewhere")
    write_inbox_file(inbox, "shop_orders", Shop().order("second").rows["shop_orders"])
    with pytest.raises(CheckpointMismatchError):
        run_stream(spark, "order-intake", inbox, target)
