"""Test that the saved fact table is bucketed by order and reloads efficiently from CSV."""

import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from cartlens.jobs.cleaning import save_fact
from cartlens.jobs.exports import run_order_export
from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from cartlens.plans.categories import category_impact
from cartlens.sources.saved_fact import read_fact, read_fact_csv
from cartlens.sources.schemas import FACT_COLUMNS, FACT_SCHEMA, PURCHASED_AT
from tests.comparison import assert_rows
from tests.shop import Shop


def test_bucketed_fact_counts_orders_without_order_id_shuffle(
    spark, settings, tmp_path, capsys
):
    shop = Shop().order("o1", prices=(1.0, 1.0)).order("o2")
    output_dir = tmp_path / "ana's 100% shop"
    save_fact(spark, shop.save(tmp_path / "source"), output_dir)
    settings(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    fact_df = read_fact(spark, output_dir)
    category_impact(fact_df).explain()
    assert not re.search("Exchange.*order_id", capsys.readouterr().out)

    order_ids_df = spark.range(9).selectExpr("concat('o', id) AS order_id")
    assert_rows(
        fact_df.join(order_ids_df, "order_id").groupBy("order_id").count(),
        [("o1", 2), ("o2", 1)],
    )
    assert not spark.catalog.listTables(pattern="cartlens_*")


def test_overwrite_skips_bucketing_only_when_orders_are_skewed(
    spark, settings, tmp_path
):
    settings({ROWS_PER_TASK_SETTING: 10})
    for order_id, item_count in {"small": 2, "huge": 30, "next": 1}.items():
        source_dir = (
            Shop().order(order_id, prices=(1.0,) * item_count).save(tmp_path / order_id)
        )
        save_fact(spark, source_dir, tmp_path)
        assert_rows(
            read_fact(spark, tmp_path).groupBy("order_id").count(),
            [(order_id, item_count)],
        )
        assert any(tmp_path.glob("analysis_fact/_buckets-*")) == (order_id != "huge")


def test_order_export_deduplicates_without_shuffle(spark, tmp_path, capsys):
    shop = Shop().order("o1", prices=(10.0, 10.0, 20.0, 20.0))
    save_fact(spark, shop.save(tmp_path / "source"), tmp_path)
    export_df = run_order_export(spark, tmp_path)
    export_df.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert_rows(
        export_df.select("order_id", "total_order_value"), [("o1", 10), ("o1", 20)]
    )


@pytest.fixture
def reloaded(spark, tmp_path):
    """Return a function that round-trips (order ID, purchase time, message) rows via a fact CSV."""

    def round_trip(*rows: tuple):
        fact_pdf = pd.DataFrame(
            rows, columns=["order_id", PURCHASED_AT, "review_comment_message"]
        )
        fact_pdf.reindex(columns=FACT_COLUMNS).to_csv(
            tmp_path / "fact.csv", index=False
        )
        return read_fact_csv(spark, tmp_path / "fact.csv")

    return round_trip


def test_multiline_records_are_parsed_once(reloaded, capsys):
    reloaded(("o1", "2022-03-01 10:00:00", "two\nlines")).explain()
    assert capsys.readouterr().out.count("from_csv(") == 1


@pytest.mark.parametrize(
    ("written", "read"), [("NA", "NA"), ("two\r\nlines", "two\nlines")]
)
def test_reload_preserves_duplicates_and_nulls_and_rejects_invalid_timestamps(
    reloaded, written, read
):
    valid_row = ("o1", "2022-03-01 10:00:00", written)
    fact_df = reloaded(valid_row, valid_row, ("o2", None, ""), (None, None, None))
    assert fact_df.schema.toNullable() == FACT_SCHEMA.toNullable()
    expected = [("o1", datetime(2022, 3, 1, 10), read)] * 2 + [
        ("o2", None, None),
        (None,) * 3,
    ]
    assert_rows(
        fact_df.select("order_id", PURCHASED_AT, "review_comment_message"), expected
    )

    assert reloaded().count() == 0
    with pytest.raises(PySparkException, match="Unreadable time"):
        # The timestamp is deliberately invalid (30 February).
        reloaded(valid_row, ("o2", "2022-02-30 10:00:00", None)).select(
            "order_id"
        ).count()
