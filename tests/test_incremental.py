"""Tests that the incremental churn mart matches a full rebuild after every batch."""

import re

import pytest

from cartlens.jobs import incremental
from cartlens.jobs.incremental import (
    INPUT_COLUMNS,
    IncrementalChurnMart,
    run_incremental,
)
from cartlens.operators import prefilter
from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from cartlens.queries.jobs_sql import CUSTOMER_CHURN_MART
from cartlens.sources.batched_tables import UpsertTable
from cartlens.sources.catalog import Catalog
from tests.comparison import assert_matches_sql, assert_rows
from tests.shop import Shop, generate_dirty_shop


def select_shop_thirds(shop: Shop, thirds: set[int]) -> Shop:
    """Return a shop with full lookup tables and the given thirds of each incremental table."""
    subset = Shop()
    for name, rows in shop.rows.items():
        subset.rows[name] = [
            r
            for i, r in enumerate(rows)
            if name not in INPUT_COLUMNS or i % 3 in thirds
        ]
    return subset


def test_mart_matches_full_rebuild_after_each_batch(spark, settings, awkward, tmp_path):
    settings({ROWS_PER_TASK_SETTING: 25})
    shop, loaded_thirds = generate_dirty_shop(), set()
    for batch_index, third in enumerate([2, 0, 1]):
        loaded_thirds.add(third)
        select_shop_thirds(shop, {third}).save(
            tmp_path / "loads" / f"day-{batch_index}"
        )
        run_incremental(spark, awkward, tmp_path / "loads", tmp_path / "target")
        mart_df = spark.read.parquet(
            str(tmp_path / "target" / "incremental_churn_mart" / "mart")
        )
        cumulative_source = select_shop_thirds(shop, loaded_thirds).save(
            tmp_path / f"so-far-{batch_index}"
        )
        assert_matches_sql(mart_df, CUSTOMER_CHURN_MART, cumulative_source)


def test_apply_is_resumable_idempotent_and_skips_unaffected_customers(spark, tmp_path):
    batches = {
        "one": Shop()
        .order("o1", "ana", bought=0)
        .order("o2", "bo", bought=50, delivered=55),
        "two": Shop().order("o3", person=None, bought=100, delivered=105),
        "three": Shop()
        .order("o4", person=None, bought=10)
        .add("order_reviews", "r", "o2", 4),
    }
    lookups = Shop()
    lookups.rows["shop_customers"] = [
        c for s in batches.values() for c in s.rows["shop_customers"]
    ]
    batches = {
        name: Catalog(spark, shop.save(tmp_path / name))
        for name, shop in batches.items()
    }
    mart = IncrementalChurnMart(
        spark, Catalog(spark, lookups.save(tmp_path / "lookups")), tmp_path
    )

    def interrupt_write(*_):
        raise InterruptedError

    mart.apply("one", batches["one"])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "write", interrupt_write)
        mart.apply("two", batches["two"])
    assert mart.unfinished() == ["two"]
    with pytest.raises(RuntimeError, match="two is unfinished"):
        mart.apply("three", batches["three"])
    for name in ["one", "two", "two", "three", "one"]:
        mart.apply(name, batches[name])

    actual_df = mart.read().select(
        "customer_unique_id", "avg_review_score", "recency", "churn_flag"
    )
    assert_rows(actual_df, [("ana", None, 100, "Churned"), ("bo", 4, 50, "Active")])
    versions_df = spark.read.parquet(
        str(tmp_path / "incremental_churn_mart" / "profiles")
    )
    assert versions_df.filter("customer_unique_id = 'ana'").count() == 1


@pytest.mark.parametrize("words", [prefilter.FILTER_WORDS, 4])
def test_finds_all_orders_of_affected_customers_without_shuffle(
    spark, monkeypatch, capsys, words
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", words)
    customer_id_expr = "nullif(id % 1000, 0) AS customer_unique_id"
    orders_df = spark.range(3000).selectExpr("id AS order_id", customer_id_expr)
    affected_df = incremental._find_affected_orders(
        orders_df, {"order_items": orders_df.filter("order_id < 20")}
    )
    affected_df.explain()
    scan_or_shuffle_pattern = (
        r"FileScan|hashpartitioning\((order_id|customer_unique_id)"
    )
    assert not re.search(scan_or_shuffle_pattern, capsys.readouterr().out)
    order_counts = dict(affected_df.groupBy("customer_unique_id").count().collect())
    assert order_counts.pop(None) >= 1
    assert order_counts.keys() >= set(range(1, 20)) and set(order_counts.values()) == {
        3
    }
