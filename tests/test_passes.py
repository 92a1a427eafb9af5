"""Tests that jobs limit their input scans and that shared scans do not change results."""

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.jobs import cleaning, exploration, statistics
from cartlens.jobs.cleaning import save_fact
from cartlens.jobs.profile import run_profile
from cartlens.operators import profiling
from cartlens.operators.frames import (
    materialize_report,
    materialize_aggregates,
    literal_table,
)
from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from cartlens.plans import reviews as review_plans
from cartlens.plans.fact import analysis_fact
from cartlens.sources.catalog import Catalog
from cartlens.sources.storage import read_table
from tests.comparison import assert_rows
from tests.shop import NAN, Shop


def attach_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a copy of `df` and an accumulator that counts every row read from the copy."""
    sc = df.sparkSession.sparkContext
    rows_read = sc.accumulator(0)
    rdd = sc.parallelize(df.collect(), 1).map(lambda row: rows_read.add(1) or row)
    return df.sparkSession.createDataFrame(rdd, df.schema), rows_read


def test_profile_computes_table_totals_once(spark, tmp_path):
    source = (
        Shop().add("order_reviews", "r1", "o1", 5, copies=2).save(tmp_path / "source")
    )
    reviews_df, rows_read = attach_read_counter(Catalog(spark, source)["order_reviews"])

    class InstrumentedCatalog(Catalog):
        def __getitem__(self, name: str) -> DataFrame:
            return reviews_df if name == "order_reviews" else super().__getitem__(name)

    summary_df = run_profile(spark, InstrumentedCatalog(spark, source), tmp_path)
    assert_rows(summary_df.filter("row_count > 0"), [("order_reviews", 2, 7, 8, 1)])
    # One scan each for totals, quartiles and categorical stats, and two for duplicates.
    assert rows_read.value == 2 * 5


def test_shared_column_stats_handle_nulls_duplicates_and_empty_tables(spark):
    schema = "name string, x double, n int"
    rows = [(None, NAN, None), (None, None, None), ("a", 1.0, None), ("", 3.0, None)]
    tables = {
        "odd": literal_table(spark, rows, schema),
        "bare": literal_table(spark, [], schema),
    }
    for column_stats in (
        None,
        materialize_report(profiling.compute_column_stats(tables)),
    ):
        summary_df = profiling.catalog_summary(tables, column_stats)
        assert_rows(summary_df, [("odd", 4, 3, 8, 1), ("bare", 0, 3, 0, 0)])
        null_counts_df = profiling.null_counts(tables, column_stats).filter(
            "row_count > 0"
        )
        assert_rows(
            null_counts_df.select("column_name", "null_count"),
            [("name", 2), ("x", 2), ("n", 4)],
        )
        empty_stats = [
            (*key, 0, *[None] * 7)
            for key in [("odd", "n"), ("bare", "x"), ("bare", "n")]
        ]
        populated_stats = ("odd", "x", 2, 2, 2**0.5, 1, 1.5, 2, 2.5, 3)
        assert_rows(
            profiling.describe_numeric(tables, column_stats),
            [populated_stats, *empty_stats],
        )


def test_aggregates_on_same_table_share_a_scan(spark):
    df, rows_read = attach_read_counter(
        literal_table(spark, [(1, None), (3, None)], "a int, b double")
    )
    aggregates = materialize_aggregates(
        {"a": df.agg(F.sum("a")), "b": df.agg(F.avg("b"))}
    )
    assert_rows(aggregates["a"], [(4,)])
    assert_rows(aggregates["b"], [(None,)])
    assert rows_read.value == 2


@pytest.mark.parametrize(
    ("payments", "top"), [([5.0], 5), ([1.0, 4.0, 4.0, 4.0, 7.0], 11)]
)
def test_exploration_reuses_order_stats_and_totals(
    spark, tmp_path, monkeypatch, payments, top
):
    shop = Shop()
    for i, payment in enumerate(payments + [None] * (20 - len(payments))):
        shop.order(f"o{i}", paid=payment)
    fact_df, rows_read = attach_read_counter(
        save_fact(spark, shop.save(tmp_path / "source"), tmp_path)
    )
    monkeypatch.setattr(exploration, "read_fact", lambda spark, target: fact_df)

    assert exploration.run_exploration(spark, tmp_path).first().fact_rows == 20
    expected_row = (20, 2, top, sum(payments), 100 * top / sum(payments))
    assert_rows(read_table(spark, tmp_path / "revenue_concentration"), [expected_row])
    assert rows_read.value <= 20 * 13


def test_cleaning_reports_share_a_scan(spark, tmp_path, monkeypatch):
    shop = Shop().order("o1", bought=1).order("o2", None, bought=3, delivered=2)
    shop.add("order_items", "o1", 1, price=10.0, freight_value=0.0, copies=2)
    shop.order("undelivered", bought=9, delivered=None, prices=(99.0,))
    read_counters = []

    def stage_with_read_counter(df: DataFrame, *_, **__) -> DataFrame:
        df, rows_read = attach_read_counter(df)
        read_counters.append(rows_read)
        return df

    monkeypatch.setattr(cleaning, "stage_by_order", stage_with_read_counter)
    fact_df = cleaning.run_cleaning(spark, shop.save(tmp_path / "source"), tmp_path)
    assert_rows(fact_df.select("order_id", "recency"), [("o1", 2), ("o2", None)])
    assert_rows(read_table(spark, tmp_path / "joined_duplicates_report"), [(4, 2, 2)])
    expected_outliers = [
        ("price", 2, 10, 10, 0, 0),
        ("freight_value", 2, 0, 0, 0, 0),
        ("delivery_time", 2, 0, 3.95, 1, 1),
    ]
    assert_rows(
        read_table(spark, tmp_path / "outlier_bounds_report"), expected_outliers
    )
    missing_report_df = read_table(spark, tmp_path / "joined_missing_report")
    missing_ids_df = missing_report_df.filter(
        "column_name = 'customer_unique_id'"
    ).drop("column_name")
    assert_rows(missing_ids_df, [("before", 1, 20), ("after", 1, 25)])
    # One scan each for the quantiles, the reports and the repeat customer check (which finds
    # none), and two for the fact table.
    assert read_counters[0].value == 3 * 5


def test_skewed_customer_key_is_split_across_tasks(spark, settings, tmp_path, capsys):
    settings({ROWS_PER_TASK_SETTING: 10})
    shop = Shop().order("alone", "bo").order("nameless", None)
    for i in range(30):
        shop.order(f"o{i}")
    columns = ["customer_unique_id", "customer_total_orders", "customer_total_spent"]
    fact_df = analysis_fact(Catalog(spark, shop.save(tmp_path)), columns)
    fact_df.explain()
    assert "_left_slice" in capsys.readouterr().out
    assert_rows(fact_df, [("ana", 30, 300)] * 30 + [("bo", 1, 10), (None, None, None)])


def test_review_score_statistics_share_a_scan(spark, tmp_path, monkeypatch):
    shop = Shop()
    for i, score in enumerate([5, 4, 3, 2]):
        shop.order(f"o{i}", delivered=9 + i, scores=(score,), paid=5.0)
    fact_df, rows_read = attach_read_counter(
        save_fact(spark, shop.save(tmp_path / "source"), tmp_path)
    )
    monkeypatch.setattr(statistics, "read_fact", lambda spark, target: fact_df)

    report_df = statistics.run_statistics(spark, tmp_path).select(
        "row_count", "statistic"
    )
    assert_rows(report_df, [(4, 8**0.5), (4, -1)])
    assert_rows(
        read_table(spark, tmp_path / "delivery_review_linear_fit"), [(4, -1, 14)]
    )
    assert rows_read.value == 4 * 7


@pytest.mark.parametrize(
    ("rows", "line"),
    [
        ([], (0, None, None)),
        ([(None, None, 5), (1.0, 1.0, None)], (0, None, None)),
        (
            [(1.0, -1.0, 5), (3.0, 1.0, 1), (None, 2.0, 2), (9.0, None, None)] * 2,
            (4, -2, 7),
        ),
    ],
)
def test_shared_score_totals_handle_nulls_duplicates_and_empty_tables(
    spark, rows, line
):
    fact_df = literal_table(
        spark, rows, "delivery_time double, delay double, review_score int"
    )
    totals = materialize_report(review_plans.compute_delivery_review_totals(fact_df))
    assert_rows(review_plans.delivery_review_linear_fit(fact_df, totals), [line])
    for build_report in (
        review_plans.late_delivery_welch_test,
        review_plans.delivery_review_pearson_test,
        review_plans.score_histogram_by_timeliness,
    ):
        shared_df = build_report(fact_df, totals=totals)
        standalone_df = build_report(fact_df)
        assert shared_df.dtypes == standalone_df.dtypes
        assert_rows(shared_df, standalone_df.collect())
