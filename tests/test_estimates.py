"""Test that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from cartlens.operators.sketches import approx_distinct_counts, frequent_values
from cartlens.queries import estimates, quality_sql
from tests.comparison import connect_duckdb, query_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def test_quantiles_are_within_error_bounds(spark, folder):
    fact = query_duckdb(folder, "SELECT * FROM unclipped")
    results = estimates.approx_fact_quantiles(spark, folder).collect()
    assert len(results) == 20
    for measure, percentile, count, estimate in results:
        values = fact[measure].dropna()
        assert count == len(values)
        if count:
            rank_tolerance = np.array([-1, 1]) * (0.001 + 2 / count)
            low, high = np.quantile(
                values, np.clip(percentile / 100 + rank_tolerance, 0, 1)
            )
            assert low <= estimate <= high
        else:
            assert estimate is None


def test_distinct_counts_are_within_error_bounds(spark, folder):
    with connect_duckdb(folder) as connection:
        summary = connection.sql(quality_sql.TEXT_COLUMN_SUMMARY).fetchall()
    results = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_profile(spark, folder).collect()
    }
    assert len(results) == len(summary)
    for table, column, count, distinct, *_ in summary:
        actual_count, estimate = results[table, column]
        assert (
            actual_count == count
            and estimate <= count
            and is_close_count(estimate, distinct)
        )


def test_active_customer_counts_are_within_error_bounds(spark, folder):
    sql = "SELECT customer_unique_id AS who, order_purchase_timestamp::DATE AS day FROM fact_orders"
    orders = query_duckdb(folder, sql).dropna()
    results = sorted(estimates.approx_active_customers(spark, folder).collect())
    days = pd.date_range(orders.day.min(), orders.day.max()) if len(orders) else []
    assert [row.as_of_date for row in results] == [day.date() for day in days]
    for day, row in zip(days, results):
        window = orders[orders.day.between(day - pd.Timedelta(days=90), day)]
        assert row.window_orders == len(window)
        assert is_close_count(row.active_estimate, window.who.nunique())


def test_frequent_values_are_within_error_bounds(spark, folder):
    results = estimates.approx_frequent_values(spark, folder).collect()
    for table, columns in estimates.CONCENTRATED_COLUMNS.items():
        for column in columns:
            exact = query_duckdb(folder, f"SELECT {column} FROM {table}")[
                column
            ].value_counts()
            total = exact.sum()
            reported = {
                row.frequent_value: row for row in results if row.column_name == column
            }
            assert set(exact.index[exact >= 0.01 * total]) <= set(reported)
            for value, row in reported.items():
                assert row.value_count == total and exact[value] >= 0.005 * total
                assert abs(row.row_estimate - exact[value]) <= 0.005 * total


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    tables = {
        "t": spark.range(400_000, numPartitions=8).selectExpr(f"{value_expr} AS v")
    }
    (frequent,) = frequent_values(tables).collect()
    assert (
        frequent.frequent_value == "common"
        and abs(frequent.row_estimate - 4000) <= 1000
    )
    assert is_close_count(
        approx_distinct_counts(tables).first().distinct_estimate, 394_402
    )
