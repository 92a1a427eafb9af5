"""Tests for cleaning, ranking, distribution and profiling operators, with hand-computed results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartlens.operators import (
    cleaning,
    distributions,
    prefilter,
    profiling,
    quantiles,
    ranking,
)
from cartlens.operators.distributions import HistogramSeries
from cartlens.operators.frames import attach_scalars, run_concurrently, literal_table
from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from tests.comparison import assert_rows, collect_rows
from tests.shop import NAN


@pytest.fixture
def column(spark):
    """Return a factory for DataFrames with a single double column `x`."""
    return lambda *values: literal_table(
        spark, [(value,) for value in values], "x double"
    )


def test_select_and_fill_skip_missing_columns(spark):
    df = literal_table(spark, [(None, " "), (1, None)], "n int, text string")
    assert cleaning.select_existing(df, ["text", "absent", "n", "text"]).columns == [
        "text",
        "n",
    ]
    filled_df = cleaning.fill_constants(df, {"n": 0, "text": "none", "absent": 1})
    assert_rows(filled_df, [(0, " "), (1, "none")])


def test_impute_median_fills_null_and_nan(column):
    imputed_df = cleaning.impute_median(column(1, 2, 4, 10, None, NAN), ["x"])
    assert_rows(imputed_df, [(1,), (2,), (4,), (10,), (3,), (3,)])
    assert_rows(cleaning.impute_median(column(None), ["x"]), [(None,)])


def test_winsorize_clips_both_tails_and_preserves_nulls(column):
    clipped_df = cleaning.winsorize(column(1, 2, 4, 10, None), ["x"])
    assert_rows(clipped_df, [(1.03,), (2,), (4,), (9.82,), (None,)])


@pytest.mark.parametrize("rebalance", [False, True])
def test_collapse_and_expand_duplicates_round_trip(spark, settings, rebalance):
    settings({ROWS_PER_TASK_SETTING: 4})
    rows = [(1, None)] * 9 + [(2, "b")] * 4 + [(3, "c")]
    collapsed_df = cleaning.collapse_duplicates(
        literal_table(spark, rows, "k int, v string"), ["k"]
    )
    assert_rows(collapsed_df, [(1, None, 9), (2, "b", 4), (3, "c", 1)])
    assert_rows(cleaning.expand_duplicates(collapsed_df, rebalance), rows)


def test_attach_scalars_adds_aggregates_to_every_row(column):
    actual_df = attach_scalars(column(1, 3), top=F.max("x"), mean=F.avg("x"))
    assert actual_df.columns == ["x", "top", "mean"]
    assert_rows(actual_df, [(1, 3, 2), (3, 3, 2)])


def test_run_concurrently_propagates_task_exceptions(spark):
    assert run_concurrently(spark, {"rows": spark.range(3).count}) == {"rows": 3}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"rows": spark.range(3).count, "broken": lambda: 1 / 0})


def test_first_row_preserves_nulls_while_first_value_skips_them(spark):
    rows = [
        ("a", None, "undated"),
        ("a", 2, "second"),
        ("a", 1, None),
        ("b", None, None),
    ]
    df = literal_table(spark, rows, "k string, t int, v string")
    assert_rows(
        ranking.first_row_per_key(df, "k", ["t"]), [("a", 1, None), ("b", None, None)]
    )
    first_values_df = df.groupBy("k").agg(ranking.first_value("v", "t"))
    assert_rows(first_values_df, [("a", "second"), ("b", None)])


def test_preview_numbers_rows_from_head_or_tail(column):
    df = column(3, 1, 2)
    assert_rows(ranking.preview(df, ["x"], 2), [(1, 1), (2, 2)])
    assert_rows(ranking.preview(df, ["x"], 2, last=True), [(3, 1), (2, 2)])


def test_top_groups_break_ties_by_key_and_ignore_nulls(column):
    top_groups_df = ranking.keep_top_groups(
        column(9, 9, 5, 7, None, None, None), "x", 2
    )
    assert_rows(top_groups_df, [(9,), (9,), (5,)])


def test_ties_share_a_rank(column):
    assert_rows(
        ranking.with_rank(column(5, 9, 9, 1), "x"), [(9, 1), (9, 1), (5, 3), (1, 4)]
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    population_df = spark.range(20_000)
    sampled_rows = sorted(collect_rows(ranking.sample_rows(population_df, ["id"], 500)))
    shuffled_df = population_df.repartition(7).sortWithinPartitions(F.desc("id"))
    assert len(set(sampled_rows)) == 500
    assert sampled_rows == sorted(
        collect_rows(ranking.sample_rows(shuffled_df, ["id"], 500))
    )
    assert sampled_rows != sorted(
        collect_rows(ranking.sample_rows(population_df, ["id"], 500, seed=1))
    )
    assert abs(np.mean(sampled_rows) - 10_000) < 4 * np.std(range(20_000)) / np.sqrt(
        500
    )


def test_histogram_matches_numpy_at_bin_edges(column):
    values = [step / 10 for step in range(-30, 71)]
    df = column(*values, None, NAN, np.inf)
    actual_df = distributions.histogram(df, {"s": HistogramSeries("x", 20, low=-2)})
    exact_tenths = np.arange(-20, 71)
    counts, edges = np.histogram(exact_tenths, bins=20)
    assert_rows(
        actual_df,
        zip(["s"] * 20, range(1, 21), edges / 10, edges[1:] / 10, counts.tolist()),
    )


def test_histogram_widens_constant_range_and_omits_empty_series(column):
    series = {"flat": HistogramSeries("x", 2), "none": HistogramSeries("x", 2, high=0)}
    actual_df = distributions.histogram(column(3, 3), series)
    assert_rows(actual_df, [("flat", 1, 2.5, 3, 0), ("flat", 2, 3, 3.5, 2)])


def test_quantile_bins_merge_duplicate_edges(column):
    def count_by_bin(*values):
        binned_df = distributions.quantile_bins(column(*values), "x", 4)
        return binned_df.groupBy("band", "lo", "hi").count()

    expected = [(1, 1, 1.5, 4), (2, 1.5, 3.25, 2), (3, 3.25, 5, 2)]
    assert_rows(count_by_bin(1, 1, 1, 1, 2, 3, 4, 5, None), expected)
    assert_rows(count_by_bin(7, 7), [(1, 7, 7, 2)])


def test_reports_reuse_precomputed_order_statistics(column, monkeypatch):
    df = column(*range(40), 1000, None)
    box_df = distributions.box_stats(df, "x")
    bins_df = distributions.quantile_bins(df, "x", 5)
    ranks = quantiles.quantile_ranks(
        [*distributions.QUARTILES, *distributions.quantile_bin_probabilities(5)]
    )
    order_stats = quantiles.order_statistics(df, ["x"], ranks)
    monkeypatch.delattr(quantiles, "order_statistics")
    assert_rows(distributions.box_stats(df, "x", order_stats), box_df.collect())
    assert_rows(distributions.quantile_bins(df, "x", 5, order_stats), bins_df.collect())


def test_percent_column_is_inserted_after_source_column(column):
    actual_df = ranking.with_percent(
        column(1, 3, None).selectExpr("x", "0 AS last"), "x", "pct"
    )
    assert actual_df.columns == ["x", "pct", "last"]
    assert_rows(actual_df, [(1, 25, 0), (3, 75, 0), (None, None, 0)])


def test_box_stats(column):
    actual_df = distributions.box_stats(column(1, 2, 3, 4, 100, None), "x")
    assert_rows(actual_df, [(5, 22, 2, 3, 4, 1, 4, 0, 1)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (range(1, 11), (10, 1, 10, 55, 100 * 10 / 55)),
        (range(1, 10), (9, 0, 0, 45, 0)),
        ([9] + [5] * 29, (30, 3, 19, 154, 100 * 19 / 154)),
        ([4] + [None] * 19, (20, 2, 4, 4, 100)),
        ([0] * 10, (10, 1, 0, 0, None)),
    ],
    ids=["plain", "too few rows", "cut among ties", "cut among nulls", "no total"],
)
def test_top_share(column, values, expected):
    assert_rows(distributions.top_share(column(*values), "x"), [expected])


def test_profiling_supports_arbitrary_flat_schema(spark):
    rows = [("b", 1.0, None), ("a", NAN, None), ("a", None, None), ("b", 4.0, None)]
    df = literal_table(spark, rows, "word string, x double, blank string")
    tables = {"t": df}
    assert_rows(profiling.catalog_summary(tables), [("t", 4, 3, 6, 1)])
    assert_rows(
        profiling.describe_categorical(tables),
        [("t", "word", 4, 2, "a", 2), ("t", "blank", 0, 0, None, None)],
    )
    assert_rows(
        profiling.describe_numeric(tables),
        [("t", "x", 2, 2.5, 4.5**0.5, 1, 1.75, 2.5, 3.25, 4)],
    )
    assert_rows(
        profiling.schema_report(df, StringType),
        [("word", 1, "string"), ("blank", 3, "string")],
    )


def test_only_duplicate_candidates_are_compared_in_full(spark, capsys):
    # The first two rows differ, but their hashes collide because hashing skips nulls.
    rows = [(None, 1.0), (1.0, None), (0.0, NAN), (-0.0, None), *[(5.0, 5.0)] * 3]
    df = literal_table(
        spark, rows + [(n, 9.0) for n in range(1000)], "a double, b double"
    )
    assert (
        prefilter.find_duplicate_candidates(cleaning.without_nan(df), "a", "b").count()
        == 7
    )

    summary_df = profiling.catalog_summary({"t": df})
    assert_rows(summary_df, [("t", 1007, 2, 4, 3)])
    summary_df.explain()
    assert "LeftSemi" in capsys.readouterr().out
