"""Check statistical tests, correlations and regressions against closed-form results and NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.operators import statistics
from cartlens.operators.frames import literal_table
from cartlens.plans.reviews import SCORE_PREDICTORS
from cartlens.queries import statistics as queries
from tests.comparison import assert_rows, collect_rows, query_duckdb


@pytest.fixture
def points(spark):
    """Return a factory for multi-partition DataFrames with columns `x` and `y`."""
    return lambda *rows: literal_table(spark, rows, "x double, y double").repartition(3)


def run_welch_test(df):
    return statistics.welch_test(df, "y", a=F.col("x") == 0, b=F.col("x") == 1)


def integrated_p_value(statistic: float, dof: float) -> float:
    """Compute the two-sided p-value by trapezoidal integration of Student's t density."""
    t = abs(statistic) + np.linspace(0, 12, 600_001)
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * np.trapezoid(np.exp(log_norm - (dof + 1) / 2 * np.log1p(t * t / dof)), t)


def test_standardize_uses_population_stddev(points):
    df = statistics.standardize(
        points((1, 0.1), (2, 0.1), (3, 0.1), (None, None)), "xy"
    )
    z = math.sqrt(1.5)
    assert_rows(df.select("x_z", "y_z"), [(-z, 0), (0, 0), (z, 0), (None, None)])


def test_welch_matches_closed_form(points):
    result_df = run_welch_test(
        points((0, 4), (0, 6), (1, 1), (1, 3), (None, 9), (0, None))
    )
    t = 3 / math.sqrt(2)
    assert_rows(result_df, [(2, 2, 5, 2, t, 2, 1 - t / math.sqrt(2 + t * t), False)])


@pytest.mark.parametrize(
    "rows",
    [[(0, 4), (0, 6), (1, 1)], [(0, 0.1)] * 7 + [(1, 0.7)] * 7],
    ids=["one row", "flat"],
)
def test_welch_returns_null_when_undefined(points, rows):
    assert run_welch_test(points(*rows)).first()[4:] == (None, None, None, None)


def test_pearson_and_linear_fit_match_closed_form(points):
    df = points((1, 1), (2, 2), (3, 4), (9, None))
    p_value = 2 / math.pi * math.atan(1 / math.sqrt(27))
    assert_rows(
        statistics.pearson_test(df, "x", "y"), [(3, (27 / 28) ** 0.5, p_value, False)]
    )
    assert_rows(statistics.linear_fit(df, "x", "y"), [(3, 1.5, -2 / 3)])


def test_perfect_correlation_has_zero_p_value(points):
    df = points(*((x / 10, 1 - 0.3 * x) for x in range(3)))
    assert collect_rows(statistics.pearson_test(df, "x", "y")) == [(3, -1, 0, True)]


def test_constant_column_returns_null_without_raising(points):
    df = points(*((0.1, y) for y in range(7)))
    assert_rows(statistics.pearson_test(df, "x", "y"), [(7, None, None, None)])
    assert_rows(statistics.linear_fit(df, "x", "y"), [(7, None, None)])
    assert_rows(statistics.correlation_matrix(df, "xy"), [("x", "y", 7, None)])


def test_least_squares_returns_null_for_collinear_predictors(points):
    df = points(*((x / 10, x * x) for x in range(7))).withColumn(
        "z", 3 * F.col("x") + 0.1
    )
    result_df = statistics.least_squares(df, "y", ["x", "z"])
    assert_rows(result_df, [(term, None, 7, None) for term in ("intercept", "x", "z")])


def test_least_squares_fits_constant_target_with_null_r_squared(points):
    result_df = statistics.least_squares(points((1, 5), (2, 5), (4, 5)), "y", ["x"])
    assert_rows(result_df, [("intercept", 5, 3, None), ("x", 0, 3, None)])


@pytest.mark.parametrize("source", ["sample", "awkward"])
class TestAgainstNumpy:
    @pytest.fixture
    def folder(self, request, source):
        return request.getfixturevalue(source)

    def test_welch(self, spark, folder):
        fact = query_duckdb(
            folder, "SELECT delay, review_score::DOUBLE AS y FROM fact"
        ).dropna()
        a = fact.y[fact.delay <= 0]
        b = fact.y[fact.delay > 0]
        se2_a, se2_b = a.var() / len(a), b.var() / len(b)
        t = (a.mean() - b.mean()) / math.sqrt(se2_a + se2_b)
        dof = (se2_a + se2_b) ** 2 / (
            se2_a * se2_a / (len(a) - 1) + se2_b * se2_b / (len(b) - 1)
        )
        p = integrated_p_value(t, dof)
        *actual, significant = queries.late_delivery_welch_test(spark, folder).first()
        assert actual == pytest.approx(
            [len(a), len(b), a.mean(), b.mean(), t, dof, p], 1e-6, 0
        )
        assert significant == (p < 0.05)

    def test_pearson(self, spark, folder):
        fact = query_duckdb(
            folder, "SELECT delivery_time, review_score::DOUBLE FROM fact"
        ).dropna()
        n, r = len(fact), fact.corr().iloc[0, 1]
        p = integrated_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
        actual = queries.delivery_review_pearson_test(spark, folder).first()
        assert actual[:3] == pytest.approx((n, r, p), 1e-6, 0)

    def test_regression(self, spark, folder):
        sql = "SELECT fact.*, response_days FROM fact JOIN fact_orders USING (order_id)"
        fact = (
            query_duckdb(folder, sql)[["review_score", *SCORE_PREDICTORS]]
            .dropna()
            .astype(float)
        )
        scores = fact.pop("review_score")
        coefficients, (ss_residual,), *_ = np.linalg.lstsq(
            np.c_[np.ones(len(fact)), fact], scores
        )
        r_squared = 1 - ss_residual / (scores.var(ddof=0) * len(fact))
        terms = zip(["intercept", *SCORE_PREDICTORS], coefficients)
        expected = [(term, value, len(fact), r_squared) for term, value in terms]
        assert_rows(queries.review_score_regression(spark, folder), expected)

    def test_sample(self, spark, folder):
        sql = "SELECT order_id, order_item_id, review_id, delivery_time, review_score FROM fact"
        population = set(
            query_duckdb(folder, sql).dropna().itertuples(index=False, name=None)
        )
        sampled_rows = collect_rows(queries.delivery_review_sample(spark, folder))
        assert len(set(sampled_rows)) == len(sampled_rows) == min(5000, len(population))
        assert set(sampled_rows) <= population


@pytest.mark.parametrize("gap", [0.25, 3.0, 1e6])
def test_three_group_anova_matches_closed_form(points, gap):
    rows = [
        (group, group * gap + offset) for group in range(3) for offset in (-1, 0, 1)
    ]
    actual = statistics.one_way_anova(
        points(*rows, (None, 9), (7, None)), "x", "y"
    ).first()
    ss_between, ss_within = 6 * gap**2, 6
    p_value = (ss_within / (ss_between + ss_within)) ** 3
    expected = (
        9,
        3,
        3 * gap**2,
        ss_between / (ss_between + ss_within),
        p_value,
        p_value < 0.05,
    )
    assert tuple(actual) == pytest.approx(expected, rel=1e-8, abs=0)


@pytest.mark.parametrize(
    "rows", [[], [(0, 1), (0, 2)], [(0, 0.1), (0, 0.1), (0, 0.1), (1, 5)]]
)
def test_anova_requires_two_groups_and_within_group_variance(points, rows):
    counts = len(rows), len({group for group, _ in rows})
    assert_rows(
        statistics.one_way_anova(points(*rows), "x", "y"), [(*counts, *[None] * 4)]
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_category_and_payment_effects_match_reference_anova(spark, request, source):
    data_dir = request.getfixturevalue(source)
    orders_sql = """SELECT DISTINCT order_id, fact.{} AS g, {} AS y
                FROM fact JOIN fact_orders USING (order_id)
                LEFT JOIN distinct_payment_totals AS paid USING (order_id)"""
    payment_col = "dominant_payment_type"
    score_col = "avg_review_score"
    sample_queries = {
        ("category", score_col): orders_sql.format("category", score_col),
        (
            "category",
            "repeat_buyer",
        ): """SELECT first_rows.category AS g, (total_orders > 1)::INT y
                                         FROM first_rows JOIN people USING (customer_unique_id)""",
        ("payment_type", score_col): orders_sql.format(payment_col, score_col),
        ("payment_type", "paid_value"): orders_sql.format(
            payment_col, "paid.total_payment_value"
        ),
    }
    expected = []
    for labels, sql in sample_queries.items():
        pdf = query_duckdb(data_dir, sql).dropna()
        n = len(pdf)
        k = pdf.g.nunique()
        means = pdf.groupby("g").y.transform("mean")
        ss_between = ((means - pdf.y.mean()) ** 2).sum()
        ss_within = ((pdf.y - means) ** 2).sum()
        f_statistic = ss_between / (k - 1) / (ss_within / (n - k))
        expected.append(
            (*labels, n, k, f_statistic, ss_between / (ss_between + ss_within))
        )
    result_df = queries.category_payment_significance(spark, data_dir)
    assert_rows(result_df.drop("p_value", "significant"), expected)
