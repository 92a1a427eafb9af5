"""Tests for the models on held-out data: row selection, accuracy and temporal leakage."""

import numpy as np
import pandas as pd
import pytest

from cartlens.operators.frames import literal_table
from cartlens.operators.models import (
    TRAINING,
    Features,
    predict_number,
    predict_probability,
)
from cartlens.queries import models
from tests.comparison import assert_rows, collect_rows, query_duckdb
from tests.shop import NAN, Shop, day

CUTOFF = "(SELECT max(order_purchase_timestamp) - INTERVAL 90 DAY FROM fact_orders)"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_same_frame(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    key = expected.columns[0]
    actual, expected = (
        df[expected.columns].set_index(key).sort_index() for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual.astype(float), expected.astype(float))


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_churn_prediction(spark, request, source):
    source_dir = request.getfixturevalue(source)
    customers = models.churn_prediction(spark, source_dir).toPandas()
    reference_sql = f"""
        SELECT customer_unique_id,
               epoch({CUTOFF} - max(order_purchase_timestamp)
                   FILTER (order_purchase_timestamp < {CUTOFF})) / 86400 AS days_idle,
               (max(order_purchase_timestamp) < {CUTOFF})::INT AS churned
        FROM fact_orders WHERE customer_unique_id IS NOT NULL GROUP BY 1"""
    assert_same_frame(customers, query_duckdb(source_dir, reference_sql).dropna())
    assert customers.churn_probability.between(0, 1).all()
    if source == "sample":
        baseline_auc = area_under_roc(customers.churned, customers.days_idle)
        assert (
            area_under_roc(customers.churned, customers.churn_probability)
            >= baseline_auc
        )
        assert customers.churn_probability.mean() == pytest.approx(
            customers.churned.mean(), abs=0.03
        )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_one_star_risk(spark, request, source):
    source_dir = request.getfixturevalue(source)
    orders = models.one_star_risk(spark, source_dir).toPandas()
    reference_sql = f"""
        SELECT order_id, delay, max((review_score = 1)::INT) AS one_star
        FROM fact WHERE order_purchase_timestamp >= {CUTOFF} GROUP BY ALL"""
    assert_same_frame(orders, query_duckdb(source_dir, reference_sql))
    assert orders.risk.between(0, 1).all()
    if source == "sample":
        reviewed = orders.dropna(subset="one_star")
        baseline_auc = area_under_roc(reviewed.one_star, reviewed.delay.fillna(0))
        assert area_under_roc(reviewed.one_star, reviewed.risk) >= baseline_auc - 0.05
        assert reviewed.risk.mean() == pytest.approx(reviewed.one_star.mean(), abs=0.05)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_delivery_time_prediction(spark, request, source):
    source_dir = request.getfixturevalue(source)
    orders = models.delivery_time_prediction(spark, source_dir).toPandas()
    reference_sql = f"""
        SELECT order_id, delivery_time,
               (SELECT avg(delivery_time) FROM (
                    SELECT DISTINCT order_id, delivery_time FROM fact
                    WHERE delivery_time >= 0 AND order_delivered_customer_date < {CUTOFF})
               ) AS baseline_days
        FROM fact_orders WHERE delivery_time >= 0 AND order_purchase_timestamp >= {CUTOFF}"""
    assert_same_frame(orders, query_duckdb(source_dir, reference_sql))
    assert orders.predicted_days.between(0, 365).all()
    if source == "sample":
        errors = orders[["predicted_days", "baseline_days"]].sub(
            orders.delivery_time, axis=0
        )
        model_mse, baseline_mse = (errors**2).mean()
        assert model_mse < baseline_mse


@pytest.mark.parametrize(
    "query",
    [models.churn_prediction, models.one_star_risk, models.delivery_time_prediction],
)
def test_empty_input_returns_no_predictions(spark, empty, query):
    assert query(spark, empty).isEmpty()


def test_churn_probabilities_ignore_data_after_cutoff(spark, tmp_path):
    def collect_probabilities(
        name: str, repeat_customers: range, delivery_day: int
    ) -> list[tuple]:
        shop = Shop().order("end", person=None, bought=400, delivered=401)
        for n in range(60):
            shop.order(f"a{n}", f"p{n}", bought=3 * n, delivered=3 * n + 4)
            if n % 4 == 0:
                shop.order(f"b{n}", f"p{n}", bought=300, delivered=delivery_day)
        for n in repeat_customers:
            shop.order(f"c{n}", f"p{n}", bought=350, delivered=355, scores=(1,))
        predictions_df = models.churn_prediction(spark, shop.save(tmp_path / name))
        return collect_rows(
            predictions_df.select("customer_unique_id", "churn_probability")
        )

    assert_rows(
        collect_probabilities("one", range(5), 320),
        collect_probabilities("other", range(20, 60), 390),
    )


def test_reviews_answered_after_cutoff_do_not_reweight_earlier_orders(spark, tmp_path):
    def collect_probabilities(name: str, late_review_count: int) -> list[tuple]:
        shop = Shop().order("end", person=None, bought=400, delivered=401)
        for n in range(60):
            shop.order(f"a{n}", f"p{n}", bought=n, delivered=n + 30 + n % 7)
            shop.order(f"b{n}", f"p{n}", bought=2 * n + 50, delivered=2 * n + 52)
            if n % 7 < 3:
                shop.order(f"c{n}", f"p{n}", bought=300, delivered=305)
            for review_id in range(late_review_count * (n % 2)):
                shop.add(
                    "order_reviews",
                    str(review_id),
                    f"a{n}",
                    1,
                    review_answer_timestamp=day(380),
                )
        predictions_df = models.churn_prediction(spark, shop.save(tmp_path / name))
        return collect_rows(
            predictions_df.select("customer_unique_id", "churn_probability")
        )

    assert_rows(collect_probabilities("without", 0), collect_probabilities("with", 4))


def test_models_fit_numeric_and_categorical_features_without_label_leakage(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=3000)
    categories = rng.choice(["up", "down"], 3000)
    y = 2 * x + np.where(categories == "up", 3, -3)
    training_rows = [(i, True, x[i], categories[i], y[i]) for i in range(3000)]
    holdout_rows = [(-1, False, 1.0, "up", 1e9), (-2, False, NAN, "unseen", None)]
    schema = f"id int, {TRAINING} boolean, x double, kind string, y double"
    df = literal_table(spark, training_rows + holdout_rows, schema)
    predictions_df = predict_number(df, "y", Features("id", {"x": df.x}, ["kind"]))
    expected = pytest.approx({-1: 5, -2: y.mean()}, abs=0.2)
    assert dict(collect_rows(predictions_df.select("id", "prediction"))) == expected


def test_models_predict_mean_for_uninformative_features(spark):
    rows = [(i, i > 0, None, "only", i % 2) for i in range(41)]
    df = literal_table(
        spark, rows, f"id int, {TRAINING} boolean, x double, kind string, y int"
    )
    for predict in (predict_number, predict_probability):
        predictions_df = predict(df, "y", Features("id", {"x": df.x}, ["kind"]))
        assert predictions_df.first().prediction == pytest.approx(0.5, abs=0.02)


def test_single_class_training_set_yields_smoothed_base_rate(spark):
    rows = [(i, i > 0, 1) for i in range(9)]
    df = literal_table(spark, rows, f"id int, {TRAINING} boolean, y int")
    predictions_df = predict_probability(df, "y", Features("id", {"id": df.id}))
    assert_rows(predictions_df.select("id", "baseline", "prediction"), [(0, 1, 0.9)])
