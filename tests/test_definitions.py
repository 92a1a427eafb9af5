"""Test business definitions on datasets small enough to verify by hand."""

import pytest

from cartlens.operators.frames import literal_table
from cartlens.plans import marts, quality, raw_tables, revenue, sellers
from cartlens.plans.customers import PROFILE_INPUTS
from cartlens.plans.fact import FACT_KEY, analysis_fact
from cartlens.queries import delivery
from cartlens.sources.catalog import Catalog
from cartlens.sources.schemas import (
    FACT_SCHEMA,
    INSTALLMENTS,
    PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
)
from cartlens.sources.scratch import stage
from tests.comparison import assert_rows, collect_rows
from tests.shop import NAN, Shop


@pytest.fixture
def tables_of(spark, tmp_path):
    return lambda shop: Catalog(spark, shop.save(tmp_path))


@pytest.fixture(scope="module")
def awkward_fact(spark, awkward):
    return stage(analysis_fact(Catalog(spark, awkward)))


def test_dominant_payment_type_comes_from_largest_single_payment(tables_of):
    payments = [
        ("split", 1, "voucher", 1, 30.0),
        ("split", 2, "voucher", 1, 30.0),
        ("split", 3, "credit_card", 3, 40.0),
        ("halves", 2, "voucher", None, 5.0),
        ("halves", 1, None, None, 5.0),
        ("unknown", 1, "boleto", 0, NAN),
        ("unknown", 2, "voucher", 0, 0.0),
    ]
    shop = Shop()
    for payment in payments:
        shop.add("order_payments", *payment)
    expected = [
        ("split", 100, 3, "credit_card"),
        ("halves", 10, None, None),
        ("unknown", 0, 0, "voucher"),
    ]
    assert_rows(
        raw_tables.aggregate_payments(tables_of(shop)["order_payments"]), expected
    )


def test_payments_fan_out_at_row_grain_but_not_order_grain(tables_of):
    shop = Shop().order("o1", prices=(40.0, 60.0), scores=(1, 3), paid=100.0)
    tables = tables_of(shop.order("o2", scores=(5,), paid=10.0))
    metrics = ["total_orders", "total_revenue", "avg_order_value", "avg_review_score"]
    assert_rows(marts.customer_churn_mart(tables).select(metrics), [(2, 410, 205, 2.6)])
    order_grain_df = marts.customer_churn_mart(tables, grain="order")
    assert_rows(order_grain_df.select(metrics), [(2, 110, 55, 3.5)])

    fact_df = stage(analysis_fact(tables, [*PROFILE_INPUTS, INSTALLMENTS]))
    assert_rows(
        marts.build_customer_export(fact_df).select(metrics), [(2, 410, 82, 2.6)]
    )
    assert revenue.monthly_trend(fact_df).first().total_revenue == 410
    assert revenue.monthly_trend(fact_df, "order").first().total_revenue == 110
    assert_rows(
        revenue.payment_mix(fact_df, "order"), [("credit_card", 2, 100, 110, 1)]
    )
    assert_rows(
        revenue.payment_impact(fact_df, "order"), [("credit_card", 1, 3.5, 55, 2)]
    )
    with pytest.raises(ValueError, match="grain"):
        revenue.monthly_trend(fact_df, "item")


def test_second_review_doubles_order_total_in_fact_but_not_mart(tables_of):
    tables = tables_of(
        Shop().order("o1", prices=(50.0, 50.0), scores=(1, 3), paid=100.0)
    )
    totals_df = analysis_fact(tables, ["total_order_value", "customer_total_spent"])
    assert_rows(totals_df, [(200, 800)] * 4)
    mart_df = marts.order_kpi_mart(tables)
    assert_rows(
        mart_df.select("item_value", "paid_value", "avg_review_score"), [(100, 100, 2)]
    )


def test_duplicates_are_dropped_in_mart_but_aggregated_in_fact(tables_of):
    shop = Shop().order("o1", address=("1015", None, None))
    shop.add("order_payments", "o1", 1, "boleto", 1, 50.0, copies=2)
    shop.add("geolocation", "01015", 1.0, copies=2).add("geolocation", "1015", 4.0)
    tables = tables_of(shop)
    columns = [PAYMENT_VALUE, "geolocation_lat"]
    assert_rows(marts.build_order_lines(tables, columns), [(50, 2.5)])
    assert_rows(analysis_fact(tables, columns), [(100, 2)])


def test_orders_are_filtered_by_delivery_date_and_mart_also_requires_customer(
    tables_of,
):
    shop = Shop().order("canceled", status="canceled", delivered=-1)
    shop.order("undated", delivered=None).order("unpriced", prices=(None, NAN)).order(
        "anonymous"
    )
    shop.rows["shop_orders"][-1]["customer_id"] = None
    tables = tables_of(shop)
    columns = ["order_id", "delivery_time"]
    assert_rows(analysis_fact(tables, columns), [("canceled", -1), ("anonymous", 5)])
    assert_rows(marts.build_order_lines(tables, columns), [("canceled", 0)])


def test_churn_uses_fractional_days_in_mart_and_whole_days_in_export(tables_of):
    shop = (
        Shop()
        .order("latest", person=None, bought=100)
        .order("undated", "undated", bought=None)
    )
    for inactive_days in (90, 90.5, 91):
        shop.order(
            f"o{inactive_days}", f"idle {inactive_days}", bought=100 - inactive_days
        )
    tables = tables_of(shop)

    def get_churned_ids(customers_df, flag) -> set[str]:
        return {
            row[CUSTOMER_UNIQUE_ID]
            for row in customers_df.collect()
            if row.churn_flag == flag
        }

    assert get_churned_ids(marts.customer_churn_mart(tables), "Churned") == {
        "idle 90.5",
        "idle 91",
    }
    assert (
        get_churned_ids(marts.customer_churn_mart(tables, churn_days=91), "Churned")
        == set()
    )
    assert get_churned_ids(
        marts.build_customer_export(analysis_fact(tables, PROFILE_INPUTS)), 1
    ) == {"idle 91"}


def test_city_and_state_each_use_earliest_non_null_value(tables_of):
    shop = Shop().order("a", bought=None, address=(None, "undated", "QZ"))
    shop.order("b", bought=2, address=(None, "second", "QB"))
    shop.order("c", bought=1, address=(None, "first", None))
    mart_df = marts.customer_churn_mart(tables_of(shop))
    assert_rows(mart_df.select("customer_city", "customer_state"), [("first", "QB")])


def test_fact_matches_declared_schema(awkward_fact):
    assert awkward_fact.schema == FACT_SCHEMA


@pytest.mark.parametrize(
    "column",
    [
        "seller_state",
        "geolocation_lng",
        "review_comment_title",
        "product_width_cm",
        "order_value",
    ]
    + ["product_photos_qty", "recency"],
)
def test_column_pruned_fact_matches_projection_of_full_fact(
    spark, awkward, awkward_fact, column
):
    pruned_df = analysis_fact(Catalog(spark, awkward), [*FACT_KEY, column])
    assert_rows(pruned_df, collect_rows(awkward_fact.select(*FACT_KEY, column)))


def test_validation_reports_missing_feature_without_raising(awkward_fact):
    report_df = quality.validate_fact(awkward_fact.drop("recency"))
    check_results = dict(collect_rows(report_df.select("check_name", "passed")))
    assert (
        check_results["nulls_recency"] is False and check_results["nulls_delay"] is True
    )
    assert (
        check_results["negative_delivery_times"] is False
        and check_results["rows"] is None
    )


def test_low_volume_seller_scores_shrink_toward_marketplace_mean(spark):
    schema = (
        "seller_id string, seller_state string, order_count long, avg_response_days double,"
        " missed_limit_pct double, late_pct double, avg_review_score double"
    )
    scorecard = [
        ("flawless", "QA", 500, 0.0, 0.0, 0.0, 5.0),
        ("unmeasured", None, 3, None, None, None, None),
        ("typical", "QA", 5000, 3.0, 10.0, 6.0, 4.1),
        ("late once", "QB", 1, 3.0, 10.0, 100.0, 4.1),
        ("often late", "QB", 500, 3.0, 10.0, 50.0, 4.1),
    ]
    scored_df = sellers.compute_seller_performance_score(
        literal_table(spark, scorecard, schema)
    )
    ranked = scored_df.orderBy("score_rank").collect()
    assert [row.seller_id for row in ranked] == [row[0] for row in scorecard]
    assert [row.needs_attention for row in ranked] == [False] * 4 + [True]
    assert (ranked[0].weakest_area, ranked[-1].weakest_area) == (None, "punctuality")
    assert ranked[1].performance_score == ranked[1].marketplace_score == 84.41
    assert ranked[2].performance_score == 84.2


def test_every_seller_has_score_and_consistent_rank(spark, sample):
    scored = delivery.seller_performance_score(spark, sample).toPandas()
    assert scored.seller_id.is_unique
    assert len(scored) == delivery.seller_scorecard(spark, sample).count()
    assert scored.performance_score.between(0, 100).all()
    ranks = scored.performance_score.rank(method="min", ascending=False)
    assert scored.score_rank.tolist() == ranks.tolist()
    assert 0 < scored.needs_attention.mean() < 0.5
