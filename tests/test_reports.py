"""Test reports against hand-calculated results for a synthetic five-order dataset."""

import math
from datetime import date, datetime

import pytest

from cartlens.queries import customers, delivery, quality, revenue
from tests.comparison import assert_rows
from tests.shop import Shop

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2023, month, 1) for month in range(1, 6))
ONE_DEGREE_KM = 6371 * math.pi / 180
MART = "customer_churn_mart"
FACT = "analysis_fact"


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write the five-order dataset and return its path.

    Ana orders on 31 January and 1 February; the latter is exactly 90 days before the latest
    purchase in the dataset.
    """
    shop = Shop()
    orders = [
        # Order, customer, (purchase, delivery, promised) day offsets, products, scores, zip, state.
        ("a1", "ana", (30, 34, 40), ["p1", "p1", "p2"], (5,), "2", "QB"),
        ("a2", "ana", (31, 43, 41), ["p1"], (2,), "2", "QB"),
        ("b1", "bo", (0, 10, 10), ["p1", "p2"], (4, 5), "00001", "QB"),
        ("c1", "cy", (121, 127, 126), ["p3"], (1,), "99999", None),
        ("d1", "di", (60, None, 70), ["p1"], (), None, None),
    ]
    for order_id, customer, day_offsets, products, scores, zip_code, state in orders:
        shop.order(
            order_id,
            customer,
            *day_offsets,
            prices=(),
            scores=scores,
            address=(zip_code, None, state),
        )
        for item_id, product in enumerate(products, 1):
            shop.add(
                "order_items",
                order_id,
                item_id,
                product,
                "s1",
                price=10.0,
                freight_value=0.0,
            )
    shop.add("order_items", "no such order", 1, "no such product", copies=2)
    shop.add("order_payments", "a1", 1, "credit_card", 1, 40.0)
    shop.add("order_payments", "a2", 1, "credit_card", 3, 100.0, copies=2)
    shop.add("order_payments", "b1", 1, "boleto", 1, 30.0)
    shop.add("order_payments", "c1", 1, "credit_card", 1, 5.0)
    shop.add("products", "p1", "casa").add("products", "p2", "jogo").add(
        "products", "p3"
    )
    for category, english_name in [
        ("casa", "home"),
        ("jogo", "games"),
        ("raro", "rare"),
    ]:
        shop.add("category_translation", category, english_name)
    shop.add("sellers", "s1", "1", None, "QA").add("sellers", "s2")
    shop.add("geolocation", "00001", 0.0, 0.0).add("geolocation", "00002", 0.0, 1.0)
    return shop.save(tmp_path_factory.mktemp("five-orders"))


EXPECTED = {
    customers.cohort_retention: [
        (JANUARY, 0, 2, 2, 100),
        (JANUARY, 1, 2, 1, 50),
        (MAY, 0, 1, 1, 100),
    ],
    customers.monthly_churn_history: [
        (JANUARY, datetime(2023, 1, 31), 2, 2, 0, 2, 0),
        (FEBRUARY, datetime(2023, 2, 1), 2, 0, 0, 2, 0),
        (MAY, datetime(2023, 5, 2), 3, 1, 1, 2, 100 / 3),
    ],
    customers.first_order_repeat_rates: [
        ("timeliness", "On-Time", 2, 1, 50),
        ("timeliness", "Late", 1, 0, 0),
        ("review_score", "5", 1, 1, 100),
        ("review_score", "4", 1, 0, 0),
        ("review_score", "1", 1, 0, 0),
        ("category", "home", 2, 1, 50),
        ("category", "Unknown", 1, 0, 0),
    ],
    customers.retention_target_list: [
        ("bo", "re_engagement", "b1", 4, 0, 121, 30),
        ("cy", "service_recovery", "c1", 1, 1, 0, 5),
    ],
    customers.high_value_customers_at_risk: [
        ("ana", 2, 140, 90, "a2", 2, 2, "late_and_unhappy")
    ],
    revenue.category_pair_affinity: [("games", "home", 2, 2, 3, 4 / 3)],
    revenue.installment_profile: [
        (1, 2, 200 / 3, 45, 22.5, 3),
        (3, 1, 100 / 3, 100, 100, 2),
    ],
    revenue.top_category_trend: [
        ("home", JANUARY, 2, 0, 4.75),
        ("home", FEBRUARY, 1, 100, 2),
        ("games", JANUARY, 2, 0, 14 / 3),
        ("Unknown", MAY, 1, 100, 1),
    ],
    delivery.route_performance: [
        ("QA", "QB", 3, 3, 2 / 3 * ONE_DEGREE_KM, 26 / 3, 100 / 3)
    ],
    delivery.route_delivery_promises: [("QA", "QB", 3, 10, 200 / 3, 12, False)],
    delivery.monthly_service_levels: [
        (JANUARY, 2, None, 100, 7, 4.75),
        (FEBRUARY, 1, -50, 0, 12, 2),
        (MARCH, 0, -100, None, None, None),
        (APRIL, 0, None, None, None, None),
        (MAY, 1, None, 0, 6, 1),
    ],
    quality.foreign_key_report: [
        ("shop_orders", "customer_id", 5, 0, 0, 0, 0),
        ("order_items", "order_id", 10, 0, 2, 1, 0),
        ("order_payments", "order_id", 5, 0, 0, 0, 1),
        ("order_reviews", "order_id", 5, 0, 0, 0, 1),
        ("order_items", "product_id", 10, 0, 2, 1, 0),
        ("order_items", "seller_id", 10, 2, 0, 0, 1),
        ("products", "product_category_name", 3, 1, 0, 0, 1),
        ("shop_customers", "customer_zip_code_prefix", 5, 1, 1, 1, 0),
    ],
    quality.cleaning_stage_audit: [
        (MART, "dedup_shop_orders", 5, 5, 0),
        (MART, "dedup_shop_customers", 5, 5, 0),
        (MART, "dedup_order_items", 10, 9, 1),
        (MART, "dedup_order_payments", 5, 4, 1),
        (MART, "dedup_order_reviews", 5, 5, 0),
        (MART, "dedup_products", 3, 3, 0),
        (MART, "dedup_sellers", 2, 2, 0),
        (MART, "dedup_geolocation", 2, 2, 0),
        (MART, "dedup_category_translation", 3, 3, 0),
        (MART, "require_ids", 5, 5, 0),
        (MART, "require_delivery", 5, 4, 1),
        (MART, "join", 4, 9, -5),
        (MART, "dedup_joined", 9, 9, 0),
        (MART, "require_price", 9, 9, 0),
        (FACT, "join", 5, 10, -5),
        (FACT, "require_delivery_and_price", 10, 9, 1),
        (FACT, "dedup_joined", 9, 9, 0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, source, query):
    assert_rows(query(spark, source), EXPECTED[query])


def test_cube_distinguishes_null_state_from_all_states_total(spark, source):
    cube_rows = customers.churn_dashboard_cube(spark, source).collect()
    assert len(cube_rows) == 20
    assert_rows(
        [
            row
            for row in cube_rows
            if row.all_payment_types and (row.all_states or row.all_categories)
        ],
        [
            (True, True, True, None, None, None, 3, 1, 100 / 3, 445, 120),
            (False, True, True, "QB", None, None, 2, 1, 50, 440, 120),
            (False, True, True, None, None, None, 1, 0, 0, 5, 0),
            (True, False, True, None, "home", None, 1, 0, 0, 320, 0),
            (True, False, True, None, "games", None, 1, 1, 100, 120, 120),
            (True, False, True, None, "Unknown", None, 1, 0, 0, 5, 0),
        ],
    )


def test_delivery_promise_requires_twenty_shipments_and_allows_one_late(
    spark, tmp_path
):
    shop = Shop().add("sellers", "s1", None, None, "QA")
    for state, shipment_count in [("QB", 19), ("QC", 20)]:
        for days in range(1, shipment_count + 1):
            shop.order(
                f"{state}{days}", delivered=days, prices=(), address=(None, None, state)
            )
            shop.add("order_items", f"{state}{days}", 1, None, "s1", price=1.0)
    promises_df = delivery.route_delivery_promises(spark, shop.save(tmp_path))
    result_df = promises_df.select("customer_state", "days_to_promise", "is_supported")
    assert_rows(result_df, [("QB", 19, False), ("QC", 19, True)])
