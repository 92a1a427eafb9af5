"""Tests for the open order watchlist and repeat purchase survival, with hand-computed results."""

from cartlens.queries.customers import repeat_purchase_survival
from cartlens.queries.delivery import open_order_watchlist
from tests.comparison import assert_rows
from tests.shop import Shop, day


def test_watchlist_reports_order_state_as_of_latest_purchase(spark, tmp_path):
    shop = Shop().order("done", bought=20, delivered=20)
    shop.order("dropped", delivered=None, status="canceled")
    shop.add(
        "shop_orders", "road", "c-done", "delivered", *map(day, [1, 2, 20, 21, 22])
    )
    shop.add(
        "shop_orders", "held", "lost", None, *map(day, [1, 2, 25, None, 18.5]), copies=2
    )
    shop.add("shop_orders", "new", None, "Canceled", "pending", day(21))
    for order_id in ("road", "held"):
        shop.add(
            "order_items",
            order_id,
            1,
            shipping_limit_date=day(5),
            freight_value=2.5,
            copies=2,
        )
    shop.add("order_payments", "held", 1, payment_value=600.0, copies=2)
    shop.add("order_payments", "held", 2, payment_value=400.0)
    expected = [
        ("road", "ana", "in_transit", -2.0, 0.0, 2.5, False, False, False),
        ("held", None, "with_seller", 1.5, 1000.0, 2.5, True, True, True),
        ("new", None, "awaiting_approval", None, 0.0, 0.0, False, False, False),
    ]
    assert_rows(
        open_order_watchlist(spark, shop.save(tmp_path)).drop("as_of"), expected
    )


def test_survival_censors_customers_at_end_of_observation(spark, tmp_path):
    shop = Shop()
    shop.order("a1", "ana", bought=0, delivered=11).order("a2", "ana", bought=0)
    shop.order("a3", "ana", bought=4.9).order("a4", "ana", bought=10)
    shop.order("b1", "bo", bought=0).order("b2", "bo", bought=0)
    shop.order("c1", "cy", bought=8, promised=None).order("stranger", None, bought=99)
    expected = [
        ("Late", 4, 1, 1, 0, 0.0),
        ("On-Time", 10, 1, 0, 1, 1.0),
        ("Unknown", 2, 1, 0, 1, 1.0),
        ("All", 2, 3, 0, 1, 1.0),
        ("All", 4, 2, 1, 0, 0.5),
        ("All", 10, 1, 0, 1, 0.5),
    ]
    assert_rows(repeat_purchase_survival(spark, shop.save(tmp_path)), expected)
