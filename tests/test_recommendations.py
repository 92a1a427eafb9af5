"""Test product recommendations against a brute-force search over all customers and products."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartlens.operators.frames import literal_table
from cartlens.operators.ranking import with_distributed_row_number
from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from cartlens.plans.recommendations import recommend_products
from cartlens.sources.schemas import CATEGORY, CUSTOMER_UNIQUE_ID
from tests.comparison import assert_rows

FACT_SCHEMA = f"order_id string, {CUSTOMER_UNIQUE_ID} string, product_id string, {CATEGORY} string, review_score int"


def fact_rows(baskets: dict, category: str = "home") -> list[tuple]:
    return [
        ("o", customer, product, category, 5)
        for customer, basket in baskets.items()
        for product in basket
    ]


def brute_force_recommendations(baskets: dict[str, list[str]]):
    buyers = defaultdict(set)
    for customer, basket in baskets.items():
        for product in basket:
            buyers[product].add(customer)
    for customer, basket in baskets.items():
        candidates = []
        for product in buyers.keys() - set(basket):
            neg_overlap, source = min(
                (-len(buyers[product] & buyers[purchased]), purchased)
                for purchased in basket
            )
            candidates.append(
                (
                    neg_overlap,
                    -len(buyers[product]),
                    product,
                    source if neg_overlap else None,
                )
            )
        for rank, (neg_overlap, neg_buyer_count, product, source) in enumerate(
            sorted(candidates)[:5], 1
        ):
            yield customer, rank, product, -neg_overlap, source, -neg_buyer_count


def test_ranks_by_shared_buyers_and_falls_back_to_best_sellers(spark):
    baskets = {"ana": "aab", "bo": "ab", "cy": "ac", "di": ["d", None], None: "de"}
    result_df = recommend_products(
        literal_table(spark, fact_rows(baskets), FACT_SCHEMA), count=2
    )
    expected = [
        *[(customer, 1, "c", 1, "a", 1) for customer in ("ana", "bo")],
        *[(customer, 2, "d", 0, None, 1) for customer in ("ana", "bo", "cy")],
        ("cy", 1, "b", 2, "a", 2),
        ("di", 1, "a", 0, None, 3),
        ("di", 2, "b", 0, None, 2),
    ]
    assert_rows(result_df, expected)


def test_low_rated_product_is_used_as_source_but_never_recommended(spark):
    low_score_rows = [(f"o{i}", None, "x", "junk", 1) for i in range(50)]
    rows = fact_rows({"ana": "x", "bo": "x"}, "junk") + fact_rows(
        {"bo": "a", "cy": "a"}
    )
    result_df = recommend_products(
        literal_table(spark, low_score_rows + rows, FACT_SCHEMA)
    )
    assert_rows(result_df, [("ana", 1, "a", 1, "x", 2)])


@pytest.mark.parametrize("most_paired", [2, 6])
def test_recommendations_with_bulk_buyers_match_brute_force(
    spark, settings, most_paired
):
    settings({ROWS_PER_TASK_SETTING: 100})
    rng = random.Random(3)
    products = [f"p{i}" for i in range(90)]
    basket_sizes = [88, 40, 12] + [rng.randint(1, 6) for _ in range(70)]
    baskets = {
        f"u{i}": rng.sample(products, size) for i, size in enumerate(basket_sizes)
    }
    fact_df = literal_table(spark, fact_rows(baskets), FACT_SCHEMA)
    assert_rows(
        recommend_products(fact_df, most_paired=most_paired),
        brute_force_recommendations(baskets),
    )


def test_very_large_basket_avoids_pairwise_explosion(spark):
    baskets = {"shop": [f"p{i:05}" for i in range(100_000)], "ana": ["p00001", "rare"]}
    result_df = recommend_products(
        literal_table(spark, fact_rows(baskets), FACT_SCHEMA), count=2
    )
    expected = [("ana", 1, "p00000"), ("ana", 2, "p00002"), ("shop", 1, "rare")]
    assert_rows(
        result_df, [(*recommendation, 1, "p00001", 1) for recommendation in expected]
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert_rows(
        with_distributed_row_number(spark.range(500), F.desc("id")),
        [(n, 500 - n) for n in range(500)],
    )


def test_non_bulk_recommendations_shuffle_by_customer_once(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(5)
    products = [f"p{i}" for i in range(120)]
    basket_sizes = [50, 50, 30] + [rng.randint(1, 4) for _ in range(90)]
    baskets = {
        f"u{i}": rng.sample(products, size) for i, size in enumerate(basket_sizes)
    }
    result_df = recommend_products(
        literal_table(spark, fact_rows(baskets), FACT_SCHEMA)
    )
    result_df.explain()
    assert (
        capsys.readouterr().out.count(f"Exchange hashpartitioning({CUSTOMER_UNIQUE_ID}")
        == 1
    )
    assert_rows(result_df, brute_force_recommendations(baskets))
