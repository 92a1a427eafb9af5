"""Per-customer product recommendations based on co-purchase counts.

Counting shared buyers by pairing each customer's products would be quadratic for a reseller who
has bought much of the catalogue. The computation is therefore split, with identical results:

- An ordinary buyer has few products, so pairing them yields a bounded number of rows per purchase.
- A *bulk buyer's* products are not paired. Products with identical sets of bulk buyers form a
  *group*, and shared bulk buyers are counted between groups. A single reseller produces one group.
  Many groups arise only from many bulk buyers with different product sets, in which case the work
  is distributed across tasks.

An *anchor* is a product or group that a customer has bought, and its *neighbours* are the products
that share a buyer with it. An ordinary buyer needs only the top few neighbours per anchor, which
are collected into a small array. A bulk buyer's candidates are unbounded, so they remain rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.frames import union_all
from cartlens.operators.ranking import top_rows_per_key, with_distributed_row_number
from cartlens.operators.skew import find_hot_keys, find_join_hot_keys, salted_join
from cartlens.plans.categories import worst_rated_categories
from cartlens.sources.schemas import CATEGORY, CUSTOMER_UNIQUE_ID
from cartlens.sources.scratch import stage

PRODUCT = "product_id"
SHARED = "shared_buyers"
BUYERS = "product_buyers"

RECOMMENDATION_INPUTS = (
    "order_id",
    CUSTOMER_UNIQUE_ID,
    PRODUCT,
    CATEGORY,
    "review_score",
)


def recommend_products(
    fact: DataFrame, count: int = 5, most_paired: int = 50
) -> DataFrame:
    """Return each customer's top `count` unpurchased products from a materialized fact table.

    Products are ranked by the most buyers they share with any one product the customer has bought,
    which is reported as `because_of`. Ties are broken by most total buyers and then by lowest id,
    so best sellers fill any remaining slots. The worst-rated categories are excluded.

    Customers with over `most_paired` products are treated as bulk buyers. This threshold does not
    affect the result.
    """
    valid_rows = drop_null_rows(fact, [CUSTOMER_UNIQUE_ID, PRODUCT])
    purchases = stage(
        valid_rows.select(CUSTOMER_UNIQUE_ID, PRODUCT, CATEGORY).distinct()
    )
    excluded_categories = worst_rated_categories(fact).select(
        F.col("category").alias(CATEGORY)
    )
    eligible_purchases = purchases.join(
        F.broadcast(excluded_categories), CATEGORY, "left_anti"
    )
    eligible_products = stage(
        eligible_purchases.groupBy(PRODUCT).agg(F.count("*").alias(BUYERS))
    )
    customers = stage(
        purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(F.count("*").alias("size"))
    )
    customer_products = stage(
        purchases.join(customers, CUSTOMER_UNIQUE_ID).select(
            CUSTOMER_UNIQUE_ID, PRODUCT, "size"
        )
    )

    return _RelatedProductSearch(
        customer_products, eligible_products, count, most_paired
    ).recommendations(customers)


def _sales_sort_order() -> list[Column]:
    return [F.desc(BUYERS), F.asc(PRODUCT)]


def _ranked_products_agg(shared_buyers: Column) -> Column:
    """Collect a bounded set of products into an array, negating counts so the best sort first."""
    offer = F.struct(
        (-shared_buyers).alias(SHARED), (-F.col(BUYERS)).alias(BUYERS), PRODUCT
    )
    return F.sort_array(F.collect_list(offer)).alias("offers")


def _with_reason(offers: Column, because_of: Column) -> Column:
    return F.transform(offers, lambda offer: offer.withField("because_of", because_of))


def _get_best_sellers(
    customers: DataFrame, eligible_products: DataFrame, count: int
) -> DataFrame:
    """Return enough best sellers per customer to leave `count` after excluding their purchases."""
    num_candidates = F.col("size") + count
    ranked_products = with_distributed_row_number(
        eligible_products, *_sales_sort_order()
    )
    top_products = stage(
        ranked_products.filter(
            F.col("position") <= customers.agg(F.max(num_candidates)).scalar()
        )
    )
    positions = customers.select(
        CUSTOMER_UNIQUE_ID,
        F.explode(F.sequence(F.lit(1), num_candidates)).alias("position"),
    )
    return positions.join(top_products, "position").select(
        CUSTOMER_UNIQUE_ID, PRODUCT, F.lit(0).alias(SHARED), BUYERS
    )


class _AnchorNeighbours(NamedTuple):
    """Customer anchors of one type (product or group) and their staged eligible neighbours."""

    anchors: DataFrame
    neighbours: DataFrame


@dataclass
class _RelatedProductSearch:
    """Finds eligible (`offered`) products that share buyers with purchased (`owned`) products."""

    owned: DataFrame
    offered: DataFrame
    count: int
    most_paired: int

    def recommendations(self, customers: DataFrame) -> DataFrame:
        """Return ranked recommendations for all `customers`, which must include basket `size`."""
        product_anchors = self.owned.withColumns(
            dict.fromkeys(["anchor", "because_of"], F.col(PRODUCT))
        )
        bulk_purchases = self.owned.filter(self._is_bulk())
        if bulk_purchases.isEmpty():
            return self._for_ordinary_buyers(
                [self._through(product_anchors, self._ordinary_pairs())]
            )
        candidate_sources = self._routes_with(bulk_purchases, product_anchors)
        best_sellers = _get_best_sellers(
            customers.filter(self._is_bulk()), self.offered, self.count
        )
        return self._for_ordinary_buyers(candidate_sources).union(
            self._for_bulk_buyers(candidate_sources, best_sellers)
        )

    def _for_ordinary_buyers(
        self, candidate_sources: list[_AnchorNeighbours]
    ) -> DataFrame:
        """Merge each customer's candidates, append best sellers and take the top unpurchased ones."""
        candidates = union_all(map(self._closest, candidate_sources)).repartition(
            CUSTOMER_UNIQUE_ID
        )
        customers = candidates.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.collect_set("because_of").alias("own"),
            F.collect_list(_with_reason(F.col("offers"), F.col("because_of"))).alias(
                "lists"
            ),
        )
        best_sellers = self.offered.orderBy(*_sales_sort_order()).limit(self._depth())
        best_sellers_agg = _with_reason(
            _ranked_products_agg(F.lit(0).cast("long")), F.lit(None).cast("string")
        )
        fallback_offers = F.slice(
            best_sellers.agg(best_sellers_agg).scalar(), 1, F.size("own") + self.count
        )
        ranked = customers.withColumn(
            "offers", F.concat(F.sort_array(F.flatten("lists")), fallback_offers)
        )

        # Offers are sorted, so a product's first occurrence is its highest-ranked one.
        product_ids = F.col("offers")[PRODUCT]
        unpurchased_ids = F.slice(F.array_except(product_ids, "own"), 1, self.count)
        top_offers = F.transform(
            unpurchased_ids,
            lambda p: F.get("offers", F.array_position(product_ids, p) - 1),
        )
        return ranked.select(
            CUSTOMER_UNIQUE_ID, F.posexplode(top_offers).alias("index", "offer")
        ).select(
            CUSTOMER_UNIQUE_ID,
            (F.col("index") + 1).alias("place"),
            f"offer.{PRODUCT}",
            (-F.col("offer")[SHARED]).alias(SHARED),
            "offer.because_of",
            (-F.col("offer")[BUYERS]).alias(BUYERS),
        )

    def _closest(self, candidate_source: _AnchorNeighbours) -> DataFrame:
        """Return each ordinary buyer's anchors with their top neighbours, or null if none exist."""
        sort_order = [F.desc(SHARED), *_sales_sort_order()]
        top_neighbours = top_rows_per_key(
            candidate_source.neighbours, "anchor", self._depth(), *sort_order
        )
        offers_by_anchor = stage(
            top_neighbours.groupBy("anchor").agg(_ranked_products_agg(F.col(SHARED)))
        )
        top_offers = F.slice("offers", 1, F.col("size") + self.count).alias("offers")
        anchors = candidate_source.anchors.filter(~self._is_bulk())
        return anchors.join(offers_by_anchor, "anchor", "left").select(
            CUSTOMER_UNIQUE_ID, "because_of", top_offers
        )

    def _for_bulk_buyers(
        self, candidate_sources: list[_AnchorNeighbours], best_sellers: DataFrame
    ) -> DataFrame:
        """Return each bulk buyer's top unpurchased products from all neighbours and `best_sellers`."""
        neighbour_dfs = [
            anchors.filter(self._is_bulk())
            .select(CUSTOMER_UNIQUE_ID, "anchor", "because_of")
            .join(neighbours, "anchor")
            for anchors, neighbours in candidate_sources
        ]
        best_match = F.min(
            F.struct(-F.col(SHARED), SHARED, "because_of", BUYERS)
        ).alias("best")
        candidates = (
            union_all([*neighbour_dfs, best_sellers], True)
            .join(
                self.owned.filter(self._is_bulk()),
                [CUSTOMER_UNIQUE_ID, PRODUCT],
                "left_anti",
            )
            .groupBy(CUSTOMER_UNIQUE_ID, PRODUCT)
            .agg(best_match)
            .select(
                CUSTOMER_UNIQUE_ID,
                PRODUCT,
                f"best.{SHARED}",
                "best.because_of",
                f"best.{BUYERS}",
            )
        )
        top_offers = top_rows_per_key(
            candidates,
            CUSTOMER_UNIQUE_ID,
            self.count,
            F.desc(SHARED),
            *_sales_sort_order(),
        )
        return top_offers.select(
            CUSTOMER_UNIQUE_ID, "place", PRODUCT, SHARED, "because_of", BUYERS
        )

    def _routes_with(
        self, bulk_purchases: DataFrame, product_anchors: DataFrame
    ) -> list[_AnchorNeighbours]:
        """Build the product-level and group-level candidate sources.

        Shared buyer counts are lower bounds, and are exact for the final recommendations.
        """
        groups = _group_products_by_buyers(bulk_purchases)
        group_pairs = _count_group_shared_buyers(
            stage(
                bulk_purchases.join(groups, PRODUCT)
                .select(CUSTOMER_UNIQUE_ID, "group")
                .distinct()
            )
        )
        product_pairs = (
            self._ordinary_pairs()
            .join(groups.toDF("anchor", "own_group"), "anchor", "left")
            .join(groups, PRODUCT, "left")
            .join(group_pairs, ["own_group", "group"], "left")
            .withColumn(SHARED, F.col(SHARED) + F.zeroifnull("bulk_buyers"))
        )
        group_products = self.offered.join(groups, PRODUCT)
        top_products = top_rows_per_key(
            group_products, "group", self._depth(), *_sales_sort_order()
        )
        group_neighbours = group_pairs.toDF("anchor", "group", SHARED).join(
            top_products.select("group", PRODUCT), "group"
        )
        group_anchors = (
            self.owned.join(groups.toDF(PRODUCT, "anchor"), PRODUCT)
            .groupBy(CUSTOMER_UNIQUE_ID, "size", "anchor")
            .agg(F.min(PRODUCT).alias("because_of"))
        )
        return [
            self._through(product_anchors, product_pairs),
            self._through(stage(group_anchors), group_neighbours),
        ]

    def _ordinary_pairs(self) -> DataFrame:
        """Count the ordinary buyers shared by each pair of products."""
        purchases = self.owned.filter(F.col("size").between(2, self.most_paired))
        baskets = purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.collect_list(PRODUCT).alias("basket")
        )
        return (
            baskets.withColumn("anchor", F.explode("basket"))
            .select("anchor", F.explode("basket").alias(PRODUCT))
            .filter(F.col("anchor") != F.col(PRODUCT))
            .groupBy("anchor", PRODUCT)
            .agg(F.count("*").alias(SHARED))
        )

    def _through(self, anchors: DataFrame, pairs: DataFrame) -> _AnchorNeighbours:
        neighbours = pairs.select("anchor", PRODUCT, SHARED).join(self.offered, PRODUCT)
        return _AnchorNeighbours(anchors, stage(neighbours))

    def _is_bulk(self) -> Column:
        return F.col("size") > self.most_paired

    def _depth(self) -> int:
        """Return the candidate limit that leaves any ordinary buyer `count` unpurchased products."""
        return self.most_paired + self.count


def _group_products_by_buyers(bulk_purchases: DataFrame) -> DataFrame:
    """Assign each product a `group`: a 128-bit hash of its buyer set, without collecting the set."""
    hash_parts = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), CUSTOMER_UNIQUE_ID)))
        for seed in range(2)
    ]
    return stage(
        bulk_purchases.groupBy(PRODUCT).agg(
            F.concat_ws("-", *hash_parts).alias("group")
        )
    )


def _count_group_shared_buyers(memberships: DataFrame) -> DataFrame:
    """Count the bulk buyers shared by each pair of groups, including self-pairs."""
    left = memberships.toDF(CUSTOMER_UNIQUE_ID, "own_group")
    hot_keys = find_hot_keys(left, CUSTOMER_UNIQUE_ID, ["own_group"]), find_hot_keys(
        memberships, CUSTOMER_UNIQUE_ID, ["group"]
    )
    joined = salted_join(
        left,
        memberships,
        CUSTOMER_UNIQUE_ID,
        "inner",
        *find_join_hot_keys(left, memberships, *hot_keys),
    )
    return stage(
        joined.groupBy("own_group", "group").agg(F.count("*").alias("bulk_buyers"))
    )
