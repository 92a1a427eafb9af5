"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an
aggregation with a map-side combine and a join of two materialized tables, so Spark can split skewed
partitions whatever a node's degree. No component is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Edges are undirected and deduplicated. Self-loops and edges with a null endpoint are ignored.
    """
    high, low = F.col("high"), F.col("low")
    pairs = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF("high", "low")
    edges = stage(pairs.filter(high != low).distinct())
    while True:
        nodes = stage(_neighbourhood_stats(edges))
        if nodes.filter(
            (F.col("root") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", "root")
        edges = stage(_small_star(_large_star(edges, nodes)))


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum of the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("root"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    roots = nodes.select(F.col("node").alias("low"), "root")
    return edges.join(roots, "low").select("high", F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    roots = stage(edges.groupBy("high").agg(F.min("low").alias("root")))
    child = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low"))
    new_edges = edges.join(roots, "high").select(
        child.alias("high"), F.col("root").alias("low")
    )
    return new_edges.distinct()
