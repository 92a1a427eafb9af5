"""Near-duplicate clustering using b-bit MinHash LSH, verified on full shingle sets.

1. Sketch every text in one pass. Texts with identical shingle sets collapse into one graph *node*,
   so any number of exact duplicates costs no more than one document in later steps.
2. Nodes that match on a band share an LSH *bucket*. Each is compared only with the bucket's
   *pivot*, its most connected member, which tends to be the original in a cluster of edited copies.
3. Members left unmatched to the pivot are flagged as `stray` and compared with the rest of their
   bucket in tiles of bounded size, so no bucket is capped and no candidate is skipped. A tile
   returns only the edges that merge two components, never all pairs.
4. The clusters are the connected components of the verified edges.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.minhash import MinHash
from cartlens.llm.rows import (
    broadcast_if_small,
    join_one_row_per_key,
    row_key,
    drop_rows_by_key,
)
from cartlens.llm.text import sanitize_text
from cartlens.llm.tokens import batch_texts
from cartlens.llm.workers import ship_package
from cartlens.sources.scratch import stage

# A tile is a pair of blocks. A block has about `block_size` members, or fewer if their average
# shingle count exceeds this value.
_SHINGLES_PER_MEMBER = 1000

_SKETCH_SCHEMA = (
    "fingerprint binary, n_shingles long, signature array<long>, buckets array<long>"
)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1000
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id in the row's cluster, and `kept` is true if it equals the
    row's doc_id. Texts are split on ASCII whitespace, with A to Z lowercased, and are never
    truncated; a null text or one without words has no shingles and matches nothing. A null doc_id
    sorts last, so it is kept only if every id in its cluster is null. Duplicate rows get the same
    result, other columns are ignored, and empty input returns no rows. `block_size` bounds the
    work per task and never changes the result.
    """
    return _with_canonical_keys(docs, minhash, block_size).select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1000
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_near_duplicates` cluster.

    The row with the smallest doc_id is kept, with ties broken by a hash of the text. Rows with the
    same id and text count as one document, and an arbitrary one of them is kept.
    """
    is_canonical = F.col("key") == F.col("keeper")
    key_counts = (
        _with_canonical_keys(docs, minhash, block_size).groupBy("key", "keeper").count()
    )
    duplicates = stage(key_counts.filter(~is_canonical | (F.col("count") > 1)))
    deduplicated = drop_rows_by_key(docs, duplicates)
    keys_to_restore = duplicates.filter(is_canonical).select("key")
    if keys_to_restore.isEmpty():
        return deduplicated
    return deduplicated.union(
        join_one_row_per_key(docs, keys_to_restore).select("row.*")
    )


def _with_canonical_keys(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return each row's key, shingle count and the smallest key in its cluster (`keeper`)."""
    ship_package(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), sanitize_text("text").alias("text"))
    sketched = texts.select(
        "key", _compute_sketch(F.col("text"), minhash).alias("sketch")
    )
    sketches = stage(sketched.select("key", "sketch.*"))
    nodes = stage(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct("key", "n_shingles", "signature", "buckets")).alias("first")
        )
        .select(F.monotonically_increasing_id().alias("node"), "fingerprint", "first.*")
    )

    components = connected_components(
        _find_duplicate_edges(texts, nodes, minhash, block_size)
    )
    canonical_keys = stage(
        components.join(nodes, "node").groupBy("root").agg(F.min("key").alias("keeper"))
    )
    fingerprint_lookup = nodes.join(
        components.join(canonical_keys, "root"), "node", "left"
    ).select("fingerprint", F.coalesce("keeper", "key").alias("keeper"))
    return sketches.join(fingerprint_lookup, "fingerprint", "left").select(
        "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
    )


def _find_duplicate_edges(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return verified edges that give the same components as comparing all pairs per bucket."""
    candidates = stage(_find_candidates(nodes))
    pairs = stage(_build_pivot_pairs(candidates, minhash))
    shingle_sets = _build_shingle_sets(texts, candidates, minhash)
    pivot_edges = stage(_verify_pairs(pairs.filter("plausible"), shingle_sets, minhash))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, minhash)

    tiles = _assign_tiles(
        stage(_classify_bucket_members(pairs, pivot_edges)), block_size
    ).join(shingle_sets, "node")
    tile_edges = tiles.groupBy("bucket", "tile").applyInArrow(
        find_tile_edges, "node long, other long"
    )
    return pivot_edges.select("node", "pivot").union(tile_edges)


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with those buckets and their total size (`reach`)."""
    bucket_members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        bucket_members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return (
        bucket_members.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("reach"), F.collect_list("bucket").alias("buckets"))
        .join(nodes.drop("buckets"), "node")
    )


def _build_pivot_pairs(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Build (node, pivot) pairs with their buckets and the prefilter result (`plausible`)."""
    member = F.struct("reach", "node", "n_shingles", "signature").alias("member")
    bucket_members = candidates.select(member, F.explode("buckets").alias("bucket"))
    pivots = stage(bucket_members.groupBy("bucket").agg(F.max("member").alias("best")))
    estimate = minhash.estimate(F.col("member.signature"), F.col("best.signature"))
    passes_prefilter = minhash.may_link(
        estimate, F.col("member.n_shingles"), F.col("best.n_shingles")
    )
    return (
        bucket_members.join(pivots, "bucket")
        .filter(F.col("member.node") != F.col("best.node"))
        .groupBy("member", "best")
        .agg(F.collect_list("bucket").alias("buckets"))
        .select(
            "member.node",
            "member.n_shingles",
            F.col("best.node").alias("pivot"),
            F.col("best.reach").alias("pivot_reach"),
            "buckets",
            passes_prefilter.alias("plausible"),
        )
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Materialize full shingle sets for candidates only, as sets are larger than their texts."""

    @F.arrow_udf("fingerprint binary, shingles array<long>")
    def shingle_udf(values: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles
            for batch in batch_texts(values)
            for shingles in minhash.shingle_sets(batch)
        ]
        columns = [_fingerprints(shingle_sets), _to_int64_list_array(shingle_sets)]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "shingles"])

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    ).distinct()
    shingled = candidate_texts.join(candidates, "key").withColumn(
        "set", shingle_udf("text")
    )
    # Filter after staging; otherwise predicate pushdown would shingle every text again.
    fingerprint_matches = (F.col("set.fingerprint") == F.col("fingerprint")).alias(
        "is_own"
    )
    shingle_sets = stage(
        shingled.select("node", "signature", "set.shingles", fingerprint_matches)
    )
    return shingle_sets.filter("is_own").drop("is_own")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the (node, pivot) pairs whose exact Jaccard similarity meets the threshold."""
    pivot_sets = shingle_sets.select(
        F.col("node").alias("pivot"), F.col("shingles").alias("pivot_set")
    )
    overlap, node_size, pivot_size = (
        F.size(shingles).cast("long")
        for shingles in (
            F.array_intersect("shingles", "pivot_set"),
            "shingles",
            "pivot_set",
        )
    )
    joined = pairs.join(pivot_sets, "pivot").join(shingle_sets, "node")
    return joined.filter(minhash.links(overlap, node_size, pivot_size)).select(
        "node", "pivot", "pivot_reach"
    )


def _classify_bucket_members(pairs: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members, flagging unmatched ones as `stray`.

    A node's leader is the most connected pivot it has an edge to, or else the node itself. A member
    is known to be connected to a pivot if that pivot is its leader or has the same leader.
    """
    best_pivot = F.max(F.struct("pivot_reach", "pivot"))["pivot"]
    leaders = stage(pivot_edges.groupBy("node").agg(best_pivot.alias("leader")))
    joined = pairs.join(leaders, "node", "left").join(
        leaders.toDF("pivot", "above"), "pivot", "left"
    )
    is_connected = F.coalesce("leader", "node").isin(
        F.col("pivot"), F.coalesce("above", "pivot")
    )
    bucket = F.explode("buckets").alias("bucket")
    return joined.select(bucket, "node", "n_shingles", (~is_connected).alias("stray"))


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles so that each unmatched node shares one with every other member of its bucket."""
    is_unmatched = F.col("stray")
    own_block = F.col("own")
    other_block = F.col("other")
    load = F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_MEMBER) / block_size

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.least(load, F.lit(1))).otherwise(0)))

    # A small cluster fills many buckets with the same members, so deduplicate by membership.
    layouts = stage(
        members.groupBy("bucket")
        .agg(
            count_blocks(is_unmatched).alias("stray_blocks"),
            count_blocks(~is_unmatched).alias("tied_blocks"),
            F.bit_xor(F.xxhash64("node", "stray")).alias("membership"),
            F.count("*").alias("size"),
        )
        .filter((F.col("stray_blocks") > 0) & (F.col("size") > 1))
        .dropDuplicates(["membership", "size"])
    )
    unmatched_blocks = F.col("stray_blocks")
    matched_blocks = F.col("tied_blocks")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_unmatched, F.pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(node_hash, matched_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    return (
        members.join(layouts, "bucket")
        .select("*", block_id.alias("own"), F.explode(paired_block_ids).alias("other"))
        .filter((own_block != other_block) | (unmatched_blocks + matched_blocks == 1))
        .select(
            "bucket",
            F.sort_array(F.array(own_block, other_block)).alias("tile"),
            "node",
            "stray",
        )
    )


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Find edges from each unmatched node to tile members outside its current component."""
    nodes = tile["node"].to_numpy()
    is_unmatched = tile["stray"].to_numpy()
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    shingle_sets = tile["shingles"].to_numpy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    components = np.where(is_unmatched, np.arange(len(nodes)), -1)
    unvisited = np.ones(len(nodes), bool)
    edges = []
    for i in np.flatnonzero(is_unmatched):
        unvisited[i] = False
        candidates = np.flatnonzero(unvisited & (components != components[i]))
        estimates = minhash.estimate_many(signatures[i], signatures[candidates])
        candidates = candidates[
            minhash.may_link(estimates, sizes[i], sizes[candidates])
        ]
        if not len(candidates):
            continue
        overlaps = _intersection_sizes(
            shingle_sets[i], shingle_sets[candidates], sizes[candidates]
        )
        matches = candidates[minhash.links(overlaps, sizes[i], sizes[candidates])]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(nodes[i], nodes[j]) for j in matches[first_indices]]
        components[np.isin(components, matched_components)] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])


def _intersection_sizes(
    shingles: np.ndarray, other_sets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the size of the intersection of `shingles` with each of `other_sets`."""
    shingles = np.sort(shingles)
    other_shingles = np.concatenate(other_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
        == other_shingles
    )
    return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)


def _compute_sketch(text: Column, minhash: MinHash) -> Column:
    """Compute the fingerprint, size, packed signature and bucket keys of a text's shingle set."""

    def sketch_batch(texts: list[str]) -> pa.StructArray:
        shingle_sets = minhash.shingle_sets(texts)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        columns = [
            _fingerprints(shingle_sets),
            sizes,
            *map(_to_int64_list_array, minhash.sketch(shingle_sets)),
        ]
        names = ["fingerprint", "n_shingles", "signature", "buckets"]
        return pa.StructArray.from_arrays(columns, names)

    @F.arrow_udf(_SKETCH_SCHEMA)
    def sketch_udf(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_batch(batch) for batch in batch_texts(values)])

    return sketch_udf(text)


def _fingerprints(shingle_sets: Sequence[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
        pa.binary(),
    )


def _to_int64_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
