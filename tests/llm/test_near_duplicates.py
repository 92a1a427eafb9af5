"""Test MinHash signatures, connected components and near-duplicate clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.minhash import MinHash
from cartlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lower_ascii,
    split_words,
    generate_text,
    add_conflicting_columns,
)


def shingles(text):
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets]


def test_hashed_shingles_preserve_set_sizes_and_intersections():
    texts = [
        "",
        " \t",
        "A",
        "a",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a\xa0b",
        "ab",
        "a\0",
        "x " * 9,
    ]
    texts += [
        "a b c d",
        "a b c d e",
        "a b c d e f",
        generate_text(0, 70_000),
        generate_text(0, 69_000),
    ]
    hashed = MinHash().shingle_sets(texts)
    assert [len(hashes) for hashes in hashed] == [len(shingles(text)) for text in texts]
    for (set_a, hashes_a), (set_b, hashes_b) in combinations(
        zip(map(shingles, texts), hashed), 2
    ):
        assert len(np.intersect1d(hashes_a, hashes_b)) == len(set_a & set_b)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased_and_matches_spark(spark, bits):
    minhash = MinHash(bits=bits)
    pairs = [
        (generate_text(n, 200), replace_random_words(generate_text(n, 200), n, n % 60))
        for n in range(240)
    ]
    exact = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    signatures = [minhash.sketch(minhash.shingle_sets(pair))[0] for pair in pairs]
    estimates = [minhash.estimate_many(pair[0], pair[1:])[0] for pair in signatures]
    assert signatures[0].shape == (2, minhash.minima * bits // 64)
    assert abs(np.mean(np.subtract(estimates, exact))) < 0.01
    assert np.std(np.subtract(estimates, exact)) < 0.06

    signatures_df = literal_table(
        spark, [s.tolist() for s in signatures], "a array<long>, b array<long>"
    )
    assert_rows(
        signatures_df.select(minhash.estimate(F.col("a"), F.col("b"))), zip(estimates)
    )


@pytest.mark.parametrize("percent, block_size", [(85, 1000), (80, 7)])
def test_clusters_match_brute_force_with_skewed_buckets(spark, percent, block_size):
    rng = random.Random(percent)
    variants = [generate_text("root", 150)]
    for n in range(150):
        variants.append(
            replace_random_words(rng.choice(variants), n, rng.randint(1, 4))
        )
    shared_prefix_texts = [
        f"{generate_text('passage', 100)} {generate_text(n, rng.randint(3, 25))}"
        for n in range(80)
    ]
    texts = [
        *variants,
        *shared_prefix_texts,
        *[generate_text("copy", 40)] * 100,
        *(generate_text(n, 50) for n in range(30)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(percent / 100), block_size
    )
    assert_rows(result_df, brute_force_near_duplicates(rows, percent))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_numbered_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    long_text = generate_text("long", 100_000)
    rows = [
        (1, make_numbered_text("a", 100)),
        (2, make_numbered_text("a", 85)),
        (3, make_numbered_text("b", 100)),
    ]
    rows += [
        (4, make_numbered_text("b", 84)),
        (5, long_text),
        (6, f"{long_text} {generate_text('end', 30_000)}"),
    ]
    rows += [(7, f"start {long_text}")]
    result_df = find_near_duplicates(documents(spark, rows), MinHash(0.85))
    assert [row.component_id for row in sorted(result_df.collect())] == [
        1,
        1,
        3,
        4,
        5,
        6,
        5,
    ]


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (4, "Two words"),
        (5, "two\tWORDS"),
    ],
    *[(None, "two words"), (None, "alone"), (6, "same id"), (6, "other text")],
]


def test_handles_nulls_blank_texts_and_duplicate_ids(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "node", "kept", "sketch"
    )
    assert_rows(
        find_near_duplicates(docs),
        [
            *[
                (1, 0, 1, True),
                (2, 0, 2, True),
                (3, 0, 3, True),
                (4, 1, 4, True),
                (4, 1, 4, True),
            ],
            *[(5, 1, 4, False), (None, 1, 4, False), (None, 1, None, True)],
            *[(6, 1, 6, True), (6, 1, 6, True)],
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "keeper", "count")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[7:],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(40)] + [(n, 199) for n in range(100, 199)]
    edges += [tuple(rng.sample(range(200, 500), 2)) for _ in range(200)]
    edges_df = literal_table(
        spark, [*edges, *edges[:9], (900, 900), (901, None)], "a long, b long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(connected_components(edges_df), expected.items())
