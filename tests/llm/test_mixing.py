"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens.llm.mixing import MixConfig, mix_sources, plan_mix
from cartlens.llm.rows import with_rank
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import documents, add_conflicting_columns

MIX = MixConfig((5, 2, 1), budget=1.5, most_epochs=2)


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = {"a": 150, "Z": 100, None: 350, "é": 400}
    docs = documents(
        spark, [(0, "w " * size, source) for source, size in sizes.items()], "source"
    )
    # Split 1,500 words 5:2:1:5. Z is capped at 200, a at 300 and null at 700; é gets the rest.
    expected = [("Z", 100, 200), ("a", 150, 300), ("é", 400, 300), (None, 350, 700)]
    assert_rows(plan_mix(docs, MIX).select("source", "source_size", "target"), expected)


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = [int(rng.paretovariate(1.2) * 9) for _ in range(900)]
    rows = [(n, "w " * size, rng.choice("aaaabcde")) for n, size in enumerate(sizes)]
    plan_df = plan_mix(documents(spark, rows, "source"), MIX)
    for _, group in plan_df.toPandas().groupby("source"):
        target = group.target.max()
        expected_epochs = group.target.max() / group["size"].sum()
        assert abs(group.taken.sum() - target) <= group["size"].max()
        assert abs(group.copies.sum() - expected_epochs * len(group)) < 1
        assert (
            set(group.copies)
            <= {math.floor(expected_epochs), math.ceil(expected_epochs)}
            <= {0, 1, 2}
        )
    repartitioned_plan_df = plan_mix(
        documents(spark, rows[::-1], "source").repartition(5), MIX
    )
    assert_rows(repartitioned_plan_df, collect_rows(plan_df))


def test_mix_matches_planned_copy_counts_with_edge_case_rows(spark):
    rows = [(n, "a b c", "web") for n in range(20)] + [(1, "a b c", "web")] * 4
    rows += [
        (None, "x", None),
        (30, None, "web"),
        (31, "", "void"),
        (32, "left out", "other"),
    ]
    rows += [(33, "w " * 300_000, "book")]
    docs = add_conflicting_columns(
        documents(spark, rows, "source"), "size", "copies", "rank", "epoch"
    )
    config = MixConfig(
        {"web": 108, None: 2, "void": 1, "book": 299_965}, budget=1, seed=3
    )
    plan = plan_mix(docs, config).collect()
    sampled_sizes = {
        name: sum(r.taken for r in plan if r.source == name)
        for name in {r[2] for r in rows}
    }
    assert sampled_sizes == {
        "web": 108,
        None: 2,
        "void": 0,
        "other": 0,
        "book": 300_000,
    }

    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == [name for name in docs.columns if name != "epoch"] + [
        "epoch"
    ]
    copy_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    expected = [
        (doc_id, epoch)
        for doc_id, copies in copy_counts.items()
        for epoch in range(copies)
    ]
    assert_rows(mixed_df.select("doc_id", "epoch"), expected)


def test_empty_table_returns_no_rows(spark):
    assert plan_mix(documents(spark, [], "source"), MIX).isEmpty()


def test_ranks_skewed_group_with_ties_across_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(4000).selectExpr("id < 3000 AS hot", "id % 2 AS odd")
    ranked_df = with_rank(skewed_df, F.col("hot"), ["odd"])
    sizes = {True: 3000, False: 1000}
    expected = [
        (is_hot, 2 * n // size, n)
        for is_hot, size in sizes.items()
        for n in range(size)
    ]
    assert_rows(ranked_df, expected)
    assert len(ranked_df.inputFiles()) >= 8


@pytest.mark.parametrize("weights", [(), {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
