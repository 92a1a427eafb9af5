"""Tests for benchmark overlap detection against a brute-force reference."""

import random
import re

import pytest

from cartlens.llm import rows as row_helpers
from cartlens.llm.decontamination import (
    ContaminationConfig,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(13))


def benchmark(spark, rows):
    return literal_table(spark, rows, "item_id long, text string")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(doc_id, text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, words(item)) for item_id, item in items):
        ngram_size = min(len(item), 13)
        ngrams = [
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1) if item
        ]
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        is_contaminated,
    )


@pytest.mark.parametrize("windows_per_scan", [1_000_000, 40])
def test_overlap_matches_brute_force_regardless_of_scan_size(spark, windows_per_scan):
    rng = random.Random(0)
    items = [
        (n, generate_text(f"item {n}", size))
        for n, size in enumerate([2, 5, 12, 13, 14, 40, 60])
    ]
    items += [
        (10, items[5][1]),
        items[6],
        (11, "Élan"),
        (12, None),
        (13, "?!"),
        (None, "no id"),
    ]

    def sample_passage():
        item_words = rng.choice(items[:7])[1].split()
        start = rng.choice([0, 0, 1, 20])
        separator = rng.choice([" ", ",\n", "_"])
        return separator.join(item_words[start : start + rng.randint(11, 30)]).upper()

    rows = [
        (
            n,
            f"{sample_passage()} {generate_text(n, rng.randint(0, 400))} {sample_passage()}",
        )
        for n in range(80)
    ]
    rows += [rows[3], (None, rows[4][1]), (5, "No ID"), (90, None), (91, "")]
    rows += [(92, "élan"), (93, "ÉLAN")]
    docs = add_conflicting_columns(
        documents(spark, rows), "words", "start", "n_hit", "window"
    )
    config = ContaminationConfig(windows_per_scan=windows_per_scan)
    result_df = find_contamination(
        docs, add_conflicting_columns(benchmark(spark, items), "words"), config
    )
    assert_rows(
        result_df.drop("spans"),
        [brute_force_contamination(*row, items) for row in rows],
    )


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_drops_only_documents_with_at_least_five_percent_overlap(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(row_helpers, "MOST_BROADCAST_ROWS", most_broadcast)
    clean_rows = [
        (2, f"{BENCHMARK_ITEM} {'w ' * 248}"),
        (1, "the same id"),
        (None, "clean"),
        (3, None),
        (3, None),
    ]
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                (1, f"{BENCHMARK_ITEM} {'w ' * 247}"),
                (None, BENCHMARK_ITEM),
                *clean_rows,
            ],
        )
    )
    filtered_df = drop_contaminated(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    text = f'"Before, {BENCHMARK_ITEM.upper()}. Between!\n{BENCHMARK_ITEM} {BENCHMARK_ITEM}; After.'
    rows = [(1, text), (2, "Clean."), (3, None)]
    docs = add_conflicting_columns(documents(spark, rows), "spans")
    benchmark_df = benchmark(spark, [(1, BENCHMARK_ITEM)])
    assert find_contamination(docs, benchmark_df).orderBy("doc_id").first().spans == [
        (1, 14),
        (15, 41),
    ]
    cleaned_df = remove_benchmark_spans(docs, benchmark_df)
    assert cleaned_df.columns == docs.columns
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, '"Before, Between!\nAfter.'), *rows[1:]],
    )


def test_handles_long_text_with_many_matches(spark):
    docs = documents(spark, [(1, f"{BENCHMARK_ITEM} gap " * 20_000)])
    result = find_contamination(docs, benchmark(spark, [(1, BENCHMARK_ITEM)])).first()
    assert (result.n_words, result.n_hit, len(result.spans)) == (
        280_000,
        260_000,
        20_000,
    )


def test_handles_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert_rows(result_df, [(1, 13, 0, [], False, [])])
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
