"""Test quality signals against brute force and rule weights against ground truth."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cartlens.llm.quality import (
    RULES,
    assess_quality,
    drop_low_quality,
    estimate_accuracies,
    text_signals,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents,
    split_words,
    generate_text,
    get_python_plan_nodes,
    add_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_signals_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A\t",
        "\n",
        "\r\n",
        " ",
        "é🙂",
        "#|",
        "\xa0",
        "\x0b",
        " ",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + n % 11], k=n)) for n in range(200)]
    texts += [None, "x " * 5, "x " * 6, "ab c d e f a bc d e f"]
    texts += [generate_text(0, 60_000) * 2, "y " * 200_000]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    result_df = assess_quality(
        add_conflicting_columns(documents(spark, rows), "signals", "votes", "kept")
    )
    assert_rows(
        result_df.select(*BASE_COLUMNS, "base_failed"),
        [brute_force_quality_metrics(*row) for row in rows],
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_additional_signals_match_expected_counts(spark):
    text = 'ÉTÉ is is "so 2024." \r\n\t\nNo  end | жи'
    signals = (
        documents(spark, [(1, text)]).select(text_signals("text")).first()[0].asDict()
    )
    expected = {
        "n_letters": 16,
        "n_capitals": 4,
        "n_letterless_words": 2,
        "n_short_words": 6,
    }
    expected |= {"n_echoed_words": 1, "n_lines": 2, "n_ended_lines": 1}
    assert expected.items() <= signals.items()


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = rng.random(50_000) < 0.7
    is_correct = rng.random((len(y_true), 5)) < accuracies
    votes = np.where(is_correct == y_true[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.6
    )
    class_prior, estimated = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert class_prior == pytest.approx(0.7, abs=0.01)
    assert estimated == pytest.approx(accuracies, abs=0.015)


def test_drops_corrupted_texts_but_tolerates_one_failed_rule(spark):
    # Synthetic, deliberately corrupted text.
    corruptions = [
        lambda words: " | ".join(word for word in words if len(word) > 3),
        lambda words: " ".join(f"{word}###" for word in words),
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(words[:8] * 9),
    ]
    clean_texts = [generate_text(n, 120) for n in range(100)] + [
        generate_text("one line", 120).replace("\n", " ") + " ta"
    ]
    corrupted_texts = [
        corruptions[n % 4](generate_text(n, 120).split()) for n in range(20)
    ]
    docs = add_conflicting_columns(
        documents(spark, enumerate(clean_texts + corrupted_texts)), "signals", "votes"
    )
    assessed = sorted(assess_quality(docs).collect())
    assert [row.kept for row in assessed] == [True] * len(clean_texts) + [False] * len(
        corrupted_texts
    )
    assert assessed[100].votes.sentences == -1

    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and not get_python_plan_nodes(
        filtered_df
    )
    assert_rows(filtered_df.select("doc_id", "text"), enumerate(clean_texts))


def test_clean_corpus_retains_all_rows(spark):
    docs = documents(spark, [(n, generate_text(n, 15 + n)) for n in range(200)])
    assert drop_low_quality(docs).count() == 200


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_raises_when_too_many_rules_to_collect_vote_patterns(spark):
    with pytest.raises(ValueError):
        drop_low_quality(documents(spark, []), RULES * 3)
