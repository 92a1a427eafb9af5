"""Test the classifier's held-out accuracy, gradients and thresholds. All insults are made up."""

import random

import numpy as np
import pytest

from cartlens.llm import text_cnn
from cartlens.llm.text_cnn import CnnConfig, TextCnn, fit_noisy_or
from cartlens.llm.toxicity import (
    ToxicityConfig,
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    collect_training_sample,
)
from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

INSULTS = {"aa": ["grumplewick", "snarfhound"], "cc": ["фыркотряс", "хмырзень"]}


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def generate_text_with_phrases(seed, phrases, language="aa"):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(10, 150), language).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    config = CnnConfig(buckets=50, dimensions=3, filters=2)
    model = TextCnn(config)
    y_true = np.array([1, 0, 1])
    model.embeddings[1:] = np.random.default_rng(0).normal(size=(49, 3))
    model.biases += 0.5
    texts = [generate_text(0, 12), generate_text(1, 7), "one"]
    *dense_grads, (buckets, bucket_grads) = model.gradients(
        config.encode(texts), y_true
    )
    embedding_grad = np.zeros_like(model.embeddings)
    embedding_grad[buckets] = bucket_grads

    def compute_perturbed_loss(param, index, step):
        param[index] += step
        scores = model.scores(texts)
        param[index] -= step
        return -np.log(np.where(y_true, scores, 1 - scores)).sum()

    params = [
        model.kernels,
        model.biases,
        model.weights,
        model.intercept,
        model.embeddings,
    ]
    for param, grad in zip(params, map(np.atleast_1d, [*dense_grads, embedding_grad])):
        index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        numerical_grad = (
            compute_perturbed_loss(param, index, 1e-3)
            - compute_perturbed_loss(param, index, -1e-3)
        ) / 2e-3
        assert grad[index] == pytest.approx(numerical_grad, rel=0.02)


def test_wide_filters_learn_word_order(spark):
    config = CnnConfig(buckets=1 << 16, epochs=10)
    y_true = np.arange(2200) % 2
    texts = [
        generate_text_with_phrases(n, ["go away" if is_toxic else "away go"])
        for n, is_toxic in enumerate(y_true)
    ]
    model = TextCnn(config).fit(config.encode(texts[:2000]), y_true[:2000])
    held_out_rows = score_toxicity(
        documents(spark, enumerate(texts[2000:], 2000)), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == y_true[row.doc_id] for row in held_out_rows])
        > 0.95
    )


def test_learns_word_that_is_toxic_only_when_repeated():
    config, y_true = CnnConfig(buckets=1 << 16), np.arange(1400) % 2
    texts = [
        generate_text_with_phrases(n, ["snarfhound"] * (3 if is_toxic else 1))
        for n, is_toxic in enumerate(y_true)
    ]
    texts, y_true = [
        *(generate_text_with_phrases(-n, []) for n in range(600)),
        *texts,
    ], np.pad(y_true, (600, 0))
    model = TextCnn(config).fit(config.encode(texts[:-200]), y_true[:-200])
    assert np.mean((model.scores(texts[-200:]) >= 0.5) == y_true[-200:]) > 0.95


def test_noisy_or_downweights_word_that_only_cooccurs_with_insult():
    config = CnnConfig(stems=())
    texts = (
        ["grumplewick"] * 40
        + ["grumplewick teapot", "snarfhound"] * 5
        + ["ta ke"] * 200
    )
    y_true = np.arange(len(texts)) < 50
    probs = fit_noisy_or(config.encode([*texts, ""]), [*y_true, 1], config.buckets)
    common_prob, rare_prob, cooccurring_prob = probs[
        config.encode(["grumplewick snarfhound teapot"])[0][0, :3]
    ]
    assert common_prob > rare_prob > 3 * cooccurring_prob


@pytest.mark.parametrize("run_windows", [1, 3, 50])
def test_scores_are_independent_of_chunk_size(monkeypatch, run_windows):
    model = TextCnn(CnnConfig(buckets=500))
    model.embeddings[1:] = np.random.default_rng(0).normal(size=(499, 8)) / 5
    texts = ["", "one", generate_text(0, 49), generate_text(1, 400)]
    expected = model.scores(texts)
    monkeypatch.setattr(text_cnn, "_RUN_WINDOWS", run_windows)
    assert model.scores(texts) == pytest.approx(expected, rel=1e-5)


def test_classifies_held_out_and_edge_case_documents(spark):
    rows = []
    for n in range(900):
        lang = ("aa", "cc")[n % 2]
        rows.append(
            (n, generate_text_with_phrases(n, INSULTS[lang] * (n % 5 == 0), lang), lang)
        )
    label_rows = [(n, int(n % 5 == 0)) for n in range(700)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 1),
    ]
    long_text = f"{generate_text(0, 40) * 3000} grumplewick ta snarfhound"
    edge_cases = [(1001, None, "aa"), (1002, "", None), (None, "ta ke", "zz")]
    edge_cases += [(1005, long_text, None)] * 2
    docs = add_conflicting_columns(
        documents(spark, rows + edge_cases, "lang"), "score", "toxic", "draw", "aside"
    )
    results = flag_toxic(
        docs, add_conflicting_columns(labels(spark, label_rows), "text", "lang")
    ).collect()

    assert len(results) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in results
    )
    held_out_rows = [row for row in results if (row.doc_id or 0) >= 700]
    assert all(row.flagged == (row.doc_id % 5 == 0) for row in held_out_rows)
    assert len({row.score for row in held_out_rows if row.doc_id in (1001, 1002)}) == 1


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, [(n, generate_text(n % 150, 20)) for n in range(300)])
    labels_df = labels(spark, [(n, n % 2) for n in range(300)])
    texts = collect_training_sample(docs, labels_df, ToxicityConfig(most_rows=40))[
        "text"
    ].to_pylist()
    assert len(set(texts)) == len(texts) == 40
    byte_limited_sample = collect_training_sample(
        docs.repartition(7), labels_df, ToxicityConfig(most_bytes=2000)
    )
    byte_limited_texts = byte_limited_sample["text"].to_pylist()
    assert (
        1800 < len("".join(byte_limited_texts)) <= 2000
        and byte_limited_texts == texts[: len(byte_limited_texts)]
    )


def test_calibration_selects_best_threshold_nearest_default_per_language(spark):
    scores = {"low": (0.105, 0.305), None: (0.705, 0.905), "wide": (0.1, 0.9)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 3
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    scored_df = literal_table(spark, rows, "lang string, score double, toxic int")
    assert_rows(
        calibrate_thresholds(scored_df, 3), [("low", 0.3), (None, 0.71), ("wide", 0.5)]
    )


def test_handles_empty_labels_and_empty_documents(spark):
    docs = documents(spark, [(1, "grumplewick", "aa")], "lang")
    assert not flag_toxic(docs, labels(spark, [])).first().flagged
    assert flag_toxic(documents(spark, [], "lang"), labels(spark, [(1, 1)])).isEmpty()
