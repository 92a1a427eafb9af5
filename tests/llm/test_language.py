"""Tests for language identification on held-out text in synthetic languages."""

import pytest

from cartlens.llm import language
from cartlens.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    get_python_plan_nodes,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    rows += [
        (None, None, "aa"),
        (1, "12", "no letters"),
        (2, "text", None),
        (3, "text", "und"),
    ]
    return fit_language_model(
        add_conflicting_columns(documents(spark, rows, "lang"), "bucket", "count")
    )


def test_identifies_unseen_monolingual_text(model):
    assert model.languages == tuple(SYLLABLES)
    for lang in SYLLABLES:
        predictions = model.identify(
            [generate_text(f"unseen {n}", 3 + n, lang) for n in range(50)]
        )
        assert all(
            result["languages"] == [{"lang": lang, "share": 1}]
            for result in predictions
        )


def test_estimates_language_shares_of_multilingual_text(model):
    text = " ".join(
        [
            generate_text("x", 100, "aa"),
            generate_text("x", 600, "bb"),
            generate_text("x", 300, "cc"),
        ]
    )
    [prediction] = model.identify([text])
    assert [entry["lang"] for entry in prediction["languages"]] == ["bb", "cc", "aa"]
    shares = [entry["share"] for entry in prediction["languages"]]
    assert shares == pytest.approx([0.6, 0.3, 0.1], abs=0.01)
    assert model.identify([generate_text("y", 500), text, "other"])[1] == prediction


def test_ignores_single_foreign_word(model):
    [prediction] = model.identify(
        [f"{generate_text('x', 300)} {generate_text('x', 1, 'cc')}"]
    )
    assert prediction["languages"] == [{"lang": "aa", "share": 1}]


def test_handles_edge_case_rows_and_long_text_with_misleading_prefix(spark, model):
    long_text = f"{generate_text('x', 30_000, 'aa')} {generate_text('x', 90_000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ ́ 🙂"),
        (None, "TAKEMO"),
        *[(4, long_text)] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "lang", "score", "found")
    result_df = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)"
    )
    undetermined = [(doc_id, "und", 0) for doc_id in (1, 2, 3)]
    assert_rows(
        result_df, [*undetermined, (None, "aa", 1), (4, "cc", 0.75), (4, "cc", 0.75)]
    )


def test_filters_out_unknown_scripts_and_non_target_languages(spark, model):
    greek = "αυτό είναι ένα κείμενο σε άλλη γλώσσα"
    [prediction] = model.identify([greek])
    assert prediction["lang_pred"] in SYLLABLES and prediction["score"] == 0
    texts = [generate_text(0, 30), generate_text(0, 30, "bb"), greek, None]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    assert filter_by_language(docs, model).columns == docs.columns
    assert_rows(filter_by_language(docs, model).select("doc_id"), [(0,), (1,)])
    assert_rows(filter_by_language(docs, model, ["bb"]).select("doc_id"), [(1,)])


def test_filters_by_combined_share_of_target_languages(spark, model):
    text = " ".join(
        generate_text("x", n, lang) for n, lang in zip((400, 300, 300), SYLLABLES)
    )
    docs = documents(spark, [(1, text)])
    assert identify_languages(docs, model).first().score < 0.5
    assert filter_by_language(docs, model).count() == 1
    assert filter_by_language(docs, model, ["bb", "cc"]).count() == 1
    assert filter_by_language(docs, model, ["aa"]).isEmpty()
    assert get_python_plan_nodes(filter_by_language(docs, model)) == ["ArrowEvalPython"]


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "takemo", "y"), (2, "takemo", "x")], "lang")
    )
    assert tied_model.identify(["takemo"])[0]["lang_pred"] == "x"


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained = fit_language_model(documents(spark, [], "lang"))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), untrained),
        [(1, "und", 0, [])],
    )


def test_rejects_model_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError):
        fit_language_model(
            documents(spark, [(n, "text", str(n)) for n in range(3)], "lang")
        )
