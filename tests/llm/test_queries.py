"""Test corpus queries on the sample tables against reference SQL, labels and source HTML."""

import html
import re

import pandas as pd
import pytest

from cartlens.llm import queries, queries_sql
from tests.llm.corpus import assert_matches_corpus_sql


def table(sample, name):
    return pd.read_parquet(f"{sample}/{name}.parquet")


@pytest.mark.parametrize(
    "name", ["near_duplicates", "archived_pages", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, sample, name):
    query = getattr(queries, name)
    sql = getattr(queries_sql, name.upper())
    assert_matches_corpus_sql(query(spark, sample), sql, sample)


def test_quality_predictions_match_unseen_labels(spark, sample):
    predictions = (
        queries.document_quality(spark, sample)
        .toPandas()
        .merge(table(sample, "labels"))
    )
    predictions = predictions[~predictions.base_failed]
    assert (predictions.kept == (predictions.quality == 1)).mean() > 0.99


def test_source_mix_allocates_150_percent_of_corpus_size(spark, sample):
    plan = queries.source_mix(spark, sample).toPandas()
    assert plan.groupby("source").target.max().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert plan.taken.sum() == pytest.approx(1.5 * plan["size"].sum(), rel=0.02)
    assert (plan.taken <= 2 * plan["size"]).all()


def test_language_accuracy_on_held_out_documents(spark, sample):
    predictions = (
        queries.document_languages(spark, sample)
        .toPandas()
        .merge(table(sample, "documents"))
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_toxicity_auc_on_held_out_documents(spark, sample):
    predictions = (
        queries.toxicity_scores(spark, sample).toPandas().merge(table(sample, "labels"))
    )
    toxic_scores, clean_scores = (
        predictions.score[predictions.held_out & (predictions.toxic == n)].to_numpy()
        for n in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85


def test_extracted_text_matches_article_element(spark, sample):
    pages = queries.page_texts(spark, sample).toPandas().merge(table(sample, "pages"))
    for page in pages.itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)) for block in article.split("<p>")
        )
        assert page.text == "\n\n".join(
            filter(None, (" ".join(b.split()) for b in blocks))
        )


def test_detects_licenses_only_where_declared(spark, sample):
    results = (
        queries.document_licenses(spark, sample)
        .toPandas()
        .merge(table(sample, "documents"))
    )
    has_license = results.text.str.contains(
        "(?i)rights reserved|(?:licensed|released) under"
    )
    assert has_license.any() and ((results.licenses != "") == has_license).all()
