"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over hashed character trigrams, which assigns every word
a likelihood. Expectation-maximisation estimates the share of a document's words in each language,
and a language is reported only if it improves the likelihood by more than a penalty. See Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import sanitize_text
from cartlens.llm.tokens import SPACE, Words, letters_lowered, split_words, batch_texts
from cartlens.llm.workers import ship_package
from cartlens.sources.scratch import stage

UNDETERMINED = "und"

# Capped because the model is broadcast and takes 1 MB per language.
MOST_LANGUAGES = 256
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS

# Smoothing: the probability mass each language reserves for unseen trigrams.
_UNSEEN_MASS = 0.01
# Floor on the relative likelihood, limiting how much a single word can penalize a language.
_LEAST_LIKELIHOOD = 1e-6
_EM_ROUNDS, _REFIT_ROUNDS = 5, 2

_RESULT = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_SHARES = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_ARROW_RESULT = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": _SHARES}
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities: one row per language, plus a final uniform row for unknown ones.

    A document is assigned at most `most_per_document` languages. Each language after the first must
    improve the log-likelihood by `penalty` times the log of the word count.
    """

    languages: Sequence[str]
    log_probabilities: np.ndarray
    penalty: float = 4.0
    most_per_document: int = 4

    def identify(self, texts: Sequence[str]) -> list[dict]:
        """Return each text's primary language, that language's share and all selected languages."""
        results = [
            {"lang_pred": UNDETERMINED, "score": 0.0, "languages": []} for _ in texts
        ]
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if not valid_indices or not self.languages:
            return results
        words, word_counts = split_words(
            [texts[i] for i in valid_indices], letters_lowered()
        )
        likelihoods = self._word_likelihoods(words)
        uniform_shares = np.ones((len(likelihoods), len(word_counts)), np.float32)
        shares, _ = _fit_mixture_weights(
            likelihoods, word_counts, uniform_shares, _EM_ROUNDS
        )
        selected = self._select(likelihoods, word_counts, shares)
        # If only the unknown language is selected, use the best known one from the unrestricted fit.
        known_shares = np.where(selected[:-1].any(axis=0), selected[:-1], shares[:-1])
        labels = [*self.languages, UNDETERMINED]
        for i, top_idx, doc_shares in zip(
            valid_indices, known_shares.argmax(axis=0), selected.T.tolist()
        ):
            ranked = sorted(
                (-share, label) for label, share in zip(labels, doc_shares) if share
            )
            languages = [
                {"lang": label, "share": -neg_share} for neg_share, label in ranked
            ]
            results[i] = {
                "lang_pred": labels[top_idx],
                "score": doc_shares[top_idx],
                "languages": languages,
            }
        return results

    def _word_likelihoods(self, words: Words) -> np.ndarray:
        """Compute each word's likelihood per language, relative to its most likely language."""
        log_probs = np.empty((len(self.log_probabilities), len(words)), np.float32)
        for word_slice, chunk in words.runs():
            trigrams = _hash_trigrams(chunk)
            lengths = chunk.ends - chunk.starts
            offsets = np.cumsum(lengths) - lengths
            for row, trigram_log_probs in zip(log_probs, self.log_probabilities):
                row[word_slice] = np.add.reduceat(
                    trigram_log_probs.take(trigrams), offsets
                )
        return np.exp(
            np.maximum(
                log_probs - log_probs.max(axis=0), np.float32(np.log(_LEAST_LIKELIHOOD))
            )
        )

    def _select(
        self, likelihoods: np.ndarray, word_counts: np.ndarray, shares: np.ndarray
    ) -> np.ndarray:
        """Refit shares on each text's top k languages, choosing k by penalized log-likelihood."""
        top_langs = np.argsort(-shares, axis=0, kind="stable")[: self.most_per_document]
        likelihoods = np.take_along_axis(
            likelihoods, np.repeat(top_langs, word_counts, axis=1), axis=0
        )
        initial_shares = np.take_along_axis(shares, top_langs, axis=0)
        best_shares = np.zeros(initial_shares.shape)
        best_score = np.full(len(word_counts), -np.inf)
        for k in range(1, len(top_langs) + 1):
            refitted, score = _fit_mixture_weights(
                likelihoods[:k], word_counts, initial_shares[:k], _REFIT_ROUNDS
            )
            score -= self.penalty * (k - 1) * np.log1p(word_counts)
            improved = score > best_score
            best_shares[:k, improved], best_score[improved] = (
                refitted[:, improved],
                score[improved],
            )
        selected = np.zeros(shares.shape)
        np.put_along_axis(
            selected, top_langs, best_shares / best_shares.sum(axis=0), axis=0
        )
        return selected


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a trigram model on the full text of every row in `labelled_docs` (text, lang).

    Rows whose lang is null or `und`, or whose text has no letters, are ignored. Duplicate rows are
    counted each time. Raises ValueError if there are more than `MOST_LANGUAGES` languages.
    """
    ship_package(labelled_docs.sparkSession)
    samples = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text("text")
    ).toDF("lang", "text")
    partial_counts = samples.filter(F.col("lang") != UNDETERMINED).mapInArrow(
        _count_trigrams, "lang string, bucket long, count long"
    )
    totals = stage(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    language_rows = totals.select("lang").distinct().take(MOST_LANGUAGES + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"The column lang has more than {MOST_LANGUAGES} values")

    arrow_totals = totals.toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    lang_indices = pc.index_in(
        arrow_totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, arrow_totals["bucket"].to_numpy()] = arrow_totals[
        "count"
    ].to_numpy()
    empirical = counts / counts.sum(axis=1, keepdims=True)
    uniform = np.full(_BUCKETS, 1 / _BUCKETS)
    probabilities = np.vstack(
        [(1 - _UNSEEN_MASS) * empirical + _UNSEEN_MASS * uniform, uniform]
    )
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and languages for each row of `docs` (doc_id, text).

    `languages` lists the selected languages by descending share of the words in the full text, with
    `und` for words that fit no trained language. `lang_pred` is the trained language with the
    largest share, with ties broken by name, and `score` is that share. Null text, text without
    letters, or a model without languages yields `und` and 0. Predictions depend only on the text:
    ids may be null or duplicated, and extra columns are ignored. Empty input returns no rows.
    """
    predictions = docs.select("doc_id", _predict_languages(docs, model).alias("found"))
    return predictions.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows with at least `min_share` of their words in `languages`, preserving all columns.

    `languages` defaults to all trained languages. Their shares are summed, so a text mixing three
    allowed languages is kept even if none has a majority. Null text and text without letters have
    no shares and are dropped. Duplicate rows get the same result, and empty input returns no rows.
    """
    allowed = list(model.languages if languages is None else languages)
    matches = F.filter(
        _predict_languages(docs, model)["languages"], lambda x: x["lang"].isin(allowed)
    )
    total_share = F.reduce(matches["share"], F.lit(0.0), lambda acc, share: acc + share)
    return docs.filter(total_share >= min_share)


def _predict_languages(docs: DataFrame, model: LanguageModel) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        results = [
            result
            for batch in batch_texts(texts)
            for result in broadcast_model.value.identify(batch)
        ]
        return pa.array(results, _ARROW_RESULT)

    return identify(sanitize_text("text"))


def _fit_mixture_weights(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    shares: np.ndarray,
    n_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized expectation-maximisation and return each text's shares and log-likelihood.

    `likelihoods` has one column per word, `shares` has one column per text, and `word_counts` holds
    the number of words in each text.
    """
    offsets = np.cumsum(word_counts) - word_counts
    shares = shares / shares.sum(axis=0)
    weighted = likelihoods * np.repeat(shares, word_counts, axis=1)
    for _ in range(n_iterations if len(shares) > 1 else 0):
        weighted /= weighted.sum(axis=0)
        shares = np.add.reduceat(weighted, offsets, axis=1) / word_counts.astype(
            np.float32
        )
        weighted = likelihoods * np.repeat(shares, word_counts, axis=1)
    return shares, np.add.reduceat(
        np.log(weighted.sum(axis=0)), offsets, dtype=np.float64
    )


def _hash_trigrams(words: Words) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each letter, padding words with spaces."""
    chars, factor = words.chars, np.uint32(0x9E3779B1)
    hashes = ((chars[:-2] * factor ^ chars[1:-1]) * factor ^ chars[2:]) * factor
    return (hashes[chars[1:-1] != SPACE] >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = np.zeros(_BUCKETS, np.int64)
            for texts in batch_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for _, chunk in split_words(texts, letters_lowered())[0].runs():
                    np.add.at(counts, _hash_trigrams(chunk), 1)
            buckets = np.flatnonzero(counts)
            columns = [pa.repeat(lang, len(buckets)), buckets, counts[buckets]]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])
