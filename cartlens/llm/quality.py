"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule is a labeling function that votes good or bad, or abstains. Rule accuracies are learned
without labels, by expectation-maximisation (EM) over rule agreement across the whole corpus.
Documents are classified by their posterior probability of being good, so a single outlier signal
does not cause a rejection.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName
from cartlens.llm.rows import row_key, drop_rows_by_key
from cartlens.llm.text import WORD_PATTERN, bind, sanitize_text, extract_words
from cartlens.sources.scratch import stage

GOOD, ABSTAIN, BAD = 1, 0, -1

# Documents outside these limits are rejected regardless of the rule votes.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

REPEAT_NGRAM_SIZE = 5

# Vote pattern counts are collected to the driver, so cap the number of possible patterns.
MAX_VOTE_PATTERNS = 1_000_000

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10


@dataclass(frozen=True)
class Rule:
    """A labeling function on the ratio of two `text_signals`. Abstains on a zero denominator."""

    name: str
    part: str
    whole: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column] | None = None

    def vote(self, signals: Column) -> Column:
        """Return `GOOD`, `BAD` or `ABSTAIN` for the given signals."""
        ratio = F.try_divide(signals[self.part], signals[self.whole])
        vote = F.when(self.bad(ratio), BAD)
        return (vote.when(self.good(ratio), GOOD) if self.good else vote).otherwise(
            ABSTAIN
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", bad=lambda r: r > 0.1),
    Rule("word_length", "word_chars", "n_words", bad=lambda r: ~r.between(3, 10)),
    Rule(
        "letters",
        "n_letters",
        "word_chars",
        bad=lambda r: r < 0.75,
        good=lambda r: r > 0.92,
    ),
    Rule("letterless_words", "n_letterless_words", "n_words", bad=lambda r: r > 0.2),
    Rule("shouting", "n_capitals", "n_letters", bad=lambda r: r > 0.5),
    Rule(
        "short_words",
        "n_short_words",
        "n_words",
        bad=lambda r: r < 0.06,
        good=lambda r: r > 0.2,
    ),
    Rule(
        "sentences",
        "n_ended_lines",
        "n_lines",
        bad=lambda r: r < 0.2,
        good=lambda r: r > 0.9,
    ),
    Rule("stutter", "n_echoed_words", "n_words", bad=lambda r: r > 0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", bad=lambda r: r > 0.4),
    Rule("repeated_passages", "n_repeat_words", "n_words", bad=lambda r: r > 0.4),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model: the prior of the good class and each rule's accuracy when it votes."""

    rules: Sequence[Rule]
    good_share: float
    accuracies: Sequence[float]

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a document with these `text_signals` is good."""
        log_odds = F.lit(_log_odds(self.good_share))
        for rule, accuracy in zip(self.rules, self.accuracies, strict=True):
            log_odds += rule.vote(signals) * _log_odds(accuracy)
        return 1 / (1 + F.exp(-log_odds))

    def keeps(self, signals: Column, min_probability: float) -> Column:
        """Return whether the document passes the base checks and meets `min_probability`."""
        return ~_fails_base_checks(signals) & (
            self.probability(signals) >= min_probability
        )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the signals, votes and keep decision for each row of `docs` (doc_id, text).

    Output columns are doc_id, the `text_signals` fields, base_failed (too short or too
    repetitive), kept, quality_probability and the votes struct. Texts are never truncated. A
    null or empty text has no words and fails. The `min_probability` threshold is inclusive.
    IDs are passed through, so they may be null or duplicated; every row contributes to the fit.
    Other columns are ignored, and empty input produces empty output.
    """
    signals_df, model = _compute_signals_and_fit(docs, rules)
    signals = F.col("signals")
    return signals_df.select(
        "key.doc_id",
        "signals.*",
        _fails_base_checks(signals).alias("base_failed"),
        model.keeps(signals, min_probability).alias("kept"),
        model.probability(signals).alias("quality_probability"),
        _apply_rules(signals, rules).alias("votes"),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `assess_quality` keeps, preserving all columns."""
    signals_df, model = _compute_signals_and_fit(docs, rules)
    return drop_rows_by_key(
        docs, signals_df.filter(~model.keeps(F.col("signals"), min_probability))
    )


def fit_quality_model(
    df: DataFrame, signals: Column, rules: Sequence[Rule] = RULES
) -> QualityModel:
    """Estimate the rules' accuracies from the votes on all rows.

    Vote pattern counts are sufficient statistics, so the fit needs only one aggregation.
    """
    if math.prod(3 if rule.good else 2 for rule in rules) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"These rules can vote in more than {MAX_VOTE_PATTERNS} different ways"
        )
    votes = bind(
        signals, lambda bound_signals: _apply_rules(bound_signals, rules)
    ).alias("votes")
    pattern_counts = sorted(df.select(votes).groupBy("votes").count().collect())
    good_share, accuracies = estimate_accuracies(
        np.array([pattern for pattern, _ in pattern_counts], float).reshape(
            -1, len(rules)
        ),
        np.array([count for _, count in pattern_counts], float),
    )
    return QualityModel(tuple(rules), good_share, tuple(accuracies.tolist()))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 1000
) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and each rule's accuracy by EM on vote pattern counts.

    Rule errors are assumed independent. A rule that is worse than chance is ignored, not inverted.
    """
    good_share = 0.5
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ (votes != ABSTAIN) + _PRIOR_VOTES
    for _ in range(max_iter):
        p_good = 1 / (
            1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
        )
        n_correct = (counts * p_good) @ (votes == GOOD) + (counts * (1 - p_good)) @ (
            votes == BAD
        )
        prev_params = np.append(accuracies, good_share)
        accuracies = np.maximum(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes, 0.5
        )
        good_share = float((counts @ p_good + 1) / (counts.sum() + 2))
        if np.abs(np.append(accuracies, good_share) - prev_params).max() < 1e-10:
            break
    return good_share, accuracies


def text_signals(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text. Words are delimited by ASCII whitespace.

    n_words, word_chars      words, and the total code points in them
    n_symbols                characters among # * $ % & | < >
    n_letters, n_capitals    letters of any script, and uppercase letters
    n_letterless_words       words without a letter
    n_short_words            words of one to three letters, a proxy for function words
    n_echoed_words           words equal to the previous word
    n_repeat_words           words covered by 5-grams that occur more than once
    n_lines, n_ended_lines   non-blank lines, and those ending in terminal punctuation
    n_dup_lines              non-blank lines that duplicate an earlier line
    """

    def compute_signals(parts: Column) -> Column:
        residual = parts["rare"]
        words = parts["words"]
        lines = parts["lines"]

        def count_chars(char_class: str) -> Column:
            return F.length(residual) - F.length(
                F.regexp_replace(residual, f"{char_class}+", "")
            )

        def count_matches(items: Column, pattern: str) -> Column:
            return F.size(F.filter(items, lambda item: item.rlike(pattern)))

        word_chars = parts["unspaced"] - count_chars(r"\s")
        line_ends = F.transform(
            lines, lambda line: F.right(F.rtrim(line, whitespace), F.lit(2))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": word_chars - count_chars(r"[^\s\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_letterless_words": F.size(words) - count_matches(words, r"\p{L}"),
            "n_short_words": count_matches(words, r"\A\p{L}{1,3}\z"),
            "n_echoed_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_ended_lines": count_matches(line_ends, r"""[.!?…。！？؟।]["'”’»)]?\z"""),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    sanitized = sanitize_text(text)
    whitespace = F.lit(string.whitespace)
    parts = F.struct(
        extract_words(text).alias("words"),
        F.filter(F.split(sanitized, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.length(F.replace(sanitized, F.lit(" "))).alias("unspaced"),
        # No character-class count needs the most common characters, so strip them once up front.
        F.regexp_replace(sanitized, "[a-z ]+", "").alias("rare"),
    )
    return bind(parts, compute_signals)


def _compute_signals_and_fit(
    docs: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, QualityModel]:
    """Compute signals and fit the model. Signals are expensive, so stage them for reuse."""
    signals_df = stage(
        docs.select(row_key().alias("key"), text_signals("text").alias("signals"))
    )
    return signals_df, fit_quality_model(signals_df, F.col("signals"), rules)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. N-grams are compared by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.reduce(
            gaps,
            F.lit(0),
            lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_NGRAM_SIZE)),
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        starts = bind(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(all_distinct, 0).otherwise(bind(starts, count_covered_words))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), hash_ngram
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, bind(hashes, count_from_hashes)
    ).otherwise(0)


def _fails_base_checks(signals: Column) -> Column:
    is_repetitive = (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * signals["n_words"]
    )
    return (signals["n_words"] < MIN_WORDS) | is_repetitive


def _apply_rules(signals: Column, rules: Sequence[Rule]) -> Column:
    return F.struct(*(rule.vote(signals).alias(rule.name) for rule in rules))


def _log_odds(probability):
    return np.log(probability / (1 - probability))
