"""Detect and remove benchmark passages in training documents, using only built-in Spark functions.

Hashes of the benchmark's word n-grams are broadcast and probed at every word position during the
document scan. The scan emits only candidate matches, which are verified against the actual n-grams.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.rows import pack_rows, row_key, drop_rows_by_key
from cartlens.llm.text import (
    bind,
    lower_ascii,
    sanitize_text,
    word_count,
    extract_words,
)
from cartlens.operators.frames import union_all
from cartlens.sources.scratch import stage

# Any non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# The full n-gram is hashed only where a prefix of this many words matches.
_PREFIX_WORDS = 4


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for n-gram contamination detection.

    An n-gram is `window_words` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document word is *matched* if it falls within an occurrence of an n-gram. A document
    is contaminated if it has matched words and they make up at least `least_percent` of its words.

    At most roughly `windows_per_scan` hashes are broadcast per scan. A larger benchmark is split
    into batches and the documents are scanned once per batch, which does not affect the result.
    """

    window_words: int = 13
    least_percent: int = 5
    windows_per_scan: int = 4_000_000

    def holds(self, n_hit: Column, n_words: Column) -> Column:
        """Return whether `n_hit` matches in `n_words` words meet the contamination threshold."""
        return (n_hit > 0) & (100 * n_hit >= self.least_percent * n_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Check `docs` (doc_id, text) against `benchmark` (item_id, text) for n-gram overlap.

    Returns one row per row of `docs` with doc_id, n_words, n_hit, item_ids (sorted), contaminated
    and spans, the ranges of matched words as zero-based `start` and exclusive `end`. Matching
    ignores ASCII case and punctuation, and neither side is truncated.

    Null or empty text has no words. Duplicate documents each get the same result, and doc_id may be
    null. Duplicate items count once; an item with a null id still matches but is not listed. Extra
    columns are ignored. An empty benchmark matches nothing, and empty `docs` returns no rows.
    """
    word_counts = docs.select(
        row_key().alias("key"), word_count("text", WORD_PATTERN).alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    matches = _find_matches(docs, benchmark, config).drop("n_words")
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        config.holds(n_hit, F.col("n_words")).alias("contaminated"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    matches = _find_matches(docs, benchmark, config)
    return drop_rows_by_key(
        docs, matches.filter(config.holds(F.col("n_hit"), F.col("n_words")))
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping every row.

    Texts without matches, including nulls, and all other columns are unchanged.
    """

    def join_unmatched_tokens(tokens: Column) -> Column:
        matched = F.flatten(
            F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1))
        )
        unmatched = F.array_except(F.sequence(F.lit(0), F.size(tokens) - 1), matched)
        return F.array_join(
            F.transform(unmatched, lambda position: tokens[position]), ""
        )

    text = sanitize_text("row.text")
    prefix = F.regexp_extract(text, rf"\A[{_SEPARATORS}]*", 0)
    redacted = F.concat(
        prefix,
        bind(
            extract_words(text, f"{WORD_PATTERN}[{_SEPARATORS}]*"),
            join_unmatched_tokens,
        ),
    )
    cleaned = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redacted)
    joined = pack_rows(docs).join(_find_matches(docs, benchmark, config), "key", "left")
    return joined.select(F.col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Materialize the documents with verified matches: key, n_words, n_hit, item_ids and spans."""
    ngrams = stage(_build_benchmark_ngrams(benchmark, config.window_words))
    ngram_count, min_length = ngrams.agg(F.count("*"), F.min(F.size("window"))).first()
    prefix_len = min(min_length or _PREFIX_WORDS, _PREFIX_WORDS)
    n_batches = max(1, math.ceil(ngram_count / config.windows_per_scan))
    batch_id = F.pmod(F.xxhash64("window"), F.lit(n_batches))
    candidates = union_all(
        _scan(docs, ngrams.filter(batch_id == i), prefix_len) for i in range(n_batches)
    )

    occurrence = F.struct(
        "start", (F.col("start") + F.size("window") - 1).alias("last")
    )
    positions = F.transform(
        "occurrences", lambda span: F.sequence(span["start"], span["last"])
    )
    return stage(
        candidates.join(ngrams, "window")
        .groupBy("key", "n_words")
        .agg(
            F.collect_set(occurrence).alias("occurrences"),
            F.collect_set("items").alias("items"),
        )
        .withColumn("hit", F.sort_array(F.array_distinct(F.flatten(positions))))
        .select(
            "key",
            "n_words",
            F.size("hit").cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("item_ids"),
            bind(F.col("hit"), _positions_to_ranges).alias("spans"),
        )
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram as an array of words, with the ids of the items containing it."""
    items = benchmark.select("item_id", _normalized_words().alias("words"))
    start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1)))
    )
    return (
        items.select("*", start.alias("start"))
        .groupBy(F.slice("words", F.col("start"), ngram_size).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .filter(F.size("window") > 0)
    )


def _scan(docs: DataFrame, ngrams: DataFrame, prefix_len: int) -> DataFrame:
    """Find candidate document positions whose n-gram hash matches a benchmark n-gram.

    Both joins are broadcast joins, so the exploded per-word rows stay within whole-stage codegen.
    """

    def hash_prefix(words_col: str, start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words_col, start + offset) for offset in range(prefix_len))
        )

    prefixes = ngrams.select(
        hash_prefix("window", F.lit(0)).alias("lead"), F.size("window").alias("n")
    )
    hashes = ngrams.select(F.xxhash64("window").alias("hash"))
    ngram = F.slice("words", F.col("start") + 1, F.col("n"))
    # Use posexplode_outer so the optimizer does not add a non-empty filter that retokenizes the text.
    tokens = docs.select(
        row_key().alias("key"), _normalized_words().alias("words")
    ).select("*", F.posexplode_outer("words").alias("start", "word"))
    n_words = F.size("words").cast("long").alias("n_words")
    return (
        tokens.withColumn("lead", hash_prefix("words", F.col("start")))
        .join(F.broadcast(prefixes.distinct()), "lead")
        .select("key", n_words, "start", ngram.alias("window"))
        .join(F.broadcast(hashes), F.xxhash64("window") == F.col("hash"), "left_semi")
    )


def _normalized_words() -> Column:
    return extract_words(lower_ascii(sanitize_text("text")), WORD_PATTERN)


def _positions_to_ranges(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
