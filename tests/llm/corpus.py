"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ke mo ri su na lo pi de ga bu fe".split(),
    "bb": "sch ung ver ach keit ü ge en ß ber ö zw".split(),
    "cc": "жи ло вы ста при ен ко да ру сь чт бы".split(),
}


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate synthetic text with three sentences per line, deterministic for a given seed."""
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 4))))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_col: str = ""
) -> DataFrame:
    """Create a DataFrame with doc_id, text and an optional extra string column."""
    return literal_table(
        spark,
        rows,
        "doc_id long, text string" + (extra_col and f", {extra_col} string"),
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one with a dotted name."""
    return df.select(
        "*", *(F.lit("extra").alias(n) for n in (*names, "key", "row", "odd.name"))
    )


def get_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the names of the physical plan nodes that run in Python rather than the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\w*(?:Python|Pandas|InArrow)\w*", plan)


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for `sql` over the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())
