"""Column expressions for text cleaning and tokenization."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def extract_words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize the text into an array of words. Returns an empty array for null."""
    return F.regexp_extract_all(sanitize_text(text), F.lit(pattern), 0)


def word_count(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in the text. Returns 0 for null."""
    return F.size(extract_words(text, pattern)).cast("long")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `func`.

    Spark re-evaluates an expression inside a lambda for each element, and the optimizer may
    inline a named column there. On a long text that turns one pass into one pass per word.
    """
    return F.transform(F.array(value), func)[0]
