"""Splitting and hashing the words of many texts at once with NumPy, inside a task."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

_CODE_POINTS = 0x110000
# Texts are worked on in groups of about this many characters, so temporaries stay in the cache.
_BATCH_CHARS = 1 << 17
# A longer text is worked on in runs of this many words.
_RUN_WORDS = 1 << 16


@cache
def ascii_lowered() -> np.ndarray:
    """A character table that lower-cases A to Z and separates words at ASCII white space."""
    table = np.arange(_CODE_POINTS, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[ord("\t") : ord("\r") + 1] = SPACE
    return table


@cache
def letters_lowered() -> np.ndarray:
    """A character table that lower-cases letters of any script and separates words at the rest."""
    table = np.full(_CODE_POINTS, SPACE, dtype=np.uint32)
    for char in map(chr, range(_CODE_POINTS)):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers in which every bit affects all others (SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in groups of bounded length. No text is cut."""
    group, chars = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        chars += len(group[-1]) + 1
        if chars >= _BATCH_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


@dataclass(frozen=True)
class Words:
    """Words as ranges of `chars`, which begins and ends with a space."""

    chars: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self) -> Iterator[tuple[slice, "Words"]]:
        """Consecutive runs of a bounded number of words, each with its place among all words."""
        for first in range(0, len(self), _RUN_WORDS):
            place = slice(first, first + _RUN_WORDS)
            starts = self.starts[place]
            ends = self.ends[place]
            offset = starts[0] - 1
            yield place, Words(
                self.chars[offset : ends[-1] + 1], starts - offset, ends - offset
            )

    def hashes(self, stems: Sequence[int] = ()) -> np.ndarray:
        """A row of 64-bit hashes of the words, then a row for their first `stem` characters."""
        hashes = np.empty((1 + len(stems), len(self)), np.uint64)
        for place, run in self.runs():
            spans = np.diff(run.starts, append=len(run.chars))
            positions = np.arange(1, len(run.chars)) - np.repeat(run.starts, spans)
            sums = np.zeros(len(run.chars) + 1, np.uint64)
            np.cumsum(
                splitmix64(((positions + 1) << 32 | run.chars[1:]).view("u8")),
                out=sums[2:],
            )
            ends = [
                run.ends,
                *(np.minimum(run.ends, run.starts + stem) for stem in stems),
            ]
            hashes[:, place] = sums[np.array(ends)] - sums[run.starts]
        return hashes


def split_words(texts: Sequence[str], table: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of all texts under a character table, and how many each text has."""
    joined = " ".join(["", *texts, ""])
    chars = table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
    in_word = chars != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    words = Words(chars, edges[::2], edges[1::2])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return words, np.diff(np.searchsorted(words.starts, text_ends), prepend=0)
