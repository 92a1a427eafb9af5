"""License detection using conditional compression.

A block of text compresses best when the matching license template is the compression dictionary.
This ranks all templates cheaply and tolerates rewrapping and small edits. The top candidates are
then aligned with the block word by word to confirm the license and report wording differences.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import Match, SequenceMatcher
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartlens.llm.license_texts import LICENSE_KEYWORD_PATTERN, TEMPLATES, Template
from cartlens.llm.text import sanitize_text
from cartlens.llm.workers import ship_package

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_NEGATIONS = frozenset(("not", "never"))

# Each keyword match yields two blocks: one that fits the longest template, and one with this much
# context on each side, so that a one-line notice is not outranked by a long license next to it.
_LINE_CHARS = 100
# Added to each template's maximum saving, so that bytes saved by chance do not favor short ones.
_NOISE_BYTES = 16
# Matches more than this many words apart are not part of the same license notice.
_MAX_GAP_WORDS = 12

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes_saved": pa.int64(),
        "similarity": pa.float64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """License templates and matching thresholds.

    Blocks are the text around matches of the `cues` regex, which must match part of every template.
    The top `finalists` templates by compression score are aligned with each block. A template is
    confirmed if its bracketed phrases are intact, no negation directly precedes it, and matching
    words make up at least `least_similarity` of all words on both sides.
    """

    templates: Sequence[Template] = TEMPLATES
    cues: str = LICENSE_KEYWORD_PATTERN
    finalists: int = 8
    least_similarity: float = 0.8


def scan_licenses(
    docs: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return doc_id, licenses (sorted ids) and findings for each row of `docs` (doc_id, text).

    Each finding has the license, its zero-based start and exclusive end in code points, the bytes
    saved by its template, the similarity, and the passages `missing` from or `added` to the
    template. Texts are scanned without truncation or a shuffle. A null or empty text has no
    findings. Ties between templates are broken by compression score, then by template order. Ids
    are passed through and may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def scan_udf(texts: pa.Array) -> pa.Array:
        scanner = LicenseScanner(config)
        return pa.array(
            (scanner.find(text.as_py()) for text in texts), pa.list_(_FINDING_TYPE)
        )

    # Most texts have no license keyword, so avoid sending them to the Python worker.
    candidate_text = F.when(
        sanitize_text("text").rlike(config.cues), sanitize_text("text")
    ).otherwise("")
    scanned = docs.select("doc_id", scan_udf(candidate_text).alias("findings"))
    licenses = F.sort_array(F.array_distinct("findings.license")).alias("licenses")
    return scanned.select("doc_id", licenses, "findings")


class LicenseScanner:
    """License matcher with one compressor per template, for use within a single task."""

    def __init__(self, config: LicenseScanConfig = LicenseScanConfig()):
        self._scan = config
        self._cues = re.compile(config.cues)
        self._plain = _build_compressor(None)
        self._wordings = [_Wording(template) for template in config.templates]
        max_template_chars = max(
            (len(template.wording) for template in config.templates), default=0
        )
        self._reaches = (_LINE_CHARS, 2 * max_template_chars)
        # Cache by block: a text that repeats a notice thousands of times has few distinct blocks.
        self._statements = lru_cache(256)(lambda block: list(self._confirm(block)))

    def find(self, text: str) -> list[dict]:
        """Return the non-overlapping findings in a text, ordered by position."""
        findings, last_end, search_pos = [], 0, 0
        while keyword := self._cues.search(text, search_pos):
            search_pos = keyword.end()
            block_spans = [
                (max(keyword.start() - n, last_end), keyword.end() + n)
                for n in self._reaches
            ]
            confirmed = [
                (
                    score,
                    finding
                    | {
                        "start": start + finding["start"],
                        "end": start + finding["end"],
                    },
                )
                for start, end in block_spans
                for score, finding in self._statements(text[start:end])
                if start + finding["start"] < keyword.end()
                and keyword.start() < start + finding["end"]
            ]
            if confirmed:
                findings.append(max(confirmed, key=lambda candidate: candidate[0])[1])
                last_end = findings[-1]["end"]
                search_pos = max(search_pos, last_end)
        return findings

    def _confirm(self, block: str) -> Iterator[tuple[float, dict]]:
        """Yield (score, finding) for each confirmed match of the block's top templates."""
        tokens = list(_WORD.finditer(block))
        words = [_normalize_word(token[0]) for token in tokens]
        for bytes_saved, wording in self._finalists(" ".join(words).encode()):
            for alignment in wording.align(words):
                if alignment.similarity >= self._scan.least_similarity:
                    finding = {
                        "license": wording.license,
                        "start": tokens[alignment.first].start(),
                        "end": tokens[alignment.end - 1].end(),
                        "bytes_saved": bytes_saved,
                        "similarity": alignment.similarity,
                        "missing": alignment.missing,
                        "added": alignment.added,
                    }
                    yield alignment.shared * alignment.similarity, finding

    def _finalists(self, block: bytes) -> list[tuple[int, "_Wording"]]:
        """Return the top templates by bytes saved, normalized by the saving on their own text."""
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - len(w.compressor.compress(block)), w)
            for w in self._wordings
        ]
        savings.sort(key=lambda pair: -pair[0] / pair[1].full_saving)
        return savings[: self._scan.finalists]


@dataclass(frozen=True)
class _Alignment:
    first: int
    end: int
    shared: int
    similarity: float
    missing: list[str]
    added: list[str]


class _Wording:
    """A tokenized template with its required phrase ranges and dictionary compressor."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words: list[str] = []
        self.required: list[range] = []
        for i, segment in enumerate(re.split(r"[\[\]]", template.wording)):
            start = len(self.words)
            self.words += map(_normalize_word, _WORD.findall(segment))
            if i % 2:
                self.required.append(range(start, len(self.words)))
        encoded = " ".join(["", *self.words, ""]).encode()
        # The compressor does not index a dictionary's last eight bytes.
        self.compressor = _build_compressor(encoded + bytes(8))
        bytes_saved = len(_build_compressor(None).compress(encoded)) - len(
            self.compressor.compress(encoded)
        )
        self.full_saving = max(bytes_saved, 0) + _NOISE_BYTES

    def align(self, words: list[str]) -> Iterator[_Alignment]:
        """Yield alignments that contain all required phrases and are not negated."""
        anchor = self.required[-1] if self.required else range(0)
        phrase = self.words[anchor.start : anchor.stop]
        margin = len(self.words) // 2 + 1
        positions = [
            i for i in range(len(words)) if words[i : i + len(phrase)] == phrase
        ]
        for pos in positions if phrase else [None]:
            start = 0 if pos is None else max(pos - anchor.start - margin, 0)
            end = None if pos is None else pos - anchor.start + len(self.words) + margin
            matcher = SequenceMatcher(
                None, self.words, words[start:end], autojunk=False
            )
            matches = [
                Match(a, b + start, n) for a, b, n in matcher.get_matching_blocks() if n
            ]
            matches = _find_densest_run(matches)
            if matches and self._is_stated(matches, words):
                yield self._differences(matches, words)

    def _is_stated(self, matches: list[Match], words: list[str]) -> bool:
        template_start = matches[0].b - matches[0].a
        return _NEGATIONS.isdisjoint(
            words[max(template_start - 1, 0) : matches[0].b]
        ) and all(
            any(m.a <= phrase.start and phrase.stop <= m.a + m.size for m in matches)
            for phrase in self.required
        )

    def _differences(self, matches: list[Match], words: list[str]) -> _Alignment:
        start = matches[0].b
        end = matches[-1].b + matches[-1].size
        gaps = list(
            pairwise([Match(0, start, 0), *matches, Match(len(self.words), end, 0)])
        )
        missing = [
            " ".join(self.words[prev.a + prev.size : curr.a]) for prev, curr in gaps
        ]
        added = [" ".join(words[prev.b + prev.size : curr.b]) for prev, curr in gaps]
        n_matched = sum(match.size for match in matches)
        similarity = 2 * n_matched / (len(self.words) + end - start)
        differences = list(filter(None, missing)), list(filter(None, added))
        return _Alignment(start, end, n_matched, similarity, *differences)


def _find_densest_run(matches: list[Match]) -> list[Match]:
    """Return the run of nearby matches with the most words, dropping distant spurious matches."""
    runs = [matches[:1]]
    for prev, match in pairwise(matches):
        gap = match.b - prev.b - prev.size
        if gap > _MAX_GAP_WORDS and gap > min(prev.size, match.size):
            runs.append([])
        runs[-1].append(match)
    return max(runs, key=lambda run: sum(match.size for match in run))


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _SPELLINGS.get(word, word)


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    zstd_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=3, dict_data=zstd_dict)
