"""Main text extraction from web pages using tag-path ratios.

An article's paragraphs share a few paths from the root, and those paths contain long,
punctuation-heavy text. Based on Wu et al., "Web News Extraction via Path Ratios" (2013):

1. Text length and punctuation are summed per path and combined with their per-block averages.
2. Scores are smoothed over the tree, so a heading or a short list inherits the score of its
   sibling paragraphs, while blocks in other containers get only a fraction.
3. Paths above a threshold relative to the top score are selected as content.

Ratios cannot distinguish a long comment or ad from a short article, so paths that the markup
identifies as boilerplate and paths with high link density are excluded from scoring.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    TagPath,
    parse_blocks,
)
from cartlens.llm.text import sanitize_text
from cartlens.llm.workers import ship_package

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer login masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main text extraction.

    A score is multiplied by `decay` for each container it propagates out of, except within an
    article element. A path is content if its smoothed score is at least `threshold` times the top
    score. A path whose link density exceeds `most_links` is treated as a menu.
    """

    threshold: float = 0.5
    decay: float = 0.3
    most_links: float = 0.6

    def main_text(self, html: str) -> str:
        """Return a page's content blocks in document order, separated by blank lines."""
        blocks, paths = parse_blocks(html)
        totals = _totals(blocks)
        article_paths = _below(paths, {path for path in paths if path.tag == "article"})
        boilerplate_paths = _find_boilerplate_paths(paths, totals)
        scores = {
            path: stats.fused()
            for path, stats in totals.items()
            if path not in boilerplate_paths
            and not self._is_menu(path, stats, path in article_paths)
        }
        smoothed = self._smooth(paths, scores, article_paths)
        min_score = self.threshold * max(smoothed.values(), default=0)
        # A headline is often one container above the article body, so lower its threshold.
        content_paths = {
            path
            for path, score in smoothed.items()
            if score >= min_score * (self.decay if path.tag == "h1" else 1)
        }
        return "\n\n".join(
            block.text for block in blocks if block.path in content_paths
        )

    def _is_menu(self, path: TagPath, stats: "_Totals", in_article: bool) -> bool:
        is_prose = in_article and (path.tag in HEADING_TAGS or path.tag == "p")
        return stats.link_chars > self.most_links * stats.chars and not is_prose

    def _smooth(
        self,
        paths: Sequence[TagPath],
        scores: Mapping[TagPath, float],
        article_paths: set[TagPath],
    ) -> dict[TagPath, float]:
        """Sum all scores at each path, decaying each once per container it propagates out of."""

        def propagated_score(path: TagPath) -> float:
            should_decay = (
                path.tag in CONTAINER_TAGS and path.parent not in article_paths
            )
            return subtree_scores[path] * (self.decay if should_decay else 1)

        subtree_scores = defaultdict(float, scores)
        for path in reversed(paths[1:]):
            subtree_scores[path.parent] += propagated_score(path)
        smoothed = {paths[0]: subtree_scores[paths[0]]}
        for path in paths[1:]:
            smoothed[path] = (
                subtree_scores[path] + smoothed[path.parent] - propagated_score(path)
            )
        return {path: smoothed[path] for path in scores}


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of `pages` (page_id, url, html).

    Each page is parsed in full, however long or badly nested, and independently, so there is no
    shuffle. A null, empty or boilerplate-only page yields an empty string. The score threshold is
    inclusive. Ids and URLs are passed through and may be null or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array((config.main_text(html.as_py()) for html in htmls), pa.string())

    texts = pages.select(
        "page_id", "url", main_text_udf(sanitize_text("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


@dataclass
class _Totals:
    blocks: int = 0
    chars: int = 0
    punctuation: int = 0
    link_chars: int = 0

    def fused(self) -> float:
        """Combine length and punctuation totals and their per-block averages into one score."""
        n_punctuation = self.punctuation + 1
        text_ratio = self.chars / self.blocks
        punctuation_ratio = n_punctuation / self.blocks
        return math.sqrt(self.chars * text_ratio * n_punctuation * punctuation_ratio)


def _totals(blocks: Sequence[Block]) -> dict[TagPath, _Totals]:
    totals: dict[TagPath, _Totals] = defaultdict(_Totals)
    for block in blocks:
        stats = totals[block.path]
        stats.blocks += 1
        stats.chars += len(block.text)
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
        stats.link_chars += block.link_chars
    return dict(totals)


def _find_boilerplate_paths(
    paths: Sequence[TagPath], totals: Mapping[TagPath, _Totals]
) -> set[TagPath]:
    """Return the paths of elements marked as boilerplate, including their descendants.

    A form or a name such as `with-sidebar` can also wrap the whole page. The marker is ignored if
    the element contains the main element, or the headline plus an article or most of the text.
    """
    subtree_chars = defaultdict(
        int, {path: stats.chars for path, stats in totals.items()}
    )
    landmarks = {path: {path.tag} & {"article", "main", "h1"} for path in paths}
    for path in reversed(paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
        landmarks[path.parent] |= landmarks[path]
    content_paths = _below(paths, {path for path in paths if path.tag in _ARTICLE_TAGS})

    def is_boilerplate(path: TagPath) -> bool:
        tags = landmarks[path]
        if path.tag in _BOILERPLATE_TAGS:
            return "main" not in tags
        is_header = path.tag == "header" or "header" in path.names
        if path.tag == "form" or path.names & _BOILERPLATE_NAMES:
            has_most_text = 2 * subtree_chars[path] > subtree_chars[paths[0]]
            return not (
                "main" in tags
                or ("h1" in tags and ("article" in tags or has_most_text))
            )
        in_article = path in content_paths or path.names & {
            "article",
            "entry",
            "post",
            "story",
        }
        return is_header and not in_article and not tags & _ARTICLE_TAGS

    return _below(paths, set(filter(is_boilerplate, paths)))


def _below(paths: Sequence[TagPath], roots: set[TagPath]) -> set[TagPath]:
    """Return `roots` and all their descendant paths."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths
