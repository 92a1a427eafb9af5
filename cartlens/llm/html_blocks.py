"""Parse an HTML page into text blocks, each with its tag path from the document root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that group other blocks.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# All elements that start a new block of text.
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup legend
    li menu ol p pre summary table th tr ul""".split()
    )
)
# Elements that are skipped because their content is never prose.
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# End tag patterns for raw text elements, whose content is neither prose nor markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# As in a browser, an unclosed construct extends to the end of the page. Parsing therefore accepts
# any input and runs in linear time, which `html.parser` does not guarantee.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+)["']?)?""")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, shared by all elements with the same path.

    Each segment is identified by its tag and its class, id and role attributes, whose words are
    stored in `names`. Containers without names are distinguished by their position.
    """

    parent: "TagPath | None"
    tag: str
    names: frozenset[str] = frozenset()


@dataclass
class Block:
    """The text between two block boundaries, with its count of link text characters."""

    path: TagPath
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the page's visible blocks in document order and all tag paths, parents first.

    Character references are decoded, and whitespace and line breaks collapse to single spaces.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if markup["end"]:
            parser.end_tag(tag)
        elif (tag in _SKIPPED_TAGS or tag in _RAW_TEXT_END_PATTERNS) and markup[
            "attributes"
        ].endswith("/"):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            parser.start_tag(tag, _parse_attributes(markup["attributes"]))
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, list(parser.paths.values())


@dataclass
class _Element:
    tag: str
    path: TagPath
    unread: bool = False
    linked: bool = False
    unnamed_children: Counter = field(default_factory=Counter)


class _BlockParser:
    """Track the stack of open elements and the completed blocks while parsing a page."""

    def __init__(self):
        self.paths: dict[tuple, TagPath] = {(): TagPath(None, "")}
        self.blocks: list[Block] = []
        self._open = [_Element("", self.paths[()])]
        self._open_tags: Counter = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        is_skipped = tag in _SKIPPED_TAGS or (
            tag not in ("html", "body") and _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            self._start_block(tag)
        elif tag == "a":
            self.end_tag("a")
        elif not is_skipped and not self._open[-1].unread:
            return
        parent = self._open[-1]
        path = (
            self._path_of(parent, tag, attributes)
            if tag in _BLOCK_TAGS
            else parent.path
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self._open.append(_Element(tag, path, parent.unread or is_skipped, in_link))
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.unread:
            # Truncate decimal references to eight digits, which is already outside the Unicode
            # range, because thousands of digits would make `unescape` fail.
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text))
            self._pieces.append(text)
            if element.linked:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(self._open[-1].path, text, self._link_chars))
            self._pieces, self._link_chars = [], 0

    def _start_block(self, tag: str) -> None:
        if not self._open[-1].unread or self._open[-1].tag == "p":
            self.end_tag("p")
            self.end_block()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()

    def _close(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS and not element.unread:
            self.end_block()
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _path_of(
        self, parent: _Element, tag: str, attributes: dict[str, str]
    ) -> TagPath:
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        names = frozenset(map(str.lower, _NAME_WORD.findall(raw_names)))
        position = 0
        if tag in CONTAINER_TAGS and not names:
            position = parent.unnamed_children[tag] = parent.unnamed_children[tag] + 1
        path_key = (parent.path, tag, raw_names, position)
        if path_key not in self.paths:
            self.paths[path_key] = TagPath(parent.path, tag, names)
        return self.paths[path_key]


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.lstrip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
