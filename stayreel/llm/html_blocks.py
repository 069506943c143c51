"""Parse HTML into text blocks and their enclosing elements, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# HTML tags grouped by rendering: block-level, not rendered as text, and void (no content).
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# References this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True, slots=True)
class Element:
    """A block-level element.

    ``names`` holds the tokens of its id, class and role attributes. ``parent`` is the parent's index (-1 for the root).
    """

    tag: str
    names: frozenset[str]
    parent: int


@dataclass(frozen=True, slots=True)
class TextBlock:
    """The text between two block-level tags, with its link character count and the index of its enclosing element."""

    text: str
    link_chars: int
    element: int


@dataclass(frozen=True, slots=True)
class _OpenElement:
    tag: str
    element: int
    is_unseen: bool
    is_link: bool


def parse_blocks(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's block-level elements (parents first) and its visible text blocks in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", frozenset(), -1)]
        self.blocks: list[TextBlock] = []
        self._open = [_OpenElement("", 0, False, False)]
        self._open_by_tag: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (innermost_tag := self.elements[self._open[-1].element].tag) in {
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            }:
                self.handle_endtag(innermost_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            names = _NAME_TOKEN_PATTERN.findall(
                " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
            )
            self.elements.append(
                Element(tag, frozenset(map(str.lower, names)), parent.element)
            )
        element_idx = len(self.elements) - 1 if tag in _BLOCK_TAGS else parent.element
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        is_link = tag == "a" and "href" in attributes
        self._open.append(
            _OpenElement(
                tag,
                element_idx,
                parent.is_unseen or is_hidden,
                parent.is_link or is_link,
            )
        )
        self._open_by_tag[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_by_tag[tag]:
            innermost_tag = self._open[-1].tag
            # A misnested inline end tag, such as </b> or </i>, must not close blocks opened after its start tag.
            if (
                innermost_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _INVISIBLE_TAGS
                and tag != "a"
            ):
                return
            if innermost_tag in _BLOCK_TAGS:
                self._end_block()
            self._open_by_tag[self._open.pop().tag] -= 1
            if innermost_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(
                    text, min(self._link_chars, len(text)), self._open[-1].element
                )
            )
        self._pieces, self._link_chars = [], 0
