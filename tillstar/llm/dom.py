"""HTML parsing into a simplified DOM tree of block elements and text nodes.

Inline elements are merged into the surrounding text. Unclosed and unmatched tags are repaired much
as in browsers, and non-content elements such as scripts and styles are dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
ROOT = "#page"

# HTML tag names grouped by layout role.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Deeper elements become siblings instead of children, as they do in browsers. No text is lost.
MAX_DEPTH = 256

# HTMLParser can raise on marked sections and on character references with thousands of digits.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Node:
    """An element or text node. `parent` is an index into the node list, or -1 for the root."""

    tag: str
    parent: int
    depth: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    linked_chars: int = 0
    controls: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, with parents before their children."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("�", _MARKED_SECTION.sub("<! [", html)))
    builder.close()
    builder.end_text()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(ROOT, -1, 0)]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = False
        self._unseen: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen and tag != "body":
            if tag in NON_CONTENT_TAGS or tag in BLOCK_TAGS:
                self._unseen.append(tag)
            return
        self._unseen = [tag] if tag in NON_CONTENT_TAGS else []
        if tag in BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag in BREAK_TAGS:
            self._pieces.append(" ")
        elif tag in CONTROL_TAGS:
            self.nodes[self._open[-1]].controls += 1
        elif tag == "body":
            self.nodes[0].attributes |= dict(attrs)
        elif tag == "a":
            self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        while self._unseen and (tag in NON_CONTENT_TAGS or tag in BLOCK_TAGS):
            if self._unseen.pop() == tag:
                return
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self.end_text()
            while self._open_tags[tag] and self._close_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._in_link else 0

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add(TEXT, text=text, linked_chars=min(self._linked_chars, len(text)))
        self._pieces, self._linked_chars = [], 0

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_text()
        while (
            current_tag := self.nodes[self._open[-1]].tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_block()
        self._add(tag, attributes=attributes)
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_block(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _add(self, tag: str, **node_fields) -> None:
        depth = min(len(self._open), MAX_DEPTH)
        self.nodes.append(Node(tag, self._open[depth - 1], depth, **node_fields))
