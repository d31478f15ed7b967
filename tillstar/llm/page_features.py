"""DOM node features for the main text extraction model, which learns a weight for each feature."""

import re
from bisect import bisect
from collections.abc import Iterable, Iterator

from tillstar.llm.dom import ROOT, TEXT, Node

# Tag names and `class`, `id` and `role` keywords, grouped by their typical purpose.
_KINDS = {
    "chrome": "aside dialog footer menu nav",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "dl ol ul",
    "item": "dd dt li",
    "prose": "blockquote caption figcaption figure p pre",
    "row": "tbody tfoot thead tr",
    "cell": "td th",
    "box": "address center details div fieldset legend section summary",
}
_HINTS = {
    "aside": "ad ads advert advertisement advertising adverts affiliate alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "crumbs dialog disclaimer discussion feedback foot footer gdpr legal login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popular popup promo rail recommended "
    "related replies reply respond responses search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags teaser toolbar topbar trending widget",
    "main": "article body content entry main post prose story text",
    "top": "head header top",
    "modifier": "has no with without",
}
_NOTICE = re.compile(
    r"©|copyright|all rights reserved|cookies|subscribe|advertisement|sponsored|privacy policy"
    r"|\bcomments\b|leave a reply|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_NOTICE_CHARS = 250
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

KIND_OF_TAG = {tag: kind for kind, tags in _KINDS.items() for tag in tags.split()}
HINT_OF_WORD = {word: hint for hint, words in _HINTS.items() for word in words.split()}
_RUNNING_TEXT = {TEXT, "prose", "item", "row", "cell"}
_HOLDS_TEXT = {TEXT, "h1", "heading", "list", "item", "prose"}


def extract_node_features(
    nodes: list[Node],
) -> tuple[list[tuple[str, ...]], list[float]]:
    """Return each node's feature names and the fraction of page text it directly contains."""
    stats = _PageStats(nodes)
    text_fractions = [len(node.text) / max(stats.chars[0], 1) for node in nodes]
    return [tuple(stats.features(idx)) for idx in range(len(nodes))], text_fractions


class _PageStats:
    """Subtree totals for each node, and its position relative to the page's *core*.

    The core is the container with the most body text of its own. It is only a reference point: the
    model decides whether the core is main content and how far that content extends around it.
    """

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.kinds = [KIND_OF_TAG.get(node.tag, node.tag) for node in nodes]
        self.hints = list(map(_extract_hints, nodes, self.kinds))
        self._recognize_paragraphs()
        self.chars = self._totals(len(node.text) for node in nodes)
        self.linked = self._totals(node.linked_chars for node in nodes)
        self.controls = self._totals(node.controls for node in nodes)
        self.titles = self._totals(kind == "h1" for kind in self.kinds)
        self.notices = self._totals(_count_notice_chars(node.text) for node in nodes)

        self.core = current = self._find_core()
        self.toward_core: dict[int, int] = {}
        while current:
            self.toward_core[nodes[current].parent], current = (
                current,
                nodes[current].parent,
            )
        articles = [
            idx
            for idx in (self.core, *self.toward_core)
            if self.kinds[idx] == "article"
        ]
        self.article = max(articles, default=None)
        self.in_aside = self._within_asides(spared={self.core, *self.toward_core})

    def features(self, idx: int) -> Iterator[str]:
        """Yield a node's feature names. Nodes inside an aside have none and inherit its label."""
        if idx in self.toward_core:
            yield from self._above_core(idx)
        elif "aside" in self.hints[idx] and not (idx == self.core and self.titles[idx]):
            yield from ("set aside", f"core set aside: {idx == self.core}")
        elif idx == self.core:
            yield from self._described(idx, "core")
        elif not self.in_aside[idx]:
            yield from self._off_the_path(idx)

    def _above_core(self, idx: int) -> Iterator[str]:
        """Yield features for an ancestor of the core, unless it adds no text to its child's."""
        child_idx = self.toward_core[idx]
        adds_title = self.titles[idx] and not self.titles[child_idx]
        if self.chars[idx] > self.chars[child_idx]:
            position = "above, first with a title" if adds_title else "above"
            yield from self._described(idx, position)

    def _off_the_path(self, idx: int) -> Iterator[str]:
        node, kind = self.nodes[idx], self.kinds[idx]
        if node.parent in self.toward_core:
            position = "before" if idx < self.core else "after"
            yield from self._described(idx, position)
            yield f"length {bisect((30, 100, 400), self.chars[idx])}"
            if self.article is not None:
                yield f"in the core's article: {node.parent >= self.article}"
            sibling = self.nodes[self.toward_core[node.parent]]
            if (node.attributes.get("class") or 0) == sibling.attributes.get("class"):
                yield "named like the core's branch"
        elif kind in _RUNNING_TEXT:
            yield "running text"
            return
        else:
            yield from self._described(idx, "inside")
        yield from (
            f"links {self._link_level(idx)}",
            f"{kind} in {self.kinds[node.parent]}",
        )
        if kind not in _HOLDS_TEXT:
            yield from ["controls"] * bool(self.controls[idx])
            yield from ["notice"] * (2 * self.notices[idx] > self.chars[idx])

    def _described(self, idx: int, position: str) -> Iterator[str]:
        yield position
        yield f"{position}: {self.kinds[idx]}"
        yield f"{position}: links {self._link_level(idx)}"
        yield from (f"{position}: {hint} hint" for hint in self.hints[idx])
        yield from [f"{position}: title"] * bool(self.titles[idx])

    def _link_level(self, idx: int) -> int:
        return bisect((0.3, 0.7), self.linked[idx] / max(self.chars[idx], 1))

    def _totals(self, node_values: Iterable[int]) -> list[int]:
        totals = list(node_values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.nodes[idx].parent] += totals[idx]
        return totals

    def _recognize_paragraphs(self) -> None:
        """Mark plain wrappers of one text node as prose when next to a title or in an article."""
        subtree_sizes = self._totals(1 for _ in self.nodes)
        title_parents = {
            node.parent for node in self.nodes if node.tag == "h1" and node.parent
        }
        for idx, node in enumerate(self.nodes):
            in_content = node.parent in title_parents or self._announces_text(
                node.parent
            )
            if in_content and subtree_sizes[idx] == 2 and self._is_plain_box(idx):
                self.kinds[idx] = "prose"

    def _announces_text(self, idx: int) -> bool:
        return self.kinds[idx] in ("article", "main") or "main" in self.hints[idx]

    def _is_plain_box(self, idx: int) -> bool:
        return self.kinds[idx] == "box" and not self.hints[idx]

    def _within_asides(self, spared: set[int]) -> list[bool]:
        in_aside = [False]
        for idx, node in enumerate(self.nodes[1:], 1):
            is_aside = "aside" in self.hints[idx] and idx not in spared
            in_aside.append(is_aside or in_aside[node.parent])
        return in_aside

    def _find_core(self) -> int:
        """Return the index of the container with the highest weighted text length.

        Text is boosted inside an article or next to the title, and heavily penalized in an aside.
        """
        in_aside = self._within_asides(
            spared={idx for idx, n_titles in enumerate(self.titles) if n_titles}
        )
        containers, boosts = [0], [1]
        scores = [0.0] * len(self.nodes)
        for idx, node in enumerate(self.nodes[1:], 1):
            kind = self.kinds[idx]
            boost = 4 if self._announces_text(idx) else 1
            boost = 1_000 if kind == "article" and self.titles[idx] else boost
            boosts.append(max(boosts[node.parent], boost))
            containers.append(containers[node.parent] if kind in _HOLDS_TEXT else idx)
            is_header = (
                self.kinds[containers[-1]] == "header"
                or "top" in self.hints[containers[-1]]
            )
            weight = 0.1 if is_header else 12 if self.titles[containers[-1]] else 1
            weight *= 1e-6 if in_aside[idx] else boosts[-1]
            scores[containers[-1]] += weight * (
                len(node.text) - 0.99 * node.linked_chars
            )
        for idx, node in enumerate(self.nodes):
            # Individually wrapped paragraphs also count toward their shared parent container.
            if self._is_plain_box(idx) and not self.titles[idx]:
                scores[containers[node.parent]] += 0.6 * scores[idx]
        return max(range(len(scores)), key=scores.__getitem__)


def _extract_hints(node: Node, kind: str) -> list[str]:
    """Return the content hints implied by an element's tag and attributes."""
    hints = {"aside"} if kind == "chrome" else set()
    if (attributes := node.attributes) and kind != ROOT:
        for name in ("class", "id", "role", "itemprop"):
            for value in (attributes.get(name) or "").split():
                value_hints = {
                    HINT_OF_WORD.get(word.lower()) for word in _NAME_WORD.findall(value)
                }
                hints |= set() if "modifier" in value_hints else value_hints
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE.search(attributes.get("style") or ""):
            hints.add("aside")
    return ["aside"] if "aside" in hints else sorted(hints - {None})


def _count_notice_chars(text: str) -> int:
    return len(text) if len(text) <= _NOTICE_CHARS and _NOTICE.search(text) else 0
