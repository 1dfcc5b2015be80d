"""Main text of web pages, chosen by gradient-boosted trees over the nodes of the page.

A page becomes a tree of block elements and text blocks. The trees judge every node by its
tag, the words in its class and id, its depth, its siblings, and the density of text and
links below it. A node is then kept or dropped so that the whole page is most likely, under
the rule that nothing below a dropped element is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerlake.llm.boosting import Trees, boost
from tickerlake.llm.page_layouts import MARK, practice_page
from tickerlake.llm.text import with_kept

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is no text of the page. The head is not among them: its end tag may be left out, and all it can hold is silent or void.
_SILENT = frozenset("script style noscript template iframe svg canvas object title select textarea button".split())
_RAW = frozenset("script style textarea title".split())  # their content holds no tags
_RAW_ENDS = {name: re.compile(f"</{name}", re.I | re.A) for name in _RAW}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "td th time tt u var".split())
# An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}}
_KEEPS = frozenset("ul ol table dl body article section div".split())  # those are not searched beyond
# A button that is never closed ends where one of these begins.
_NEVER_IN_BUTTON = frozenset("article aside blockquote body button dl footer form h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split())
# What the tag and the names of an element say about it. Short words count only as words of their own.
_GROUPS = [re.compile(p) for p in (
    r"\bnav|nav\b|menu|crumb", r"header|masthead|\bbrand|\btop\b|\btopbar", r"footer|\bfoot\b|copyright|\bbottom\b",
    r"sidebar|\ba?side\b|widget|\brelated|recommend", r"\bads?\b|\badvert|banner|sponsor|\bpromo",
    r"cookie|consent|\bnotice|\balert|popup|\bmodal|subscri|newsletter|\blogin|^form", r"\bcomment|\brespon|discuss|disqus|\brepl[iy]",
    r"\bshar(?:e|ing)\b|\bsocial|\bfollow", "article|content|post|entry|story|main", "^#text", "^p ", "^h[1-6] ", "^(?:ul|ol|li|dl|dt|dd) ",
    "^(?:table|tbody|tr) ")]
# The groups that speak against an element.
_AGAINST = (1 << 8) - 1


class Page:
    """Nodes of a page in page order; ``parent`` of the root is -1. Text blocks have a text."""

    def __init__(self, source: str):
        self.tag, self.name, self.parent, self.text, self.linked = ["body"], [""], [-1], [None], [0]
        self._open: list[tuple[str, int]] = [("body", 0)]  # element and the block it is in
        self._opened: Counter[str] = Counter()  # how often each element is open
        self._run: list[str] = []
        self._run_linked = self._links = 0
        self._read(source)

    def _read(self, source: str) -> None:
        at, silent = 0, None
        while True:
            found = _TAG.search(source, at)
            if silent is None:
                self._add(source[at : found.start() if found else len(source)])
            if not found:
                break
            at = found.end()
            close, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if name in _RAW and not close and not (silent and silent[0] == "svg"):  # tags in drawings are never raw
                end = _RAW_ENDS[name].search(source, at)
                at = end.start() if end else len(source)
            if silent is not None and silent[0] == "button" and not close and name in _NEVER_IN_BUTTON:
                silent = None
            if silent is not None:
                depth = silent[1] + (0 if name != silent[0] else -1 if close else 1)
                silent = (silent[0], depth) if depth else None
            elif close:
                self._close(name)
            elif name in _SILENT:
                silent = None if attributes.endswith("/") else (name, 1)
            elif name == "head":
                continue
            elif name in _VOID:
                self._run.append(" ")
                if name == "hr":
                    self._flush()
            else:
                self._start(name, attributes)
        self._flush()

    def _add(self, text: str) -> None:
        if text:
            self._run.append(text)
            if self._links:
                self._run_linked += len(text)

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._run)).split()) if self._run else ""
        if text:
            self._node("#text", "", text, min(self._run_linked, len(text)))
        self._run, self._run_linked = [], 0

    def _node(self, tag: str, name: str, text: str | None = None, linked: int = 0) -> int:
        for column, value in ((self.tag, tag), (self.name, name), (self.parent, self._open[-1][1]), (self.text, text), (self.linked, linked)):
            column.append(value)
        return len(self.tag) - 1

    def _pop(self, count: int) -> None:
        for name, _ in self._open[len(self._open) - count :]:
            self._opened[name] -= 1
            self._links -= name == "a"
            if name not in _INLINE:
                self._flush()
        del self._open[len(self._open) - count :]

    def _start(self, name: str, attributes: str) -> None:
        ends = _ENDS.get(name, set()) if name in _INLINE else _ENDS.get(name, set()) | {"p"}
        for back, (other, _) in enumerate(reversed(self._open), 1) if any(self._opened[e] for e in ends) else ():
            if other in ends:
                self._pop(back)
                break
            if other in _KEEPS:
                break
        self._opened[name] += 1
        if name in _INLINE:
            if name in ("td", "th"):
                self._run.append(" ")
            self._links += name == "a"
            self._open.append((name, self._open[-1][1]))
        else:
            self._flush()
            named = re.sub(r"[\W_]+", " ", " ".join(_NAMED.findall(attributes))).lower() if attributes else ""
            self._open.append((name, self._node(name, named)))

    def _close(self, name: str) -> None:
        if re.fullmatch("h[1-6]", name):  # any heading's end closes a heading
            name = next((n for n, _ in reversed(self._open) if re.fullmatch("h[1-6]", n)), name)
        for back, (other, _) in enumerate(reversed(self._open), 1) if self._opened[name] else ():
            if other == name:
                self._pop(back)
                return


@lru_cache(maxsize=10_000)
def _groups(element: str) -> int:
    return sum(1 << i for i, g in enumerate(_GROUPS) if g.search(element))


def node_features(pages: list[Page]) -> np.ndarray:
    """One row per node of all pages: its groups and those above it, depth, siblings, text and links below."""
    rows: list[tuple] = []
    around: list[np.ndarray] = []
    for page in pages:
        parent, count = page.parent, len(page.tag)
        length = [len(t) if t else 0 for t in page.text]
        words = [t.count(" ") + 1 if t else 0 for t in page.text]
        stops = [t.count(".") + t.count(",") if t else 0 for t in page.text]
        linked, below, blocks = page.linked[:], [1] * count, [int(n > 0) for n in length]
        own = [_groups(f"{t} {n}") for t, n in zip(page.tag, page.name)]
        depth, order, children, above, offset, sofar = [0] * count, [0] * count, [0] * count, [0] * count, [0] * count, 0
        for i in range(1, count):
            p = parent[i]
            depth[i], order[i], above[i], offset[i] = depth[p] + 1, children[p], above[p] | own[p], sofar
            children[p] += 1
            sofar += length[i]
        for i in range(count - 1, 0, -1):
            p = parent[i]
            for column in (length, words, stops, linked, below, blocks):
                column[p] += column[i]
        up = [max(p, 0) for p in parent]
        # The smallest shares of the page's text and text blocks in an element around the node whose names speak against it.
        narrow, few = [1.0] * count, [1.0] * count
        for i in range(1, count):
            p = parent[i]
            against = own[p] & _AGAINST
            narrow[i] = min(narrow[p], length[p] / max(length[0], 1)) if against else narrow[p]
            few[i] = min(few[p], blocks[p] / max(blocks[0], 1)) if against else few[p]
        around.append(np.array([narrow, few]))
        rows += zip(own, above, depth, order, [children[p] for p in up], children, length, words, stops, linked, below, blocks, offset,
                    [length[0]] * count, [length[p] for p in up], [linked[p] for p in up], [blocks[p] for p in up])
    table = np.array(rows, np.int64)
    own, above = table[:, 0], table[:, 1]
    depth, order, siblings, children, length, words, stops, linked, below, blocks, offset, whole, length_up, linked_up, blocks_up = (
        table[:, 2:].T.astype(np.float64))
    some = lambda x: np.maximum(x, 1)
    bits = np.arange(len(_GROUPS))
    numbers = np.stack([
        depth, order, siblings - order, children, np.log1p(length), length / some(whole), offset / some(whole), linked / some(length),
        length / some(blocks), stops / some(words), length_up / some(whole), linked_up / some(length_up), length_up / some(blocks_up),
        np.log1p(below), np.log1p(blocks_up), *np.concatenate(around, axis=1),
    ], axis=1)
    return np.concatenate([numbers, own[:, None] >> bits & 1, above[:, None] >> bits & 1], axis=1).astype(np.float32)


def train(pages: int = 800) -> Trees:
    """Fit on ``pages`` generated practice pages; a node is positive if article text is below it."""
    practice, labels = [], []
    for seed in range(pages):
        page = Page(practice_page(seed))
        own = np.array([bool(t) and MARK in t for t in page.text])
        for i in range(len(own) - 1, 0, -1):
            own[page.parent[i]] |= own[i]
        page.text = [t.replace(MARK, "") if t else t for t in page.text]
        practice.append(page)
        labels.append(own)
    return boost(node_features(practice), np.concatenate(labels).astype(np.float64))


def main_text(page: Page, log_odds: np.ndarray) -> str:
    """The text blocks of the most likely choice of nodes, joined by blank lines."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    # From the leaves up: the best total with the node kept, and the total with all below dropped.
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(len(keep) - 1, 0, -1):
        keep[page.parent[i]] += max(keep[i], drop[i])
        drop[page.parent[i]] += drop[i]
    stays = [True] * len(keep)
    for i in range(1, len(keep)):
        stays[i] = stays[page.parent[i]] and keep[i] > drop[i]
    return "\n\n".join(t for t, s in zip(page.text, stays) if t and s)


def extract(pages: DataFrame, trees: Trees, source: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` and ``text``, the main text of every page; empty if there is none or the page is null."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    keep, schema = with_kept(pages, keep, "text string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                parsed = [Page(s) for s in pc.fill_null(batch.column(source), "").to_pylist()]
                odds = shared.value.log_odds(node_features(parsed))
                ends = np.cumsum([len(p.tag) for p in parsed])
                texts = [main_text(p, o) for p, o in zip(parsed, np.split(odds, ends[:-1]))]
                yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], names=[*keep, "text"])

    return pages.select(*dict.fromkeys([*keep, source])).mapInArrow(apply, schema)
