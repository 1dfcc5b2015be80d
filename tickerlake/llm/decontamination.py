"""Passages of test items in training documents, found with a suffix automaton and cut out.

The items' words are put into a generalised suffix automaton, which knows every run of words
that any item contains. Documents are streamed through it word by word; its state gives the
longest match that ends at each word. Where that reaches ``window`` words, these words are
hit, and the state names the items. Items with fewer words count where they occur whole.

Most words of a document need no look at the automaton: a match is a chain of pairs of
neighbouring words that the items have as well, and only chains that are long enough are
streamed.

An automaton takes some hundred bytes for each word of its items and is sent to every task.
So items with more than ``part_words`` words in all are dealt out to several automata, and
the documents pass one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.text import Words, blocks, with_kept, words
from tickerlake.session import checkpoint_root

WINDOW = 10
PART_WORDS = 200_000

_BYTES = np.arange(256)
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = (_BYTES < 48) | ((_BYTES > 57) & (_BYTES < 65)) | ((_BYTES > 90) & (_BYTES < 97)) | ((_BYTES > 122) & (_BYTES < 128))


class Automaton:
    """Every run of words in the items. A state stands for runs that end at the same places.

    ``length`` is a state's longest run, and ``link`` leads to the state of its longest
    shorter ones; state 0 is the empty run.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        for _, item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        # The state on the way to the root that holds the last `window` words, if there are as many.
        self.full = [0] * len(self.length)
        for state in order:
            up = self.link[state]
            self.full[state] = self.full[up] if self.length[up] >= window else state if self.length[state] >= window else 0
        self.items: dict[int, set[str]] = {}
        for name, item in items:
            state = 0
            for at, word in enumerate(item, 1):
                state = self.next[state][word]
                if at >= window or at == len(item):
                    self.items.setdefault(self.full[state] or state, set()).update([name] if name is not None else [])
        # The nearest state on the way to the root that is a whole item shorter than a window.
        self.short = [0] * len(self.length)
        for state in order:
            whole = state in self.items and self.length[state] < window
            self.short[state] = state if whole else self.short[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _alone(self, state: int, word: int) -> int:
        """The state of ``state``'s longest run with ``word`` after it, split off a state of longer runs where needed."""
        shared = self.next[state][word]
        if self.length[shared] == self.length[state] + 1:
            return shared
        own = self._state(self.length[state] + 1, self.link[shared], dict(self.next[shared]))
        self.link[shared] = own
        while state >= 0 and self.next[state].get(word) == shared:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._alone(state, word)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._alone(state, word)
        return new

    def matches(self, run: list[int]) -> Iterator[tuple[int, int]]:
        """For every word of a run, the length of the longest match that ends there, and its state."""
        state = matched = 0
        for word in run:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield matched, state


class Index:
    """An automaton over word numbers, with the words and the pairs of neighbours that its items have."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        found = [words(block, _BETWEEN).hashes for _, text in items for block in blocks(pa.array([text]))]
        self.window = window
        self.words = np.unique(np.concatenate([np.empty(0, np.uint64), *found]))
        numbered = [np.searchsorted(self.words, f) for f in found]
        self.pairs = np.unique(np.concatenate([np.empty(0, np.int64), *(f[:-1] * len(self.words) + f[1:] for f in numbered)]))
        self.shortest = min([window, *(len(f) for f in found if len(f))])
        self.automaton = Automaton([(name, f.tolist()) for (name, _), f in zip(items, numbered)], window)

    def runs(self, found: Words) -> Iterator[tuple[int, list[int]]]:
        """Where chains of known pairs begin and the numbers of their words, if they are as long as the shortest window."""
        if not len(self.words) or not len(found.hashes):
            return
        number = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
        known = self.words[number] == found.hashes
        pair = number[:-1] * len(self.words) + number[1:]
        chained = known[:-1] & known[1:]
        if len(self.pairs):
            chained &= self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        else:
            chained[:] = False
        inner = found.begin[1:-1]
        chained[inner[(inner > 0) & (inner < len(known))] - 1] = False
        first = np.flatnonzero(known & np.concatenate([[True], ~chained]))
        last = np.flatnonzero(known & np.concatenate([~chained, [True]])) + 1
        for start, end in zip(first, last):
            if end - start >= self.shortest:
                yield int(start), number[start:end].tolist()

    def scan(self, found: Words, hit: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Mark the words that are hit; the longest match of each text, and the items by text."""
        longest, items = np.zeros(len(found.begin) - 1, np.int64), {}
        auto = self.automaton
        for start, run in self.runs(found):
            at = int(np.searchsorted(found.begin, start, "right")) - 1
            for end, (matched, state) in enumerate(auto.matches(run), start + 1):
                longest[at] = max(longest[at], matched)
                if matched >= self.window:
                    hit[end - self.window : end] = True
                    items.setdefault(at, set()).update(auto.items.get(auto.full[state], ()))
                short = auto.short[state]
                while short:
                    if auto.length[short] <= matched:
                        hit[end - auto.length[short] : end] = True
                        items.setdefault(at, set()).update(auto.items[short])
                    short = auto.short[auto.link[short]]
        return longest, items


def _cut(data: np.ndarray, first: int, last: int, found: Words, hit: np.ndarray, words_from: int, words_to: int) -> bytes:
    """A text without its hit words and what separates them from the next word."""
    solid = np.ones(last - first, bool)
    for word in np.flatnonzero(hit[words_from:words_to]) + words_from:
        following = found.starts[word + 1] if word + 1 < words_to else last
        solid[found.starts[word] - first : following - first] = False
    return data[first:last][solid].tobytes()


def find_items(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = (), text: str = "text", item: str = "item_id",
               item_text: str = "text", window: int = WINDOW, part_words: int = PART_WORDS) -> DataFrame:
    """``keep``, ``n_words``, ``n_hit``, ``longest`` (words of the longest match), ``items`` (ids as sorted strings) and
    ``rest`` (the text without the words that are hit; null if none is) for every row.

    A word is hit inside any run of ``window`` words that an item has too, or inside a whole item of fewer words. Words are
    compared without regard to ASCII capitals, and all characters between them are alike. Null and empty texts have no
    words, and such items occur nowhere. Items that share an id count once; those without one hit words but are not named.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).cast("string").alias("name"), F.col(item_text).alias("text"))
    items = items.distinct()
    # No text has more words than half its bytes.
    parts = -(-((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2) // part_words) or 1
    keep, schema = with_kept(docs, keep, "n_words long, n_hit long, longest long, items array<string>, rest string")
    rows = docs.select(*keep, F.col(text).alias("seen"), F.lit(0).cast("long").alias("longest"),
                       F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("hits"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(Index([(r["name"], r["text"]) for r in own], window))
        if part == parts - 1:
            return rows.mapInArrow(_scanner(index, keep, False), schema)
        checkpoint_root(docs.sparkSession)
        found = rows.mapInArrow(_scanner(index, keep, True), StructType([*schema, *StructType.fromDDL("seen string, hits array<long>")]))
        rows = found.select(*keep, "seen", "longest", "items", "hits").checkpoint()


def _scanner(shared, keep: list[str], goes_on: bool):
    """The Arrow step of one automaton. If another one follows, texts and hits go on to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            texts, longest_before, items_before, hits_before = batch.columns[len(keep):]
            for block in blocks(texts):
                found, own = words(block, _BETWEEN), slice(block.first, block.first + len(block.offsets) - 1)
                hit = np.zeros(len(found.hashes), bool)
                for i, before in enumerate(hits_before[own].to_pylist()):
                    if before:
                        hit[np.array(before) + found.begin[i]] = True
                longest, items = index.scan(found, hit)
                named = items_before[own].to_pylist()
                total = np.concatenate([[0], np.cumsum(hit)])
                n_hit = total[found.begin[1:]] - total[found.begin[:-1]]
                hits, rest = [[] for _ in named], [None for _ in named]
                for i in np.flatnonzero(n_hit):
                    first, last = found.begin[i], found.begin[i + 1]
                    hits[i] = np.flatnonzero(hit[first:last]).tolist()
                    rest[i] = _cut(block.data, block.offsets[i], block.offsets[i + 1], found, hit, first, last)
                    named[i] = sorted({*named[i], *items.get(int(i), ())})
                made = {
                    "n_words": pa.array(np.diff(found.begin)), "n_hit": pa.array(n_hit),
                    "longest": pa.array(np.maximum(longest, longest_before[own].to_numpy())),
                    "items": pa.array(named, pa.list_(pa.string())), "rest": pa.array(rest, pa.binary()).cast(pa.string()),
                }
                if goes_on:
                    made |= {"seen": texts[own], "hits": pa.array(hits, pa.list_(pa.int64()))}
                yield pa.record_batch([*(c[own] for c in batch.columns[:len(keep)]), *made.values()], names=[*keep, *made])

    return run


def remove_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", most_hit: float = 0.5, **settings) -> DataFrame:
    """The documents without the passages that ``find_items`` finds; those with a larger share of hit words than ``most_hit`` go.

    All other columns stay as they are. ``settings`` are those of ``find_items``.
    """
    packed = docs.select(F.col(text).alias("text"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    found = find_items(packed, benchmark, keep=("row",), **settings).where(F.col("n_hit") <= F.lit(most_hit) * F.col("n_words"))
    cleaned = F.col("row").withField(f"`{text}`", F.coalesce("rest", F.col(f"row.`{text}`")))
    return found.select(cleaned.alias("row")).select("row.*")
