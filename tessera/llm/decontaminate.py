"""Benchmark decontamination with a suffix automaton of the test items.

All test items, as word sequences, go into one generalised suffix automaton.
The words of a document are streamed through it; the automaton always knows
the longest run of words, ending here, that some item contains.  Where that run
is at least ``window`` words long, its last ``window`` words are hit, and the
state tells which items they came from.  An item shorter than the window is hit
where it occurs whole.  Before streaming, word pairs that no item contains cut a
document into stretches; only stretches long enough for a window are streamed,
which changes no result.

The automaton grows with the test items.  Items beyond ``block_words`` words go
to further automata, and every document passes all of them.

Defined results: missing texts have no words; an item without words hits
nothing; an item without id hits words but is not listed; equal items are all
listed; empty tables give no rows or no hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes, chunks_by_size

#: Letters, digits and everything beyond ASCII make words; A-Z is folded.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))


def item_words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = 13):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        coded = []
        for name, words in items:
            if words:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                coded.append((name, ids))
                last = 0
                for c in ids:
                    last = self._extend(last, c)
        self.shortest = min((min(len(ids), window) for _, ids in coded), default=0)
        self.pairs = np.unique([self._pair(a, b) for _, ids in coded for a, b in zip(ids, ids[1:])]).astype(np.int64)
        #: Items by state: of the windows that the state stands for, and of short items that end there.
        self.windows: dict[int, set[str]] = {}
        self.shorts: dict[int, list[tuple[int, str | None]]] = {}
        for name, ids in coded:
            state = 0
            for i, c in enumerate(ids):
                state = self.next[state][c]
                if i + 1 >= window:
                    self.windows.setdefault(self._holder(state, window), set()).update([name] if name is not None else [])
            if len(ids) < window:
                self.shorts.setdefault(self._holder(state, len(ids)), []).append((len(ids), name))

    def _pair(self, a, b):
        return a * (1 << 31) + b

    def _extend(self, last: int, c: int) -> int:
        """Add word ``c`` behind the string that ends in state ``last``."""
        known = self.next[last].get(c)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, c, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and c not in self.next[at]:
            self.next[at][c] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][c]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, c, target)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, c: int, target: int) -> int:
        """Give the strings of ``target`` that end in ``at`` plus ``c`` a state of their own."""
        own = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = own
        while at >= 0 and self.next[at].get(c) == target:
            self.next[at][c] = own
            at = self.link[at]
        return own

    def _holder(self, state: int, length: int) -> int:
        """The state for the last ``length`` words of a longer match in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of ``ids`` that may hold a window: known words, joined by pairs that occur in items."""
        if not self.shortest or not len(ids):
            return
        joined = np.zeros(len(ids) + 1, dtype=bool)  # joined[i]: word i-1 and word i
        both = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        codes = self._pair(ids[both], ids[both + 1])
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            joined[both[self.pairs[at] == codes] + 1] = True
        starts = np.flatnonzero((ids > 0) & ~joined[:-1])
        ends = np.flatnonzero((ids > 0) & ~joined[1:]) + 1
        long = ends - starts >= self.shortest
        yield from zip(starts[long].tolist(), ends[long].tolist())

    def matches(self, ids: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Hit ranges ``(start, end)`` within a stretch, each with the items they came from."""
        state = length = 0
        for i, c in enumerate(ids):
            while state and c not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if c in self.next[state]:
                state, length = self.next[state][c], length + 1
            if length >= self.window:
                holder = self._holder(state, self.window)
                yield i + 1 - self.window, i + 1, self.windows.get(holder, set())
            if self.shorts:
                at = state
                while at > 0:
                    for size, name in self.shorts.get(at, ()):
                        if size <= length:
                            yield i + 1 - size, i + 1, {name} if name is not None else set()
                    at = self.link[at]

    def scan(self, texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Of each text: its number of words, merged hit ranges in words, and the items found."""
        out = []
        for lo, hi in chunks_by_size(texts, 1 << 20):
            words = [item_words(t) for t in texts[lo:hi]]
            starts = np.cumsum([0] + [len(w) + 1 for w in words])
            ids = np.zeros(int(starts[-1]), dtype=np.int64)
            for s, w in zip(starts.tolist(), words):
                ids[s:s + len(w)] = np.fromiter(map(self.vocabulary.get, w, repeat(0)), dtype=np.int64, count=len(w))
            found: list[tuple[list, set]] = [([], set()) for _ in words]
            for s, e in self.stretches(ids):
                doc = int(np.searchsorted(starts, s, side="right")) - 1
                ranges, items = found[doc]
                for a, b, names in self.matches(ids[s:e].tolist()):
                    ranges.append((s + a - int(starts[doc]), s + b - int(starts[doc])))
                    items |= names
            out += [(len(w), merged(r), items) for w, (r, items) in zip(words, found)]
        return out


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The text without the given ranges of words; what separates words outside them stays."""
    is_word = np.frombuffer(text.translate(_FOLD), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for a, b in ranges:
        kept.append(text[at:int(starts[a])])
        at = int(ends[b - 1])
    return b"".join([*kept, text[at:]])


def item_automata(benchmark: DataFrame, window: int = 13, block_words: int = 2_000_000) -> list[ItemAutomaton]:
    """Automata of all items, each over at most ``block_words`` words (or one longer item)."""
    automata, block, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), as_bytes("text").alias("text")).toLocalIterator():
        words = item_words(row["text"])
        if block and size + len(words) > block_words:
            automata.append(ItemAutomaton(block, window))
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    return [*automata, ItemAutomaton(block, window)]


def overlap(automata: list[ItemAutomaton], text: str = "text") -> Column:
    """Struct column ``n_words, ranges, items``: hit ranges as a flat list of word positions, items sorted."""
    kind = "n_words long, ranges array<int>, items array<string>"
    result = F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")

    def pass_through(automaton: ItemAutomaton):
        @F.pandas_udf(kind)
        def scanned(texts: pd.Series, before: pd.Series, named: pd.Series) -> pd.DataFrame:
            rows = []
            for (n, ranges, items), old, names in zip(automaton.scan(texts.tolist()), before, named):
                if old is not None and len(old):
                    ranges = merged([*ranges, *zip(old[::2].tolist(), old[1::2].tolist())])
                if names is not None and len(names):
                    items = items | set(names)
                rows.append((n, [x for r in ranges for x in r], sorted(items)))
            return pd.DataFrame(rows, columns=["n_words", "ranges", "items"])
        return scanned

    for automaton in automata:
        result = pass_through(automaton)(as_bytes(text), result["ranges"], result["items"])
    return result


def n_hit(found: Column) -> Column:
    """Number of words in the hit ranges."""
    ranges = found["ranges"]
    return F.aggregate(F.transform(ranges, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"),
                       lambda total, x: total + x)


def is_contaminated(hit: Column, words: Column, coverage_percent: int = 5) -> Column:
    return (hit > 0) & (100 * hit >= coverage_percent * words)


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, coverage_percent: int = 5) -> DataFrame:
    """Documents fit for training, with all their columns.

    A document goes when test passages cover ``coverage_percent`` of its words
    or more.  From the others, passages of ``window`` or more words (or whole
    shorter items) are cut out.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_ranges(t, list(zip(r[::2], r[1::2]))).decode("utf-8", "replace")
                          for t, r in zip(texts, ranges)], dtype=object)

    columns = docs.columns
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                        overlap(item_automata(benchmark, window)).alias("found"))
    hit = found.select("row", "found", n_hit(F.col("found")).alias("hit"))
    kept = hit.where(~is_contaminated(F.col("hit"), F.col("found.n_words"), coverage_percent))
    passage = F.when(F.col("hit") > 0, F.col("row.text").cast("binary"))
    cleaned = F.coalesce(cut(passage, F.col("found.ranges")), F.col("row.text"))
    return (kept.withColumn("cleaned", cleaned)
            .select(*[F.col("cleaned").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in columns]))
