"""Alignment of the tokens that two tokenizers make of the same text.

Neither tokenizer has a token that reaches across a single space before a visible
character, so each text is cut there; between two cuts lies a *window*, mostly one
word.  Its tokens, and how they overlap, are the same in every text, so a window is
tokenised and aligned once and remembered by its text.

Within a window, places where tokens of both sides end part it into *groups*, and
two tokens are *linked* if they share a byte.  For every pair of linked ids the
documents that hold it are counted over the whole corpus, which tells usual links
from odd ones.

Defined results: missing and empty texts, and texts that a tokenizer does not keep
byte by byte, have no tokens; repeated rows count each; an empty table gives none.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.text import as_bytes, chunks_by_size


class ByteTokens(dict):
    """Byte-level BPE over texts with a space put in front.

    No token reaches across a space before a visible character, so texts are cut
    there, and what lies between is tokenised once and remembered.
    """

    _CUT = re.compile(r" (?=[\w!-~])")
    # letters and marks (but for the apostrophe of "it's") are always tokenised apart
    _WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer_file: str, limit: int = 200_000):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.limit = limit
        # visible Latin-1 characters stand for their own byte, U+0100 and up for the other bytes in order
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(visible))
        byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        self.shown = {b: c for c, b in byte_of.items()}
        self.marks = lru_cache(maxsize=10_000)(self.encode)
        vocabulary = self.tokenizer.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(map(byte_of.__getitem__, token))

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        word = self._WORD.fullmatch(chunk)
        if word and word[2]:
            ids = self[word[1]] + self.marks(word[2])
        elif word:  # a space and letters are never split before merging
            shown = f" {chunk}".encode().decode("latin-1").translate(self.shown)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        else:
            ids = self.encode(" " + chunk)
        if len(chunk) < 100:
            self[chunk] = ids
        return ids

    def of(self, texts: list[str]) -> list[bytes]:
        if len(self) > self.limit:
            self.clear()
        found = []
        for text in texts:
            first, *chunks = self._CUT.split(" " + text)
            found.append((self.encode(first) if first else b"") + b"".join(map(self.__getitem__, chunks)))
        return found


class PieceTokens:
    """Sentence pieces; the model itself puts a space in front of each text."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode()
                       for i, p in enumerate(pieces)]

    def of(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]


class Windows(dict):
    """Numbers of aligned windows by their text, without the space in front.

    Window ``i`` has ``n_a[i]`` and ``n_b[i]`` tokens, the groups ``groups[i]`` as text,
    ``n_groups[i]`` of them, and the linked ids ``left`` and ``right`` from ``start[i]``
    to ``start[i + 1]``.  Window 0 stands for all that a tokenizer does not keep byte by byte.
    """

    # of several spaces the piece model may join the last one with those before it
    _CUT = re.compile(r"(?<=[^ ]) (?=[\w!-~])")

    def __init__(self, left: Side, right: Side, limit: int = 400_000, link_limit: int = 2_000_000):
        super().__init__()
        self.a, self.b = left, right
        self.limit, self.link_limit = limit, link_limit
        self.n_ids = max(len(left.tokens), len(right.tokens))
        self.names = [f"{i}{mark}" for mark in ",|;\n" for i in range(self.n_ids)]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups = [""]
        self.n_a, self.n_b, self.n_groups, self.start = array("q", [0]), array("q", [0]), array("q", [0]), array("q", [0, 0])
        self.left, self.right = array("q"), array("q")

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many windows each text has, and the numbers of all; those not seen before are aligned together."""
        if len(self) > self.limit or len(self.left) > self.link_limit:
            self.forget()
        cut = list(map(self._CUT.split, texts))
        windows = list(chain.from_iterable(cut))
        found = np.fromiter(map(self.get, windows, repeat(-1)), dtype=np.int64, count=len(windows))
        unseen = np.flatnonzero(found < 0)
        if len(unseen):
            new = [windows[i] for i in unseen.tolist()]
            self.learn(list(dict.fromkeys(new)))
            found[unseen] = list(map(self.__getitem__, new))
        return np.fromiter(map(len, cut), dtype=np.int64, count=len(cut)), found

    def learn(self, windows: list[str]) -> None:
        ids = list(zip(self.a.tokenizer.of(windows), self.b.tokenizer.of(windows)))
        # mostly all are kept, which one comparison shows
        whole = " ".join(windows).encode()
        if not all(side.keeps(b"".join(x), whole) for side, x in zip((self.a, self.b), zip(*ids))):
            kept = [self.a.keeps(x, w.encode()) and self.b.keeps(y, w.encode()) for w, (x, y) in zip(windows, ids)]
            self.update((w, 0) for w, keep in zip(windows, kept) if not keep)
            windows, ids = list(compress(windows, kept)), list(compress(ids, kept))
        if ids:
            self.update(zip(windows, range(len(self.groups), len(self.groups) + len(ids))))
            self.align(ids)

    def align(self, keys: list[tuple[bytes, bytes]]) -> None:
        """Append windows, given as the ids of both sides, each packed as 32-bit integers."""
        a, b = (np.frombuffer(b"".join(side), dtype=np.uint32).astype(np.int64) for side in zip(*keys))
        # windows stand one after another, equally long on both sides
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        n_a, n_b = (np.array([len(ids) // 4 for ids in side], dtype=np.int64) for side in zip(*keys))
        last = ends_a[np.cumsum(n_a) - 1]

        # between two neighbouring ends, of whichever side, exactly one token of each side links
        ends = np.union1d(ends_a, ends_b)
        left, right = a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)

        # written group by group: its tokens of one side, then those of the other
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        mark_a = np.where(shared[group_a] == ends_a, 1, 0)
        mark_b = np.where(shared[group_b] == ends_b, 2, 0)
        mark_b[np.searchsorted(ends_b, last)] = 3
        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.n_ids * mark_a
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + self.n_ids * mark_b

        self.n_a.frombytes(n_a.tobytes())
        self.n_b.frombytes(n_b.tobytes())
        self.groups += "".join(map(self.names.__getitem__, written.tolist())).split("\n")[:-1]
        self.n_groups.frombytes(np.diff(np.searchsorted(shared, last) + 1, prepend=0).tobytes())
        self.start.frombytes((np.searchsorted(ends, last) + 1 + len(self.left)).tobytes())
        self.left.frombytes(left.tobytes())
        self.right.frombytes(right.tobytes())


class Side:
    """One tokenizer with what aligning needs to know of its tokens."""

    def __init__(self, tokenizer: ByteTokens | PieceTokens):
        self.tokenizer, self.tokens = tokenizer, tokenizer.tokens
        self.lengths = np.array([len(t) for t in self.tokens])

    def keeps(self, ids: bytes, text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))) == b" " + text


def aligned(texts: list[bytes | None], a: Side, b: Side, windows: Windows) -> dict[str, pa.Array]:
    """Token, group and link figures of each text, its groups as text, and its distinct links."""
    rows = np.array([i for i, t in enumerate(texts) if t], dtype=np.int64)
    plain = [texts[i].decode("utf-8", "replace") for i in rows.tolist()]
    n_windows, window = windows.of(plain)
    text_of = np.repeat(np.arange(len(rows)), n_windows)
    kept = np.array(["\ufffd" not in t or t.encode() == texts[i] for i, t in zip(rows.tolist(), plain)], dtype=bool)
    kept[text_of[window == 0]] = False
    window[~kept[text_of]] = 0
    first = np.append(0, np.cumsum(n_windows))

    start, left, right, in_a, in_b, n_groups = (np.frombuffer(x, dtype=np.int64) if len(x) else np.zeros(0, np.int64) for x in (
        windows.start, windows.left, windows.right, windows.n_a, windows.n_b, windows.n_groups))
    size = start[window + 1] - start[window]
    at = np.arange(size.sum()) + np.repeat(start[window] - (np.cumsum(size) - size), size)
    n_a, n_b = len(a.tokens), len(b.tokens)
    pairs, times = np.unique((np.repeat(text_of, size) * n_a + left[at]) * n_b + right[at], return_counts=True)

    def column(values: np.ndarray) -> np.ndarray:
        full = np.zeros(len(texts), dtype=np.int64)
        full[rows] = values
        return full

    def sums(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return column(np.bincount(of, weights=values, minlength=len(rows)))

    groups = [""] * len(texts)
    names = [windows.groups[w] for w in window.tolist()]
    for row, i, j, keep in zip(rows.tolist(), first.tolist(), first[1:].tolist(), kept.tolist()):
        groups[row] = ";".join(names[i:j]) if keep else ""
    links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (pairs // n_b % n_a, pairs % n_b, times)], names=["a", "b", "n"])
    ends = np.cumsum(sums(pairs // (n_a * n_b)))
    return {"n_a": pa.array(sums(text_of, in_a[window])), "n_b": pa.array(sums(text_of, in_b[window])),
            "n_groups": pa.array(sums(text_of, n_groups[window])), "n_links": pa.array(sums(text_of, size)),
            "groups": pa.array(groups, pa.large_string()).cast(pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), links)}


@lru_cache(maxsize=1)
def prepared(byte_tokenizer_file: str, piece_model_file: str) -> tuple[Side, Side, Windows]:
    """Both tokenizers and what was aligned so far, kept for the next task of the same Python process."""
    a, b = Side(ByteTokens(byte_tokenizer_file)), Side(PieceTokens(piece_model_file))
    return a, b, Windows(a, b)


def aligned_tokens(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """``row, doc_id, n_a, n_b, n_groups, n_links, groups, links`` of every row of ``docs (doc_id, text)``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; ``links`` has each pair of linked ids
    ``a, b`` once, with the number ``n`` of places.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        a, b, windows = prepared(byte_tokenizer_file, piece_model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in chunks_by_size(texts, 1 << 19):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(lo, hi - lo), **aligned(texts[lo:hi], a, b, windows)})

    found = docs.select("doc_id", as_bytes("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "links array<struct<a:int,b:int,n:int>>")
    return found.select(F.monotonically_increasing_id().alias("row"), "*")


def with_link_counts(found: DataFrame, broadcast_pairs: int = 2_000_000) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to a written table with ``row`` and ``links``.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up the
    counts of a row's links; ``n_best`` is how many of them have the highest count
    of their ``a``.  Up to ``broadcast_pairs`` distinct pairs are broadcast; more
    are joined by a shuffle.
    """
    each = found.select("row", F.inline("links"))
    counts = saved(each.groupBy("a", "b").agg(F.count("*").alias("held")), "pair_counts")
    highest = counts.groupBy("a").agg(F.max("held").alias("highest"))
    known = counts.join(highest, "a").select("a", "b", "held", (F.col("held") == F.col("highest")).cast("int").alias("best"))
    if counts.count() <= broadcast_pairs:
        known = F.broadcast(known)
    sums = each.join(known, ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("held")).alias("count_sum"))
    return found.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
