"""Packing of documents into token sequences by column generation.

Texts become token ids; ids beyond the sequence length are cut off in whole
sequences, and what remains is one shorter piece per document.  How the pieces
share sequences is a cutting-stock problem over their length histogram: a linear
program chooses how often each pattern of lengths is used, and a knapsack over
the program's prices finds patterns worth adding.  Rounded down, the patterns
place nearly all pieces; the few left over, less than a sequence per length class,
are placed largest first.  The histogram has at most ``capacity / step`` classes,
however many documents there are.

Pieces are then ranked within their length class and take the places of the
patterns in that order.  Ranks are counted in salted groups, so a length that a
third of all documents share is spread over many tasks.

Defined results: missing texts count as empty and give one piece with only the
end id; repeated rows are packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.text import as_bytes, chunks_by_size

END_ID = 1


#: A chunk of letters with ASCII marks around them, but no apostrophe: each of the three runs is one pre-token.
_PLAIN = re.compile(r"([!-&(-/:-@\[-`{-~]*)([^\W\d_]*)([!-&(-/:-@\[-`{-~]*)")


class ByteLetters(dict):
    """The tokenizer's stand-in for each character's UTF-8 bytes, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel
        split = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = split[0][0]
        return self[code]


class ChunkIds(dict):
    """Token ids, as little-endian bytes, of white-space separated chunks.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its chunks in a row.  It also folds case, so chunks
    are looked up with A-Z in lower case, unless they may spell a special token.
    Plain words go straight to the merge model; other chunks take the full way.
    Words and the marks around them are remembered among the chunks: a second table
    of them would take about 50 MB more in each Python process.

    Most distinct chunks of a large corpus occur once.  After ``limit`` new ones the
    table is set aside and only those met again are taken over from it, so what is
    remembered are mostly the common ones.
    """

    def __init__(self, tokenizer_file: str, limit: int = 100_000):
        super().__init__()
        self.earlier: dict[bytes, bytes] = {}
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.limit = limit
        self.letters = ByteLetters()

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.earlier.get(chunk)
        if ids is None:
            ids = self.encoded(chunk)
        self[chunk] = ids
        return ids

    def encoded(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "replace")
        plain = _PLAIN.fullmatch(text)
        # the pattern's letters include signs such as \u00b2, which the tokenizer reads as numbers
        if plain and (plain[2].isalpha() or not plain[2]) and "<|" not in text and text == text.lower() and unicodedata.is_normalized("NFC", text):
            runs = [run.encode() for run in plain.groups() if run]
            if len(runs) > 1:
                return b"".join(map(self.__getitem__, runs))
            return array("I", [t.id for t in self.model.tokenize(text.translate(self.letters))]).tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def of(self, texts: list[bytes | None]) -> list[bytes]:
        if len(self) > self.limit:
            self.earlier = self.copy()
            self.clear()
        return [b"".join(map(self.__getitem__, (t if b"<|" in t else t.lower()).split())) if t else b"" for t in texts]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: every document's ids in pieces of at most ``capacity``.

    ``ids`` holds unsigned 32-bit little-endian integers.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        ids_of = ChunkIds(tokenizer_file)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in chunks_by_size(texts, 1 << 20):
                row, start, total, ids = [], [], [], []
                for i, found in enumerate(ids_of.of(texts[lo:hi])):
                    found += end
                    for at in range(0, len(found), 4 * capacity):
                        row.append(lo + i)
                        start.append(at // 4)
                        total.append(len(found) // 4)
                        ids.append(found[at:at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(row)), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", as_bytes("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable mix of pieces that fits a sequence, by dynamic programming."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            worth = prices[:fits] + value[room - sizes[:fits]]
            k = int(worth.argmax())
            if worth[k] > value[room] + 1e-12:
                value[room], choice[room] = worth[k], k
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        k = choice[room]
        if k < 0:
            room -= 1
        else:
            counts[k] += 1
            room -= sizes[k]
    return value[capacity], counts


def cutting_plan(histogram: dict[int, int], capacity: int, gap: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """Patterns ``(times used, {size: pieces})`` that place every piece of the histogram.

    Columns are added until the program is within ``gap`` of its lower bound.
    """
    sizes = np.array(sorted(k for k, n in histogram.items() if n), dtype=int)
    if not len(sizes):
        return []
    need = np.array([histogram[k] for k in sizes], dtype=float)
    patterns = np.diag(capacity // sizes).astype(float)  # columns of the basis
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ need
    while True:
        worth, column = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + gap:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        use = np.maximum(use - ratio[out] * change, 0)
        use[out] = ratio[out]
    times = np.floor(use + 1e-6).astype(int)
    left = np.rint(need).astype(int) - (patterns @ times).astype(int)
    while (left < 0).any():  # rounding noise in ``use`` placed a piece too many
        times[int(np.flatnonzero((patterns[int(left.argmin())] > 0) & (times > 0))[0])] -= 1
        left = np.rint(need).astype(int) - (patterns @ times).astype(int)
    plan = [(int(n), {int(s): int(a) for s, a in zip(sizes, patterns[:, p]) if a}) for p, n in enumerate(times) if n]
    while left.any():
        room, pattern = capacity, {}
        for k in range(len(sizes) - 1, -1, -1):
            n = min(left[k], room // sizes[k])
            if n:
                pattern[int(sizes[k])] = int(n)
                left[k] -= n
                room -= n * sizes[k]
        plan.append((1, pattern))
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, ...]:
    """For each run of ranks within a size: its size, first rank, first sequence and pieces per sequence."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pattern in plan:
        for size, n in pattern.items():
            rows.append((size, taken.get(size, 0), sequence, n))
            taken[size] = taken.get(size, 0) + times * n
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def packed(pieces: DataFrame, capacity: int = 2048, step: int = 16, group_rows: int = 5000) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; all other columns stay.

    ``pieces`` needs ``doc_id, start, length`` and must give the same rows each
    time it is read, as a written table does.
    """
    size = F.ceil(F.col("length") / step).cast("long")
    histogram = {r["size"]: r["count"] for r in pieces.groupBy(size.alias("size")).count().collect()}
    sizes, firsts, sequences, each = places(cutting_plan(histogram, capacity // step))
    salts = max(1, -(-max(histogram.values(), default=0) // group_rows))
    grouped = pieces.withColumn("_size", size).withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    before = (grouped.groupBy("_size", "_salt").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("_size").orderBy("_salt")) - F.col("count"))
              .drop("count"))
    in_group = F.row_number().over(Window.partitionBy("_size", "_salt").orderBy("doc_id", "start")) - 1
    ranked = grouped.withColumn("_rank", in_group).join(before, ["_size", "_salt"])
    codes = sizes << 40 | firsts

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        run = np.searchsorted(codes, size.to_numpy() << 40 | rank.to_numpy(), side="right") - 1
        return pd.Series(sequences[run] + (rank.to_numpy() - firsts[run]) // each[run])

    placed = ranked.withColumn("sequence_id", sequence_of("_size", F.col("_rank") + F.col("_before")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_rank")
    return (placed.withColumn("offset", F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
            .drop("_size", "_salt", "_before", "_rank"))


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Sequences with their token ids, ready to be written for training."""
    return packed(saved(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
