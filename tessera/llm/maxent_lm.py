"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is factored by word classes: that of its class, given
the words before it, times that of the word within its class.  The first factor
is a softmax over hashed features: the previous word, the one before it, the one
before that, and the pair of the last two.  The second comes from word counts
over the whole training corpus, smoothed as the unigram baseline is.

Steps, all distributed:

1. Count every word of the training texts; the table stays on disk.
2. Group frequent words into classes by the words around them in all training
   texts.  Other words take the class most common for their ending.
3. Train: in each round, tasks start from the same weights, take gradient steps
   over their share of the round's documents, and the changes are averaged.
   Every training document is read in exactly one round, at all its positions.
4. Score all texts in numpy batches.  Counts of frequent words, at most
   ``head_words``, travel with the tasks; all rarer words are joined to the count
   table, so every count is exact whatever the vocabulary's size.

Defined results: missing and empty texts consist of the end token alone;
repeated rows are scored each; an empty table gives none; with no training text
all words are equally unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.text import as_bytes, chunks_by_size, lower_words

SMOOTH = 0.1
ROWS = 1 << 13
CONTEXTS = 128
CLASSES = 24  # the last one holds only the end token
TEMPLATES = 4


def word_counts(texts: DataFrame, flush: int = 300_000) -> DataFrame:
    """``word, n`` over all rows of ``texts (text binary)``; tasks add up before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              names=["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(lower_words(text))
                if len(counts) > flush:
                    yield out()
        yield out()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The most frequent words, ``most`` at the utmost: all from a count on, so ties stay together."""
    step = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(((r["step"], r["count"]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    least, total = None, 0
    for at, n in sizes:
        total += n
        if total > most:
            break
        least = at
    if least is None:
        return []
    rows = counts.where(step >= least).toLocalIterator()
    return sorted(((bytes(r["word"]), r["n"]) for r in rows), key=lambda x: (-x[1], x[0]))


def summed(parts: DataFrame, size: int, blocks: int = 32) -> np.ndarray:
    """Sum of arrays that tasks return as rows ``block, values``; only the sum comes to the driver."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, dtype=np.float32).astype(np.float64) for v in group["values"])
        return pd.DataFrame({"block": [group["block"].iloc[0]], "values": [total.astype(np.float32).tobytes()]})

    out = np.zeros(size, dtype=np.float32)
    for row in parts.groupBy("block").applyInPandas(add, "block int, values binary").collect():
        edges = _edges(size, blocks)
        out[edges[row["block"]]:edges[row["block"] + 1]] = np.frombuffer(row["values"], dtype=np.float32)
    return out


def _edges(size: int, blocks: int) -> np.ndarray:
    return np.linspace(0, size, blocks + 1).astype(int)


def array_task(work: Callable[[Iterator[list[bytes | None]]], np.ndarray], blocks: int = 32):
    """A ``mapInArrow`` function that turns a task's texts into one array, returned in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = work(b.column(0).to_pylist() for b in batches)
        edges = _edges(len(values), blocks)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(blocks), pa.int32()),
             pa.array([values[a:b].astype(np.float32).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
            names=["block", "values"])

    return run


def _endings(words: list[bytes], n: int) -> np.ndarray:
    """Hashes of the last ``n`` bytes of words, punctuation behind them left out."""
    hashed = (xxhash.xxh3_64_intdigest(w.rstrip(b".,;:!?*#$%&\"')")[-n:], seed=n) % (1 << 14) for w in words)
    return np.fromiter(hashed, dtype=np.int64, count=len(words))


@dataclass
class Classes:
    """The class of every word: clustered words by name, others by their last letters."""

    named: dict[bytes, int]
    endings: np.ndarray  # votes by hashed ending and class

    def of(self, words: list[bytes]) -> np.ndarray:
        known = np.fromiter(map(self.named.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        return np.where(known >= 0, known, (self.endings[_endings(words, 3)] * 4 + self.endings[_endings(words, 2)]).argmax(1))


def word_classes(texts: DataFrame, words: list[bytes], rounds: int = 12) -> Classes:
    """Cluster ``words``, most frequent first, by their neighbours among the most frequent ones (k-means)."""
    index = {w: i + 1 for i, w in enumerate(words)}
    n = len(words) + 1

    def neighbours(batches: Iterator[list[bytes | None]]) -> np.ndarray:
        total = np.zeros(n * 2 * CONTEXTS)
        for texts in batches:
            for lo, hi in chunks_by_size(texts, 1 << 22):
                tokens = [w for t in texts[lo:hi] for w in (*lower_words(t), b"")]
                ids = np.fromiter(map(index.get, tokens, repeat(0)), dtype=np.int64, count=len(tokens))
                for a, b, side in ((ids[1:], ids[:-1], 0), (ids[:-1], ids[1:], 1)):
                    near = (b > 0) & (b <= CONTEXTS) & (a > 0)
                    total += np.bincount(a[near] * 2 * CONTEXTS + 2 * (b[near] - 1) + side, minlength=len(total))
        return total

    endings = np.zeros((1 << 14, CLASSES - 1), dtype=np.float32)
    if not words:
        return Classes({}, endings)
    seen = summed(texts.mapInArrow(array_task(neighbours), "block int, values binary"), n * 2 * CONTEXTS).reshape(n, -1)[1:]
    x = np.sqrt(seen / np.maximum(seen.sum(1, keepdims=True), 1))
    weight = np.sqrt(seen.sum(1)) + 1e-3
    k = min(CLASSES - 1, len(words))
    centres = [x[0]]
    far = np.full(len(x), np.inf)
    for _ in range(k - 1):  # start from words far apart
        far = np.minimum(far, ((x - centres[-1]) ** 2).sum(1))
        centres.append(x[int((far * weight).argmax())])
    centre = np.array(centres)
    for _ in range(rounds):
        label = (x @ centre.T - (centre ** 2).sum(1) / 2).argmax(1)
        for c in range(k):
            mine = label == c
            if mine.any():
                centre[c] = np.average(x[mine], axis=0, weights=weight[mine])
    for length in (3, 2):
        np.add.at(endings, (_endings(words, length), label), 1)
    return Classes(dict(zip(words, label.tolist())), endings)


class WordCodes:
    """By word: its class, its feature row, and its place among the frequent words (0: rarer), packed.

    Codes of frequent words are looked up, those of rarer ones computed together.
    """

    def __init__(self, classes: Classes, frequent: list[bytes]):
        self.classes = classes
        self.place = {w: i + 1 for i, w in enumerate(frequent)}
        self.by_place = np.concatenate([[0], self.computed(frequent) | np.arange(1, len(frequent) + 1)])

    def computed(self, words: list[bytes]) -> np.ndarray:
        row = np.fromiter((1 + xxhash.xxh3_64_intdigest(w) % (ROWS - 1) for w in words), dtype=np.int64, count=len(words))
        return (self.classes.of(words) << 40) | (row << 24)

    def of(self, words: list[bytes]) -> np.ndarray:
        place = np.fromiter(map(self.place.get, words, repeat(0)), dtype=np.int64, count=len(words))
        codes, rare = self.by_place[place], np.flatnonzero(place == 0)
        codes[rare] = self.computed([words[i] for i in rare.tolist()])
        return codes


END_CODE = (CLASSES - 1) << 40


def encoded(texts: list[bytes | None], codes: WordCodes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Codes of all texts, an end token behind each; where each text ends; its words, the end token empty."""
    words, ends = [], []
    for text in texts:
        words += lower_words(text)
        words.append(b"")
        ends.append(len(words))
    out, ends = codes.of(words), np.array(ends, dtype=np.int64)
    out[ends - 1] = END_CODE
    return out, ends, words


def feature_rows(codes: np.ndarray) -> np.ndarray:
    """Rows of the weight tables for every position; row 0 stands before a text's first word."""
    row = (codes >> 24) & 0xFFFF
    before = np.concatenate([np.zeros(3, np.int64), row])
    start = np.concatenate([np.ones(3, bool), codes == END_CODE])
    n = len(codes)
    one = before[2:n + 2]
    two = np.where(start[2:n + 2], 0, before[1:n + 1])
    three = np.where(start[2:n + 2] | start[1:n + 1], 0, before[:n])
    return np.stack([one, two, three, (one * 7919 + two * 104729 + 1) % ROWS])


def class_odds(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of all classes at each position, and their sums."""
    score = weights[0].take(rows[0], axis=0)
    score += bias
    for k in range(1, TEMPLATES):
        score += weights[k].take(rows[k], axis=0)
    odds = np.exp(np.clip(score, -60, 60, out=score), out=score)
    return odds, odds @ np.ones(CLASSES, np.float32)


def train_round(texts: DataFrame, weights: np.ndarray, bias: np.ndarray, codes: WordCodes,
                rate: float, share: float, seed: int) -> np.ndarray:
    """New weights: the average of what tasks reach by gradient steps over their texts.

    Each step takes a random ``share`` of a batch's positions.
    """
    def steps(batches: Iterator[list[bytes | None]]) -> np.ndarray:
        own, past = weights.copy(), np.full(weights.shape, 1e-2, np.float32)
        rng, used = np.random.default_rng(seed), 0
        for texts in batches:
            for lo, hi in chunks_by_size(texts, 1 << 20):
                ids, _, _ = encoded(texts[lo:hi], codes)
                rows, target = feature_rows(ids), ids >> 40
                if share < 1:
                    at = np.flatnonzero(rng.random(len(ids)) < share)
                    rows, target = rows[:, at], target[at]
                if len(target):
                    wrong, whole = class_odds(own, bias, rows)
                    wrong /= whole[:, None]
                    wrong[np.arange(len(target)), target] -= 1
                    used += len(target)
                    by_class = np.ascontiguousarray(wrong.T, dtype=np.float64)  # as bincount reads it, without copies
                    for k in range(TEMPLATES):
                        grad = np.stack([np.bincount(rows[k], w, ROWS) for w in by_class], axis=1).astype(np.float32)
                        past[k] += grad * grad
                        own[k] -= rate * grad / np.sqrt(past[k])
        return np.concatenate([((own - weights) * used).ravel(), [used]])

    total = summed(texts.mapInArrow(array_task(steps), "block int, values binary"), weights.size + 1)
    return weights + (total[:-1] / max(total[-1], 1)).reshape(weights.shape)


def scores(docs: DataFrame, held_out: Column, head_words: int = 200_000, cluster_words: int = 12_000, rounds: int = 3,
           share: float = 1.0) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs (doc_id, text)``.

    The model learns from rows that are not ``held_out``.  Scores are log10
    probabilities of whole texts; the base score is that of single words.
    """
    rows = docs.select("doc_id", held_out.alias("held_out"), as_bytes("text").alias("text"))
    training = rows.where("not held_out")
    counts = saved(word_counts(training.select("text")), "counts")
    n_texts = training.count()
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = seen["n"] + n_texts, seen["v"] + (n_texts > 0)
    frequent = frequent_words(counts, head_words)

    shard = F.pmod(F.xxhash64("doc_id"), F.lit(rounds))
    classes = word_classes(training.select("text"), [w for w, _ in frequent[:cluster_words]])
    codes = WordCodes(classes, [w for w, _ in frequent])

    @F.pandas_udf("int")
    def class_of(words: pd.Series) -> pd.Series:
        return pd.Series(classes.of(words.tolist()), dtype="int32")

    in_class = np.zeros((2, CLASSES))
    for r in counts.select(class_of("word").alias("c"), "n").groupBy("c").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        in_class[:, r["c"]] = r["n"], r["v"]
    in_class[0, -1] = n_texts
    bias = np.log((in_class[0] + 1) / (in_class[0] + 1).sum()).astype(np.float32)
    weights = np.zeros((TEMPLATES, ROWS, CLASSES), dtype=np.float32)
    for r in range(rounds):
        weights = train_round(training.where(shard == r).select("text"), weights, bias, codes, 0.2 / (1 + r), share, r)

    # What a word adds besides log10(count + 0.1): the size of the corpus, or of its class.
    log_all = float(np.log10(total + SMOOTH * (distinct + 1)))
    log_class = np.log10(in_class[0] + SMOOTH * (in_class[1] + 1))
    log_class[-1] = np.log10(n_texts + SMOOTH)  # the end token is sure within its class
    log_count = np.log10(np.array([0.0, *(n for _, n in frequent)]) + SMOOTH)
    log_end = float(np.log10(n_texts + SMOOTH))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3).to_pylist()
            for lo, hi in chunks_by_size(texts, 1 << 18):
                ids, ends, words = encoded(texts[lo:hi], codes)
                starts = np.concatenate([[0], ends[:-1]])
                target, place, is_end = ids >> 40, ids & 0xFFFFF, ids == END_CODE
                odds, whole = class_odds(weights, bias, feature_rows(ids))
                given = np.log10(np.maximum(odds[np.arange(len(ids)), target], 1e-37) / whole)
                own = np.where(is_end, log_end, np.where(place > 0, log_count[place], 0.0))
                rare = np.flatnonzero((place == 0) & ~is_end)
                tail = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, [0, *ends]), pa.int32()),
                                                pa.array([words[i] for i in rare.tolist()], pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(lo, hi - lo) for i in range(3)]
                    + [pa.array(ends - starts), pa.array(np.add.reduceat((place > 0) | is_end & (log_end > -1), starts, dtype=np.int64)),
                       pa.array(np.add.reduceat(own - log_all, starts)), pa.array(np.add.reduceat(own + given - log_class[target], starts)), tail],
                    names=["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rare"])

    first = saved(rows.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_known long, base_score double, score double, "
             "rare array<binary>"), "scores")
    rest = (first.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return first.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
