"""Grouping of spelling variants across a corpus.

Words that differ by one letter are *near*.  A word whose near word is much more
frequent is taken for a variant of it, and chains of variants end in a root.

Finding near words compares no pairs.  Every word generates what it becomes by
deleting or replacing one letter (an insertion is the other word's deletion), and
each result is looked up in blocked Bloom filters of the vocabulary, one for each
word length.  The filters have a fixed greatest size and are broadcast; a larger
vocabulary only makes more of their answers wrong.  Results that pass, few as they
are, are joined with the vocabulary itself, which removes the wrong ones.

Defined results: missing texts have no words; repeated rows count again; a missing
id counts as empty text; equally frequent near words are told apart by code points;
an empty table gives no words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.text import as_bytes

#: Letters of words: a-z (after folding) and U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint64)
#: Bits of a filter block that each word sets.
BITS_PER_WORD = 5
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_counts(docs: DataFrame, min_length: int = 6, drop_every: int = 199, max_words: int = 500_000) -> DataFrame:
    """``word, n``: occurrences of all runs of letters of at least ``min_length`` code points.

    In one of ``drop_every`` pairs of document and run, chosen by a checksum, the
    run loses one letter; this plants misspellings whose origin is known.  Tasks
    add up counts and pass them on whenever they hold ``max_words``.
    """
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text:
                    prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    here = Counter(runs.findall(text.lower().decode("utf-8", "replace")))
                    for word in [w for w in here if zlib.crc32(w.encode(), prefix) % drop_every == 0]:
                        at = zlib.crc32(word.encode(), prefix) % len(word)
                        n, shorter = here.pop(word), word[:at] + word[at + 1:]
                        if len(shorter) >= min_length:
                            total[shorter] += n
                    total.update(here)
                if len(total) >= max_words:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                          names=["word", "n"])

    return (docs.select("doc_id", as_bytes("text").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with their bits well spread."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def block_bits(keys: np.ndarray) -> np.ndarray:
    """The bits that each key sets in its 64-bit block."""
    bits = np.zeros(len(keys), dtype=np.uint64)
    for i in range(BITS_PER_WORD):
        bits |= np.uint64(1) << ((keys >> np.uint64(6 * i)) & np.uint64(63))
    return bits


def powers(length: int) -> np.ndarray:
    return np.array([pow(_BASE, i, 1 << 64) for i in range(length)], dtype=np.uint64)


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, places, letters)``: words of one length as rows of a matrix of code points."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        text = "".join(words[i] for i in places.tolist())
        yield length, places, np.frombuffer(text.encode("utf-32-le"), dtype="<u4").reshape(-1, length).astype(np.uint64)


@dataclass(frozen=True)
class LengthFilters:
    """One blocked Bloom filter for each word length."""

    blocks: dict[int, np.ndarray]
    words: dict[int, int]

    def passes(self, length: int, keys: np.ndarray) -> np.ndarray:
        blocks = self.blocks[length]
        keys = mixed(keys)
        bits = block_bits(keys)
        return (blocks[(keys >> np.uint64(32)) % np.uint64(len(blocks))] & bits) == bits


def length_filters(vocabulary: DataFrame, bits_per_word: int = 16, max_blocks: int = 1 << 21) -> LengthFilters:
    """Filters of all words of ``vocabulary (word)``; together at most about ``max_blocks`` blocks of 8 bytes.

    Spark forms the blocks, and only the finished filters come to the driver.
    """
    words = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, max_blocks / max(1, sum(words.values()) * bits_per_word / 64))
    sizes = {length: max(1, int(n * share * bits_per_word / 64)) for length, n in words.items()}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in by_length(batch.column(0).to_pylist()):
                keys = mixed((letters * powers(length)).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), length)), pa.array(((keys >> np.uint64(32)) % np.uint64(sizes[length])).astype(np.int64)),
                     pa.array(block_bits(keys).view(np.int64))], names=["length", "block", "bits"])

    found = (vocabulary.select("word").mapInArrow(blocks, "length long, block long, bits long")
             .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
    length, block, bits = (found.column(i).to_numpy() for i in range(3))
    filters = {}
    for key, size in sizes.items():
        here = length == key
        filters[key] = np.zeros(size, dtype=np.uint64)
        filters[key][block[here]] = bits[here].view(np.uint64)
    return LengthFilters(filters, words)


def edits(letters: np.ndarray, filters: LengthFilters, room: int = 1 << 21) -> Iterator[tuple[int, int, int]]:
    """``(row, place, letter)`` of edits of equally long words that the filters know; letter 0 deletes.

    Replacing only by greater letters finds each pair once, and so does deleting
    only the first of equal letters in a row.
    """
    n, length = letters.shape
    power = powers(length)
    terms = letters * power
    total = terms.sum(axis=1, dtype=np.uint64)
    shorter = filters.words.get(length - 1, 0)
    alike = filters.words.get(length, 0) > 1
    shifted = letters[:, 1:] * power[:-1]  # the letters behind the deleted one move up
    kept = np.zeros_like(letters)
    kept[:, 1:] = np.cumsum(terms[:, :-1], axis=1, dtype=np.uint64)
    if shorter:
        behind = np.zeros_like(letters)
        behind[:, :-1] = np.cumsum(shifted[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        first = np.ones(letters.shape, dtype=bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        row, place = np.nonzero(first)
        known = filters.passes(length - 1, (kept + behind)[row, place])
        yield from ((r, p, 0) for r, p in zip(row[known].tolist(), place[known].tolist()))
    if alike:
        step = max(1, room // len(LETTERS))
        for start in range(0, n * length, step):
            at = np.arange(start, min(start + step, n * length))
            row, place = at // length, at % length
            old = letters[row, place]
            pick, letter = np.nonzero(LETTERS > old[:, None])
            keys = total[row[pick]] + (LETTERS[letter] - old[pick]) * power[place[pick]]
            known = filters.passes(length, keys)
            pick, letter = pick[known], letter[known]
            yield from zip(row[pick].tolist(), place[pick].tolist(), LETTERS[letter].tolist())


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words that differ by one letter, in both directions.

    ``vocabulary (word, n)`` holds each word once.
    """
    filters = vocabulary.sparkSession.sparkContext.broadcast(length_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0).to_pylist(), batch.column(1)
            for length, places, letters in by_length(words):
                rows, made = [], []
                step = max(1, (1 << 21) // length)
                for start in range(0, len(places), step):
                    for row, place, letter in edits(letters[start:start + step], filters.value):
                        rows.append(int(places[start + row]))
                        word = words[rows[-1]]
                        made.append(word[:place] + (chr(letter) if letter else "") + word[place + 1:])
                yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in rows], pa.string()), n.take(pa.array(rows, pa.int64())),
                                                  pa.array(made, pa.string())], names=["word", "n", "near"])

    likely = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    pairs = saved(likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near_words")
    return pairs.select("word", "near", "near_n").unionAll(pairs.select("near", "word", "n"))


def with_roots(variants: DataFrame) -> DataFrame:
    """Add ``root``, where following ``form`` from ``word`` ends; the word itself if it has no form.

    Each round follows twice as many steps as the one before.  Forms are more
    frequent than their variants, so there are no circles.
    """
    links = saved(variants.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        links = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return variants.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of at least ``min_count`` occurrences.

    ``form`` is the most frequent near word if it occurs at least ``dominance``
    times as often, else NULL.
    """
    vocabulary = saved(word_counts(docs, min_length).where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("near"))).alias("best"))
    strong = -F.col("best.minus_n") >= dominance * F.col("n")
    variants = saved(vocabulary.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(strong, -F.col("best.minus_n")).alias("form_n")), "variants")
    return with_roots(variants).select("word", "form", "root", "n", "n_near", "form_n")
