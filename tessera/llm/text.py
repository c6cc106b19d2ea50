"""Small text helpers shared by the operators of this package.

Words are runs of bytes other than ASCII white space; only A-Z is folded to
lower case.  Python's ``bytes`` methods have exactly that meaning and run at
memory speed, so tasks work on UTF-8 bytes rather than on ``str``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z in lower case; a missing text has none."""
    return text.lower().split() if text else []


class WordHashes(dict):
    """64-bit hashes by word, remembered for up to ``limit`` words.

    A word takes about 150 bytes in each Python process of an executor, and hashing a
    rare one again costs little, so the limit is low.
    """

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % F.lit(divisor)


def as_bytes(text_col: str) -> Column:
    return F.col(text_col).cast("binary")


def chunks_by_size(texts: list[bytes | None], budget: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``budget`` bytes, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= budget:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int,
                   seed: int = 7) -> list[tuple[bytes, int, str]]:
    """A bounded random sample ``(text, label, lang)`` of labelled documents, for fitting a classifier.

    At most ``per_class`` documents of either label come to the driver, chosen
    by a hash of their id.  ``usable`` says which ids may be learnt from.  The
    sampled ids are few by construction, so they are broadcast to the scan.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & usable))
    picked = known.where("label = 1").orderBy(order).limit(per_class).unionAll(
        known.where("label = 0").orderBy(order).limit(per_class))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    found = (docs.select("doc_id", as_bytes("text").alias("text"), lang.alias("lang"))
             .join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id"))
    rows = sorted((r["doc_id"], bytes(r["text"] or b""), r["label"], r["lang"] or "") for r in found.toLocalIterator())
    return [(text, label, lang) for _, text, label, lang in rows]
