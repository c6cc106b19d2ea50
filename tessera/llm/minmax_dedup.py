"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Under each random permutation
both the smallest and the largest shingle are kept: two nearly independent
signature values for one hash evaluation.  Groups of four values form bands;
documents that agree in a band are candidates.  Every link is confirmed on the
full shingle sets: linked means a Jaccard similarity of 0.75 or more.

Documents with equal sets, which may be a third of a corpus, are first
collapsed to one representative.  A band bucket offers each member to two
pivots, its smallest and its largest id; for buckets of up to three members
these are all pairs.  Once the links found so far are joined into components,
larger buckets may still hold several.  There, members of the smaller components
are compared with the others, a chunk at a time.  So large groups cost a few rows
per member, and no pair within a bucket goes unseen, but for those whose four-bit
sketches rule a link out.

With 24 bands of four values, a pair at exactly 0.75 is missed with a
probability of 1e-4, and more similar pairs with less.

Defined results: documents without words and rows without id are linked with
nothing; rows that repeat an id are one document; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import saved
from tessera.llm.text import WordHashes, as_bytes, chunks_by_size, lower_words

SHINGLE = 5
PERMUTATIONS, BAND = 48, 4
BANDS = 2 * PERMUTATIONS // BAND
#: Sketches keep four bits of each signature value.  A pair at 0.75 differs in 22.5 of 96 values, with a deviation of 4.2.
MOST_DIFFERENT = 42

_RNG = np.random.default_rng(20)
_XOR = _RNG.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_MULTIPLY = _RNG.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(texts: list[bytes | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts, and how many each text has (repeats included)."""
    words = [lower_words(t) for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.concatenate([hashes.of(w) for w in words] + [np.zeros(SHINGLE, np.uint64)])
    rolled = flat[:-SHINGLE].copy()
    for j in range(1, SHINGLE):
        rolled = rolled * _BASE + flat[j:len(rolled) + j]
    ends = np.cumsum(counts)
    use = np.ones(len(rolled), dtype=bool)
    for j in range(1, SHINGLE):
        use[ends[counts >= SHINGLE] - j] = False
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):  # the whole sequence is one shingle
        start, end = ends[i] - counts[i], ends[i]
        use[start:end] = False
        use[start] = True
        rolled[start] = xxhash.xxh3_64_intdigest(b" ".join(words[i]), seed=1)
    return _mix(rolled[use]), np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))


def signature(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and four-bit sketches of the non-empty sets that start at ``starts``."""
    least = np.empty((PERMUTATIONS, len(starts)), np.uint64)
    most = np.empty_like(least)
    for k in range(PERMUTATIONS):
        values = (hashes ^ _XOR[k]) * _MULTIPLY[k]
        least[k] = np.minimum.reduceat(values, starts)
        most[k] = np.maximum.reduceat(values, starts)
    values = _mix(np.concatenate([least, most]))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * _BASE
    for j in range(BAND):  # values of one permutation never meet in a band
        keys = _mix(keys ^ values[j * BANDS:(j + 1) * BANDS]) * _BASE
    nibbles = (values & np.uint64(15)).astype(np.uint8).T
    sketch = np.ascontiguousarray(nibbles[:, ::2] << 4 | nibbles[:, 1::2])
    return np.ascontiguousarray(keys.T).view(np.int64), sketch.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, sketch`` of every row; the last three are null for empty sets."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in chunks_by_size(texts, 1 << 20):
                flat, counts = shingles(texts[lo:hi], hashes)
                full = np.flatnonzero(counts)
                starts = np.cumsum(counts)[full] - counts[full]
                size = np.zeros(hi - lo, np.int64)
                keys: list = [None] * (hi - lo)
                bands, sketch = list(keys), list(keys)
                if len(full):
                    band_keys, bits = signature(flat, starts)
                    for r, (i, s) in enumerate(zip(full.tolist(), starts.tolist())):
                        own = np.unique(flat[s:s + counts[i]])
                        size[i], keys[i] = len(own), xxhash.xxh3_128_digest(own.tobytes())
                        bands[i], sketch[i] = band_keys[r], bits[r]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(size), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.select("doc_id", as_bytes("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the distinct shingle hashes of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in chunks_by_size(texts, 1 << 20):
                flat, counts = shingles(texts[lo:hi], hashes)
                cuts = np.cumsum(counts)[:-1]
                sets = [np.unique(x).view(np.int64) for x in np.split(flat, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.select("doc_id", as_bytes("text").alias("text")).mapInArrow(run, f"doc_id {kind}, shingles array<long>")


def differing(x: Column, y: Column) -> Column:
    """In how many signature values two sketches differ."""
    total = F.lit(0)
    for i in range(2 * PERMUTATIONS // 16):
        bits = x[i].bitwiseXOR(y[i])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def having_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is among ``ids``, and a few others.

    The ids become a bitmap of their hashes, eight bits for each, so the texts
    are filtered where they are read and need not be shuffled for a join.
    """
    places = 8 * ids.count() + 1
    place = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(places))
    bitmaps = saved(ids.select(place().alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
                    .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")), "ids")
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("place", place()).withColumn("part", F.bitmap_bucket_number("place")).join(bitmaps, "part")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns))


def confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = saved(shingle_sets(having_ids(docs.select("doc_id", "text"), needed)), "shingles")
    left = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    right = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "b").join(right, "a")
            .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b").distinct())


def similar_in_blocks(members: DataFrame, askers: DataFrame, docs: DataFrame, percent: int, chunk: int = 500) -> DataFrame:
    """Pairs ``(a, b)`` of an asker and a member of its ``topic`` whose full shingle sets are similar enough.

    Both sides ``(topic, doc_id)`` are dealt into chunks of about ``chunk``
    documents, and a task compares one chunk with one other.  It gives only true
    links, so no pair moves, and no task holds more than two chunks.
    """
    parts = lambda side, name: side.groupBy("topic").agg(F.ceil(F.count("*") / chunk).cast("int").alias(name))
    counts = parts(members, "member_parts").join(parts(askers, "asker_parts"), "topic")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("doc_id"), F.col(name)).cast("int")
    rows = saved(members.join(counts, "topic").select(
        "topic", "doc_id", own("member_parts").alias("m"), every("asker_parts").alias("k"), F.lit(False).alias("asks")).unionAll(
        askers.join(counts, "topic").select(
            "topic", "doc_id", every("member_parts").alias("m"), own("asker_parts").alias("k"), F.lit(True).alias("asks"))), "chunks")
    sets = saved(shingle_sets(having_ids(docs, rows.select("doc_id").distinct())), "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        members, askers = group[~group["asks"]], group[group["asks"]]
        out: list[tuple] = []
        if len(members) and len(askers):
            names, size = members["doc_id"].to_numpy(), members["shingles"].map(len).to_numpy()
            flat = np.concatenate(members["shingles"].tolist())
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], np.repeat(np.arange(len(members)), size)[order]
            for name, own in zip(askers["doc_id"], askers["shingles"]):
                start, end = np.searchsorted(flat, own), np.searchsorted(flat, own, side="right")
                hits = end - start
                places = np.arange(hits.sum()) + np.repeat(start - np.cumsum(hits) + hits, hits)
                both = np.bincount(owner[places], minlength=len(members))
                near = 100 * both >= percent * (size + len(own) - both)
                out += [(min(name, m), max(name, m)) for m in names[near] if m != name]
        return pd.DataFrame(out, columns=["a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(sets, "doc_id").groupBy("topic", "m", "k").applyInPandas(compare, f"a {kind}, b {kind}").distinct()


def remaining_links(docs: DataFrame, members: DataFrame, found: DataFrame, classes: DataFrame, tried: DataFrame,
                    percent: int, crowd: int = 16) -> DataFrame:
    """Links between different components that still share a bucket of ``members (bucket, rep)``.

    In each such bucket, the members of a smaller component ask the larger ones:
    a component of one document makes a pair, one of more is compared in blocks.
    A bucket with over ``crowd`` components holds texts that share a passage but
    little else; there, members ask the largest component only, and those outside
    it are compared with each other in blocks.  So the rows that move grow with
    the members, not with their pairs.
    """
    component = F.coalesce("component", "rep").alias("component")
    placed = members.join(found.withColumnRenamed("node", "rep"), "rep", "left").select("bucket", "rep", component)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    parts = saved(placed.groupBy("bucket", "component").agg(F.min("rep").alias("one"))
                  .join(sizes, "component", "left").withColumn("size", F.coalesce("size", F.lit(1))), "parts")
    rank = F.struct("size", "component")
    several = parts.groupBy("bucket").agg(F.count("*").alias("n_parts"), F.max(rank).alias("top")).where("n_parts > 1")
    asked = parts.join(several, "bucket").select(
        "bucket", "component", "one", "size", (F.col("n_parts") > crowd).alias("crowded"), (rank == F.col("top")).alias("largest"))
    known = classes.select(F.col("rep").alias("one"), "sketch", "n")
    asker = saved(placed.join(asked.where(~F.col("largest")).drop("one"), ["bucket", "component"])
                  .withColumnRenamed("rep", "one").join(known, "one"), "askers")
    above = F.struct("x.size", "x.component") < F.struct("y.size", "y.component")
    likely = ((F.col("y.size") > 1) | (differing(F.col("x.sketch"), F.col("y.sketch")) <= MOST_DIFFERENT)
              & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")))
    asks = saved(asker.alias("x").join(asked.where("largest or not crowded").join(known, "one").alias("y"), "bucket")
                 .where(above & likely)
                 .select(F.col("x.one").alias("x"), F.col("y.component").alias("component"), F.col("y.one").alias("y"),
                         F.col("y.size").alias("size")).distinct(), "asks")
    single = (asks.where("size = 1").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
              .join(tried, ["a", "b"], "left_anti"))
    topic = lambda kind, name: F.concat(F.lit(kind), F.col(name).cast("string")).alias("topic")
    grouped = asks.where("size > 1").select("x", "component").distinct()
    whole = found.join(grouped.select("component").distinct(), "component")
    crowds = asker.where("crowded").select(topic("bucket ", "bucket"), F.col("one").alias("doc_id"))
    return confirmed(docs, saved(single, "pairs"), percent).unionAll(similar_in_blocks(
        whole.select(topic("component ", "component"), F.col("node").alias("doc_id")).unionAll(crowds),
        grouped.select(topic("component ", "component"), F.col("x").alias("doc_id")).unionAll(crowds), docs, percent))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest id that links lead to, its own included.
    """
    signed = saved(signatures(docs), "signatures")
    classes = saved(signed.where("doc_id is not null and set_key is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
                         F.first("sketch").alias("sketch")), "classes")
    similar = lambda m, n: 100 * F.least(m, n) >= percent * F.greatest(m, n)
    members = classes.select(F.explode("bands").alias("bucket"), "rep", "n")
    buckets = members.groupBy("bucket").agg(
        F.min("rep").alias("low"), F.min_by("n", "rep").alias("low_n"), F.max("rep").alias("high"),
        F.max_by("n", "rep").alias("high_n"), F.count("*").alias("size")).where("size > 1")
    offered = saved(members.join(buckets, "bucket"), "buckets")
    star = offered.where(F.col("rep") != F.col("low")).where(similar(F.col("n"), F.col("low_n"))).select(
        F.col("low").alias("a"), F.col("rep").alias("b")).unionAll(
        offered.where((F.col("rep") != F.col("high")) & (F.col("size") > 2)).where(similar(F.col("n"), F.col("high_n")))
        .select(F.col("rep").alias("a"), F.col("high").alias("b")))
    sketch = lambda name: classes.select(F.col("rep").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    pairs = saved(star.distinct().join(sketch("b"), "b").join(sketch("a"), "a")
                  .where(differing(F.col("sketch_a"), F.col("sketch_b")) <= MOST_DIFFERENT).select("a", "b"), "pairs")
    links = saved(confirmed(docs, pairs, percent), "links")
    found = connected_components(links)

    more = saved(remaining_links(docs, offered.where("size > 3").select("bucket", "rep"), found, classes, pairs, percent), "links")
    if not more.isEmpty():
        found = connected_components(links.unionAll(more))
    named = classes.select("set_key", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left")
    return (signed.join(named.select("set_key", F.coalesce("component", "rep").alias("component_id")), "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))
