"""Toxicity by a small convolutional text classifier.

A word is embedded as the sum of two hashed vectors, one for the word and one
for its first letters, so unseen forms of a known stem are recognised.  Filters
over one, two and three neighbouring words are pooled by their maximum over
the whole text and weighed by a logistic layer.  Training is plain numpy on a
bounded labelled sample; scoring runs in batches on the executors.

The score uses the text alone.  A decision threshold is calibrated for each
language on top of it, from training scores of that language.

Defined results: missing and empty texts are scored as one empty window; texts
of any length are scored whole, in pieces that overlap; an empty table gives an
empty result; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes, labelled_texts, lower_words

WIDTHS = (1, 2, 3)
GAP = max(WIDTHS) - 1
BUCKETS = 1 << 15
STEM = 4


class WordCodes(dict):
    """Two embedding rows by word, packed into one integer; row 0 is the gap between texts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        whole = 1 + xxhash.xxh3_64_intdigest(word) % (BUCKETS - 1)
        stem = 1 + xxhash.xxh3_64_intdigest(word[:STEM], seed=1) % (BUCKETS - 1)
        code = self[word] = whole << 16 | stem
        return code


def encode(texts: list[bytes | None], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of all texts, each followed by a gap, and where each text starts."""
    words = [lower_words(t) for t in texts]
    ends = np.cumsum([len(w) + GAP for w in words])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
    for start, w in zip(starts, words):
        out[start:start + len(w)] = np.fromiter(map(codes.__getitem__, w), dtype=np.int64, count=len(w))
    return out, starts


@dataclass
class ConvNet:
    """Weights: ``stems`` and ``words`` embeddings, one filter bank per width, a logistic layer."""

    words: np.ndarray
    stems: np.ndarray
    banks: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    base: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def windows(self, codes: np.ndarray) -> np.ndarray:
        """Filter values at every position; a window may reach into the gap behind its text."""
        x = self.words[codes >> 16] + self.stems[codes & 0xFFFF]
        parts = []
        for width, bank in zip(WIDTHS, self.banks):
            y = x @ bank[0]
            for j in range(1, width):
                y[:-j] += x[j:] @ bank[j]
            parts.append(y)
        return np.concatenate(parts, axis=1)

    def logits(self, texts: list[bytes | None], codes: WordCodes, piece: int = 8_000) -> np.ndarray:
        """Scores before the logistic function, for at most ``piece`` words at a time."""
        ids, starts = encode(texts, codes)
        best = np.full((len(texts), len(self.out)), -np.inf, dtype=np.float32)
        for lo in range(0, len(ids), piece):
            values = self.windows(ids[lo:lo + piece + GAP])[:piece]
            first = np.searchsorted(starts, lo, side="right") - 1
            last = np.searchsorted(starts, lo + len(values), side="left")
            cuts = np.maximum(starts[first:last] - lo, 0)
            best[first:last] = np.maximum(best[first:last], np.maximum.reduceat(values, cuts, axis=0))
        return np.maximum(best + self.bias, 0) @ self.out + self.base

    def score(self, texts: list[bytes | None], codes: WordCodes) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts, codes), -30, 30))) if len(texts) else np.zeros(0)


def fit(texts: list[bytes], labels: list[int], langs: list[str], size: int = 16, filters: int = 12, epochs: int = 8,
        rate: float = 0.05, batch: int = 32, seed: int = 0) -> ConvNet:
    """Train by Adagrad on logistic loss; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    n_out = filters * len(WIDTHS)
    net = ConvNet(
        rng.normal(0, 0.02, (BUCKETS, size)).astype(np.float32), rng.normal(0, 0.02, (BUCKETS, size)).astype(np.float32),
        [rng.normal(0, 0.3, (w, size, filters)).astype(np.float32) for w in WIDTHS],
        np.full(n_out, 0.05, np.float32), rng.normal(0, 0.3, n_out).astype(np.float32), 0.0)
    net.words[0] = net.stems[0] = 0
    y = np.array(labels, dtype=np.float32)
    if not 0 < y.sum() < len(y):
        net.out[:], net.base = 0, -30.0
        return net
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum()))).astype(np.float32)
    codes = WordCodes()
    coded = [encode([t], codes)[0] for t in texts]
    seen = {k: np.full(v.shape, 1e-4, np.float32) for k, v in
            [("words", net.words), ("stems", net.stems), ("bias", net.bias), ("out", net.out)]}
    seen_banks = [np.full(b.shape, 1e-4, np.float32) for b in net.banks]

    def step(param: np.ndarray, past: np.ndarray, grad: np.ndarray, rows=slice(None)) -> None:
        past[rows] += grad * grad
        param[rows] -= rate * grad / np.sqrt(past[rows])

    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            tops, places = np.empty((len(part), n_out), np.float32), []
            for r, i in enumerate(part):
                values = net.windows(coded[i])
                at = values.argmax(axis=0)
                tops[r] = values[at, np.arange(n_out)]
                places.append(at)
            hidden = np.maximum(tops + net.bias, 0)
            wrong = (1 / (1 + np.exp(-np.clip(hidden @ net.out + net.base, -30, 30))) - y[part]) * weight[part] / len(part)
            back = wrong[:, None] * net.out * (hidden > 0)
            bank_grads = [np.zeros_like(b) for b in net.banks]
            rows, grads = [], []
            for r, i in enumerate(part):
                ids = coded[i]
                for k, width in enumerate(WIDTHS):
                    cols = slice(k * filters, (k + 1) * filters)
                    g = back[r, cols]
                    for j in range(width):
                        at = places[r][cols] + j
                        inside = at < len(ids)
                        row = np.where(inside, ids[np.minimum(at, len(ids) - 1)], 0)
                        x = net.words[row >> 16] + net.stems[row & 0xFFFF]
                        bank_grads[k][j] += (x * g[:, None]).T
                        rows.append(row)
                        grads.append(g[:, None] * net.banks[k][j].T)
            row, grad = np.concatenate(rows), np.concatenate(grads)
            for name, index in (("words", row >> 16), ("stems", row & 0xFFFF)):
                used, inverse = np.unique(index, return_inverse=True)
                total = np.zeros((len(used), size), np.float32)
                np.add.at(total, inverse, grad)
                total[used == 0] = 0
                step(getattr(net, name), seen[name], total, used)
            step(net.out, seen["out"], hidden.T @ wrong + 1e-5 * net.out)
            step(net.bias, seen["bias"], back.sum(0))
            net.base -= rate * float(wrong.sum())
            for b, past, g in zip(net.banks, seen_banks, bank_grads):
                step(b, past, g + 1e-5 * b)
    net.thresholds = calibrate(net.score(texts, codes), y, np.array(langs))
    return net


def calibrate(scores: np.ndarray, labels: np.ndarray, langs: np.ndarray, least: int = 20) -> dict[str, float]:
    """The threshold of best balanced accuracy by language; under ``least`` labels of a kind, the one of all ("")."""
    def best(s: np.ndarray, y: np.ndarray) -> float:
        cuts = np.quantile(s, np.linspace(0, 1, 200))
        gain = [(s[y == 1] >= c).mean() + (s[y == 0] < c).mean() for c in cuts]
        top = np.flatnonzero(np.isclose(gain, max(gain)))
        return float((cuts[top[0]] + cuts[top[-1]]) / 2)

    found = {"": best(scores, labels)}
    for lang in np.unique(langs):
        mine = langs == lang
        if lang and min((labels[mine] == 1).sum(), (labels[mine] == 0).sum()) >= least:
            found[str(lang)] = best(scores[mine], labels[mine])
    return found


def train(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 2500) -> ConvNet:
    """Fit on at most ``per_class`` labelled documents of either kind among the ``usable`` ids."""
    sample = labelled_texts(docs, labels, "toxic", usable, per_class)
    return fit([t for t, _, _ in sample], [y for _, y, _ in sample], [lang for _, _, lang in sample])


def toxicity_score(net: ConvNet, text: str = "text") -> Column:
    """Score column between 0 and 1 for any DataFrame with a text column."""
    codes = WordCodes()

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series(np.concatenate([net.score(rows[i:i + 256], codes) for i in range(0, len(rows), 256)] or [[]]))

    return scored(as_bytes(text))


def language_threshold(net: ConvNet, lang: str = "lang") -> Column:
    """Calibrated threshold of a row's language; unknown languages get the common one."""
    common = F.lit(net.thresholds.get("", 0.5))
    own = [(k, v) for k, v in net.thresholds.items() if k]
    if not own:
        return common
    table = F.create_map(*[F.lit(x) for pair in own for x in pair])
    return F.coalesce(F.try_element_at(table, F.coalesce(F.col(lang), F.lit(""))), common)
