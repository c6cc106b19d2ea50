"""Text quality by pairwise ranking (Bradley-Terry).

A document's score is a weighted sum of surface features.  The weights are
learnt from preference pairs, a good and a poor document each, by logistic
loss on the difference of their features: the model only has to put the good
one first.  Every labelled document takes part.  The cut between accepted and
rejected documents is a quantile of all their scores, taken at the share of poor
documents among them.

Defined results: a missing text counts as empty; empty texts have all features
zero but still get a score; equal texts get equal scores; an empty table gives
an empty result; without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.text import as_bytes

_SYMBOLS = np.frombuffer(b"#*$%&|<>!?.,;:()[]{}=+-_/\\\"'@~^", dtype=np.uint8)
N_FEATURES = 14 + len(_SYMBOLS)


def features(text: bytes | None) -> np.ndarray:
    """Shares of character kinds, word repetition and length figures of one text."""
    out = np.zeros(N_FEATURES, dtype=np.float64)
    if not text:
        return out
    chars = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words = text.split()
    n = len(words)
    if not n:
        return out
    size = len(text)
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:]))) if n > 1 else 1
    triples = len(set(zip(words, words[1:], words[2:]))) if n > 2 else 1
    lines = [x for x in text.split(b"\n") if x.strip()]
    letters = chars[65:91].sum() + chars[97:123].sum() + 1
    out[:14] = (
        chars[65:91].sum() / letters, chars[48:58].sum() / size, chars[128:].sum() / size,
        sum(map(len, words)) / n / 10, np.log1p(n) / 5, 1 - distinct / n, (1 - distinct / n) / np.log(n + 2),
        1 - pairs / max(1, n - 1), 1 - triples / max(1, n - 2), 1 - len(set(lines)) / len(lines),
        np.log1p(n / len(lines)) / 5, float(triples < 0.7 * (n - 2)), float(chars[65:91].sum() > 0.5 * letters),
        float(n < 5),
    )
    # A few symbols are normal and many are not: the square root lifts small shares.
    out[14:] = np.sqrt(chars[_SYMBOLS] / n).clip(0, 2)
    return out


@dataclass(frozen=True)
class RankingModel:
    """``score`` grows with quality; ``accept`` is its value at the quantile cut."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    accept: float = 0.7

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = self.scaled(rows) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(self.accept / (1 - self.accept)), -30, 30)))


UNTRAINED = RankingModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, 0.5)


def labelled_features(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """``doc_id, features, label`` of all labelled documents among the ``usable`` ids."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    known = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & usable).distinct())
    return docs.where(usable).select("doc_id", measured(as_bytes("text")).alias("features")).join(known, "doc_id")


def preferences(rows: DataFrame, model: RankingModel, opponents: int, least_pairs: int, n: int) -> DataFrame:
    """``difference, label``: each document's scaled features less those of one of the other kind.

    The other one is drawn from ``opponents`` documents of its kind.  Where there are few
    documents, each is compared several times, to make ``least_pairs`` in all.
    """
    order = F.xxhash64("doc_id", "features")
    pools = [model.scaled(np.array([r["features"] for r in rows.where(F.col("label") == kind).orderBy(order).limit(opponents).collect()]))
             for kind in (1, 0)]  # by the label of the document that they are compared with

    @F.pandas_udf("array<double>")
    def difference(values: pd.Series, kinds: pd.Series, draws: pd.Series) -> pd.Series:
        others = np.array([pools[kind][draw % len(pools[kind])] for kind, draw in zip(kinds, draws)])
        return pd.Series(list(model.scaled(np.stack(values.to_numpy())) - others), dtype=object)

    times = F.explode(F.sequence(F.lit(1), F.lit(max(1, -(-least_pairs // n)))))
    return (rows.select("*", times.alias("time"))
            .select(difference("features", "label", F.xxhash64("doc_id", "time")).alias("difference"), "label"))


def train(docs: DataFrame, labels: DataFrame, usable: Column, accept: float = 0.7, opponents: int = 3000,
          least_pairs: int = 40_000) -> RankingModel:
    """Fit weights and cut on all labelled documents among the ``usable`` ids."""
    rows = saved(labelled_features(docs, labels, usable), "labelled_features")
    poor, n = rows.agg(F.count_if(F.col("label") == 0), F.count("*")).first()
    if poor in (0, n):
        return UNTRAINED
    of = rows.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("of")).first()["of"]
    scale = RankingModel(of["mean"].toArray(), of["std"].toArray() + 1e-3, np.zeros(N_FEATURES), 0.0, accept)
    pairs = preferences(rows, scale, opponents, least_pairs, n).select(array_to_vector("difference").alias("features"), "label")
    learner = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=50)
    weights = learner.fit(pairs).coefficients.toArray()

    @F.pandas_udf("double")
    def ranked(values: pd.Series) -> pd.Series:
        return pd.Series(scale.scaled(np.stack(values.to_numpy())) @ weights)

    # The cut lies between the last score of the poor share and the next one; only scores near it are sorted.
    scores = saved(rows.select(ranked("features").alias("score")), "ranking_scores")
    around = F.array(*[F.lit(min(1.0, max(0.0, poor / n + d))) for d in (-0.005, 0.005)])
    low, high = scores.agg(F.percentile_approx("score", around, 100_000)).first()[0]
    below = scores.where(F.col("score") < low).count()
    beside = scores.where(F.col("score").between(low, high)).orderBy("score").offset(poor - 1 - below).limit(2).collect()
    return replace(scale, weights=weights, cut=float(np.mean([r["score"] for r in beside])))


def quality_score(model: RankingModel, text: str = "text") -> Column:
    """Score column between 0 and 1 for any DataFrame with a text column."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, N_FEATURES)))

    return scored(as_bytes(text))
