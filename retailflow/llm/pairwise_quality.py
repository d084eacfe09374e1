"""Document quality by Bradley-Terry ranking.

All labelled documents form preference pairs (good before bad).  Logistic loss on the
difference of their features gives a linear score, in which a difference of 1
multiplies the odds of being preferred by e.  A quantile of the labelled scores
splits good from bad.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import map_with_ids, sigmoid, stored, utf8

SYMBOLS = np.frombuffer(b"#*$%&|<>!=~^_{}[]\\@+", dtype=np.uint8)
STOPS = np.frombuffer(b".,;:?-'\"()", dtype=np.uint8)
MEASURES = ["symbol_share", "upper_share", "digit_share", "stop_share", "repeated_words", "repeated_neighbours",
            "repeated_lines", "word_bytes", "log_words", "line_words"]
PRODUCTS = [(i, j) for i in range(len(MEASURES)) for j in range(i, len(MEASURES))]
BINS_PER_UNIT = 64
MOST_STEPS = 25
FENCE = 10_000  # accuracy of the approximate quantiles: one part in so many


def measure(text: str | None) -> list[float]:
    """Numbers that describe how a whole text is written; zeros for an empty one."""
    raw = utf8(text)
    words = raw.split()
    if not words:
        return [0.0] * len(MEASURES)
    of_byte = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        of_byte[SYMBOLS].sum(), of_byte[65:91].sum(), of_byte[48:58].sum(), of_byte[STOPS].sum(),
        1 - len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        min(len(raw) / len(words), 50) / 10,
        np.log1p(len(words)) / 5,
        np.log1p(len(words) / len(lines)) / 5,
    ]


@dataclass(frozen=True)
class PairwiseRanker:
    """A fitted ranking: score weights, and the score that splits good from bad."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    cut_quantile: float
    threshold: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut falls on ``threshold``."""
        ranks = (measures - self.centre) / self.scale @ self.weights
        return sigmoid(ranks - self.cut + np.log(self.threshold / (1 - self.threshold)))


def quantile_cut(ranked: DataFrame) -> tuple[float, float]:
    """The score at the quantile that is the share of bad labels, and that quantile.

    ``ranked`` has ``rank`` and ``good``.  As many documents fall below the cut as are
    bad; it lies midway between two scores.  Approximate quantiles fence these two in,
    and only the few distinct scores between the fences are looked at one by one.
    """
    rows, bad = ranked.agg(F.count("*"), F.count_if(~F.col("good"))).first()
    around = [max(0.0, bad / rows - 2 / FENCE), min(1.0, bad / rows + 2 / FENCE)]
    low, high = ranked.agg(F.percentile_approx("rank", F.array(*map(F.lit, around)), FENCE)).first()[0]
    below = ranked.where(F.col("rank") < low).count()
    near = ranked.where(F.col("rank").between(low, high)).groupBy("rank").count().orderBy("rank").collect()
    upto = below + np.cumsum([r["count"] for r in near])
    two = [near[min(int(np.searchsorted(upto, nth)), len(near) - 1)]["rank"] for nth in (bad, bad + 1)]
    return sum(two) / 2, bad / rows


def pair_slope(bins: pd.DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the mean log-likelihood over all pairs of a good and a bad document.

    A row of ``bins`` sums up documents of one label and nearly the same score: ``good``,
    their number ``n``, the sums of their features and of the products of these.
    """
    size = len(weights)
    good = bins["good"].to_numpy(dtype=bool)
    n = bins["n"].to_numpy(dtype=float)
    sums = bins[[f"s{i}" for i in range(size)]].to_numpy(dtype=float)
    products = np.empty((len(bins), size, size))
    for i, j in PRODUCTS:
        products[:, i, j] = products[:, j, i] = bins[f"p{i}_{j}"]
    ranks = sums @ weights / n
    lost = sigmoid(ranks[~good] - ranks[good][:, None])
    bend = lost * (1 - lost)
    pairs = n[good].sum() * n[~good].sum()
    slope = (lost @ n[~good]) @ sums[good] - (n[good] @ lost) @ sums[~good]
    mixed = sums[good].T @ bend @ sums[~good]
    curve = (np.tensordot(bend @ n[~good], products[good], 1) + np.tensordot(n[good] @ bend, products[~good], 1)
             - mixed - mixed.T)
    return slope / pairs, curve / pairs


def fit_ranker(measured: DataFrame, threshold: float = 0.3, penalty: float = 1e-3) -> PairwiseRanker | None:
    """Fit by Newton steps on all pairs of a good and a bad document; None without both labels.

    ``measured`` has a column per measure and ``good``.  What a document adds to the
    likelihood depends on its own score and on how many of the other label have which
    score, so each step sums up the documents by label and score, in steps of
    ``1 / BINS_PER_UNIT``, and pairs these sums.
    """
    names = [F.col(name) for name in MEASURES]
    found = measured.agg(F.count_distinct("good").alias("labels"), F.array(*map(F.avg, names)).alias("centre"),
                         F.array(*map(F.stddev_pop, names)).alias("scale")).first()
    if found["labels"] < 2:
        return None
    # Rounded, as sums differ in their last digits with the order of the rows.
    centre, scale = np.round(found["centre"], 9), np.round(found["scale"], 9) + 1e-6
    scaled = measured.select("good", *[((name - float(c)) / float(s)).alias(f"x{i}")
                                       for i, (name, c, s) in enumerate(zip(names, centre, scale))])
    columns = [F.col(f"x{i}") for i in range(len(names))]

    def ranks(weights: np.ndarray) -> Column:
        return sum((x * float(w) for x, w in zip(columns, weights)), F.lit(0.0))

    weights = np.zeros(len(names))
    for _ in range(MOST_STEPS):
        bins = scaled.groupBy("good", F.round(ranks(weights) * BINS_PER_UNIT).alias("bin")).agg(
            F.count("*").alias("n"), *[F.sum(x).alias(f"s{i}") for i, x in enumerate(columns)],
            *[F.sum(columns[i] * columns[j]).alias(f"p{i}_{j}") for i, j in PRODUCTS]).toPandas()
        slope, curve = pair_slope(bins, weights)
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    weights = np.round(weights, 6)
    return PairwiseRanker(centre, scale, weights, *quantile_cut(scaled.select("good", ranks(weights).alias("rank"))), threshold)


def train_ranker(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> PairwiseRanker | None:
    """Fit on all labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad; null is no label).  None without labels of both kinds.
    """
    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.array([measure(t) for t in frame["text"]]).reshape(-1, len(MEASURES))
            yield pd.DataFrame(found, columns=MEASURES).assign(doc_id=frame["doc_id"].to_numpy())

    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    # Measured before the join, which then moves a few numbers instead of the texts.
    numbers = map_with_ids(docs.select("doc_id", "text").where("doc_id is not null"), measured,
                           ", ".join(f"{name} double" for name in MEASURES))
    return fit_ranker(stored(numbers.join(known, "doc_id").drop("doc_id"), "quality-measures"), threshold)


def rank_quality(docs: DataFrame, ranker: PairwiseRanker | None) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1, higher is better).

    Empty and null texts are scored by their (zero) measures; without a ranker
    every score is 0.5.  One row per input row.
    """
    if ranker is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.array([measure(t) for t in batch]).reshape(-1, len(MEASURES))
            yield pd.Series(ranker.score(found))

    return docs.select("doc_id", score("text").alias("score"))
