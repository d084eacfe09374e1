"""Quality rules: exact counts per text, and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams,
trained on labelled documents.  Texts are counted and scored in Arrow batches
and judged against fixed thresholds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import sigmoid, spread_sample, utf8
from retailflow.llm.profiles import byte_grams, shares, word_grams

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.3
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
CHAR_BUCKETS = WORD_BUCKETS = 2048
RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside a ``window``-word sequence that the text holds twice or more."""
    runs = list(zip(*(words[k:] for k in range(window))))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    covered = end = 0
    for start, run in enumerate(runs):
        if seen[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def profile(raw: bytes, words: list[bytes]) -> np.ndarray:
    """Root shares of the text's hashed character and word n-grams."""
    chars = shares([byte_grams(raw, 2, CHAR_BUCKETS), byte_grams(raw, 3, CHAR_BUCKETS)], CHAR_BUCKETS)
    return np.sqrt(np.concatenate([chars, shares([word_grams(words, WORD_BUCKETS)], WORD_BUCKETS)]))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the regression, and the calibration of its output."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, profiles: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (profiles @ self.weights) + self.offset)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Weights of a logistic regression by accelerated gradient descent (rows of norm about 1)."""
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    rate = 1 / (0.25 * max(1.0, float((x * x).sum(axis=1).max())) + penalty)
    for step in range(1, steps + 1):
        slope = x.T @ (sigmoid(x @ ahead) - y).astype(np.float32) / len(y) + penalty * ahead
        moved = (ahead - rate * slope).astype(np.float32)
        ahead = moved + np.float32((step - 1) / (step + 2)) * (moved - weights)
        weights = moved
    return weights


def calibrate(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling)."""
    good, bad = y.sum(), len(y) - y.sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.column_stack([raw, np.ones(len(raw))])
    fitted = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ fitted)
        slope = x.T @ (p - target) + 1e-3 * (fitted - [1.0, 0.0])
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fitted = fitted - step / max(1.0, np.abs(step).max())
    return max(float(fitted[0]), 1e-3), float(fitted[1])


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 3_000) -> QualityModel | None:
    """Fit on at most ``max_labelled`` labelled documents, the first by hash of their id.

    A fifth of them is kept out of the regression to calibrate its probabilities.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  None without labels
    of both kinds.
    """
    chosen = spread_sample(labels.where("doc_id is not null and quality is not null").select("doc_id", "quality"),
                           "doc_id", max_labelled)

    def profiled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [utf8(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "good": frame["quality"].astype(float),
                                "profile": [profile(t, t.split()).tobytes() for t in texts]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(profiled, "doc_id long, good double, profile binary").toPandas().sort_values("doc_id"))
    if rows.empty or rows["good"].nunique() < 2:
        return None
    x = np.frombuffer(b"".join(rows["profile"]), dtype=np.float32).reshape(len(rows), -1)
    y = rows["good"].to_numpy()
    kept_out = np.arange(len(y)) % 5 == 0
    if len(set(y[kept_out])) < 2 or len(set(y[~kept_out])) < 2:  # too few labels to keep any out
        kept_out = np.zeros(len(y), dtype=bool)
    weights = fit_logistic(x[~kept_out], y[~kept_out], penalty=1e-5, steps=400)
    judged = kept_out if kept_out.any() else ~kept_out
    return QualityModel(weights, *calibrate(x[judged] @ weights, y[judged]))


def quality_measures(text: Column, model: QualityModel | None) -> Column:
    """A struct of exact counts and the calibrated probability of good quality.

    Null texts count as empty: no words, all counts 0.  Without a model the
    probability is 1, so that only the fixed rules judge.
    """

    @F.pandas_udf(RESULT)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                raw = utf8(text)
                words = raw.split()
                good = 1.0 if model is None else float(model.probability(profile(raw, words)))
                chars = len(b"".join(words).decode("utf-8"))
                rows.append((len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), repeated_lines(raw),
                             repeated_words(words), good))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return measured(text)


def base_failed(measures: Column) -> Column:
    """Fewer than 10 words, or over 20 % of them repeated."""
    return ((measures["n_words"] < MIN_WORDS)
            | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]))


def is_kept(measures: Column) -> Column:
    """Not failed, and of good quality with a probability of at least ``MIN_PROBABILITY``."""
    return ~base_failed(measures) & (measures["probability"] >= MIN_PROBABILITY)


def judge_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, counts, ``base_failed`` and ``kept`` for every whole text, one row per input row."""
    found = docs.select("doc_id", quality_measures(F.col("text"), model).alias("m"))
    return found.select("doc_id", "m.*", base_failed(F.col("m")).alias("base_failed"),
                        is_kept(F.col("m")).alias("kept"))
