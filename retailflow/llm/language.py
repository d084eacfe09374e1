"""Language identification with averaged subword embeddings.

Every run of 2 to 4 UTF-8 bytes of the lower-cased text is hashed to an
embedding; a text is the average of its embeddings, and a linear softmax gives
the language.  Both layers are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import spread_sample, utf8
from retailflow.llm.profiles import byte_grams, shares

BUCKETS = 4096
UNKNOWN = "und"


def subwords(text: str | None) -> np.ndarray:
    """Share of each hashed subword in a whole text; words are framed by single spaces."""
    raw = b" " + b" ".join(utf8(text.lower() if text else text).split()) + b" "
    return shares([byte_grams(raw, size, BUCKETS) for size in (2, 3, 4)], BUCKETS)


def has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the logits that each subword adds, and the lowest score that is trusted."""

    languages: list[str]
    subword_logits: np.ndarray
    bias: np.ndarray
    min_score: float

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        return softmax(profiles @ self.subword_logits + self.bias)


def fit_languages(x: np.ndarray, languages: np.ndarray, width: int = 16, passes: int = 20, rate: float = 0.5,
                  precision: float = 0.99, seed: int = 17) -> LanguageModel:
    """Train on rows of subword shares.

    A tenth of the rows stays out: its softmax temperature is fitted there, and
    ``min_score`` is the lowest score above which ``precision`` of its rows are right.
    """
    names, y = np.unique(languages, return_inverse=True)
    draw = np.random.default_rng(seed)
    gain = np.float32(np.sqrt(BUCKETS))  # shares are tiny; this keeps both layers' gradients alike
    embed = draw.normal(0, 0.1, (x.shape[1], width)).astype(np.float32)
    weigh = np.zeros((width, len(names)), dtype=np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    order = draw.permutation(len(y))
    out, rest = np.split(order, [len(y) // 10])
    truth = np.eye(len(names), dtype=np.float32)[y]
    for epoch in range(passes):
        step = np.float32(rate * (1 - epoch / passes))
        for part in np.array_split(draw.permutation(rest), max(1, len(rest) // 32)):
            inner = x[part] * gain
            hidden = inner @ embed
            error = (softmax(hidden @ weigh + bias) - truth[part]) / np.float32(len(part))
            back = inner.T @ (error @ weigh.T)
            weigh -= step * (hidden.T @ error)
            embed -= step * back
            bias -= step * error.sum(axis=0)
    table = gain * (embed @ weigh)
    tested = out if len(out) else rest
    logits = x[tested] @ table + bias
    heats = np.geomspace(1, 50, 60)  # held-out rows may all be right; never sharpen on that account
    losses = [-np.log(softmax(logits / h)[np.arange(len(tested)), y[tested]] + 1e-9).mean() for h in heats]
    heat = heats[int(np.argmin(losses))]
    score = softmax(logits / heat)
    best = np.argsort(-score.max(axis=1), kind="stable")
    right = np.cumsum(score.argmax(axis=1)[best] == y[tested][best]) / np.arange(1, len(best) + 1)
    trusted = np.flatnonzero(right >= precision)
    min_score = float(score.max(axis=1)[best][trusted[-1]]) if len(trusted) else 1.0
    return LanguageModel([str(n) for n in names], (table / heat).astype(np.float32), bias / heat, min_score)


def train_languages(docs: DataFrame, max_labelled: int = 4_000) -> LanguageModel | None:
    """Fit on at most ``max_labelled`` rows of ``doc_id``, ``text``, ``lang``, the first by hash of their id.

    Rows without an id, a language or a letter teach nothing.  None when no row is left.
    """
    labelled = docs.where("doc_id is not null and lang is not null")
    chosen = spread_sample(labelled.select("doc_id"), "doc_id", max_labelled).distinct()

    def profiled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame["text"].map(has_letter).astype(bool)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang": frame["lang"],
                                "profile": [subwords(t).tobytes() for t in frame["text"]]})

    rows = (labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(profiled, "doc_id long, lang string, profile binary").toPandas()
            .sort_values(["doc_id", "lang"]))
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["profile"]), dtype=np.float32).reshape(len(rows), -1)
    return fit_languages(x, rows["lang"].to_numpy(dtype=str))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score``, ``trusted``.

    ``score`` is the calibrated probability of the predicted language; below the
    model's ``min_score`` a prediction is not ``trusted``.  Null texts, texts
    without a letter, and all texts when there is no model give ``und`` with score
    0.  One row per input row.
    """

    @F.pandas_udf("lang_pred string, score double, trusted boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                if model is None or not has_letter(text):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                scores = model.scores(subwords(text)[None, :])[0]
                best = int(scores.argmax())
                rows.append((model.languages[best], float(scores[best]), bool(scores[best] >= model.min_score)))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "trusted"])

    return docs.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.*")
