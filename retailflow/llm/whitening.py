"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X.  Each step multiplies X by a
direction and Xᵀ by the result, both where the rows lie, in one pass; only sums as long
as a vector leave the tasks.  The left Lanczos vectors are as long as the table, so they
are never made: each is X times a short vector, which is kept instead, and both sides
are fully reorthogonalised in that form.  The singular values of the small bidiagonal
matrix are those of X; with the right Lanczos vectors they give the components and the
standard deviations along them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from retailflow.llm.common import stored

COMPONENTS = 32
ROWS_IN_BLOCK = 8192
SETTLED = 1e-15  # of the largest singular value: what a finished component may still change by
NOTHING = 1e-12  # of the largest singular value: counts as zero


class Whitening(NamedTuple):
    """What is learned from a table of vectors.

    ``sums`` are exact for whole numbers while they stay below 2**53.  ``components`` has
    a unit vector per row, by falling ``deviations``; ``variance`` is that of all
    dimensions together.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float

    def explained(self) -> np.ndarray:
        """Share of the whole variance that lies along each component."""
        return self.deviations ** 2 / self.variance if self.variance else self.deviations


def is_finite_vector(vector: Column) -> Column:
    """True for a vector without null, infinite and undefined entries."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows with a finite vector of the length that most of them have (of equally frequent ones the longest)."""
    rows = rows.where(is_finite_vector(F.col(vector)) & (F.size(vector) > 0))
    width = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(vector) == (width["width"] if width else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of an array that ``part`` makes of each; empty without rows.

    Each task sends one row per entry, and Spark adds them up.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(sums, key=lambda r: r["at"])])


def centred_blocks(vectors: DataFrame, shift: np.ndarray) -> DataFrame:
    """The vectors less ``shift`` in packed blocks of rows, in single precision where that loses nothing."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(matrix(batch.column(0)) - shift)
            rows += batch.num_rows
            if rows >= ROWS_IN_BLOCK:
                yield block(waiting)
                waiting, rows = [], 0
        if rows:
            yield block(waiting)

    def block(parts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(parts)
        short = values.astype(np.float32)
        exact = (short == values).all()
        return pa.RecordBatch.from_arrays(
            [pa.array([len(values)], pa.int32()), pa.array([(short if exact else values).tobytes()], pa.binary())],
            ["n", "data"])

    return stored(vectors.mapInArrow(packed, "n int, data binary"), "vector-blocks")


def unpacked(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The matrices of a batch of blocks."""
    for n, data in zip(batch.column(0).to_pylist(), batch.column(1)):
        raw = data.as_buffer()
        kind = np.float32 if raw.size == 4 * n * width else np.float64
        yield np.frombuffer(raw, dtype=kind).reshape(n, width).astype(np.float64)


def orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The part of a vector that is orthogonal to the given unit vectors."""
    for _ in range(2 if others else 0):
        vector = vector - np.array(others).T @ (np.array(others) @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right singular vectors (as rows), at most ``wanted``.

    ``product(t)`` is XᵀXt.  When the directions reached from the start are used up, as
    with repeated singular values, it goes on from a new direction.
    """
    draw = np.random.default_rng(0)
    right: list[np.ndarray] = []  # v
    left: list[np.ndarray] = []  # w, where u = Xw
    images: list[np.ndarray] = []  # Xᵀu
    across, above, top = [], [], 0.0
    after = draw.standard_normal(width)
    after, beta = after / np.linalg.norm(after), 0.0
    while True:
        right.append(after)
        step = after - beta * left[-1] if left else after
        image = product(step)
        for _ in range(2 if left else 0):
            share = np.array(left) @ image
            step, image = step - share @ np.array(left), image - share @ np.array(images)
        alpha = np.sqrt(max(0.0, step @ image))
        top = max(top, alpha)
        empty = alpha <= NOTHING * top
        across.append(0.0 if empty else alpha)
        left.append(np.zeros(width) if empty else step / alpha)
        images.append(np.zeros(width) if empty else image / alpha)
        rest = orthogonal(images[-1] - across[-1] * after, right)
        beta = float(np.linalg.norm(rest))
        ends, values, vectors = np.linalg.svd(np.diag(across) + np.diag(above, 1))
        settled = len(right) > wanted and (beta * np.abs(ends[-1, :wanted]) <= SETTLED * values[0]).all()
        if len(right) == width or (settled and beta > NOTHING * top):
            break
        if beta <= NOTHING * top:
            rest, beta = orthogonal(draw.standard_normal(width), right), 0.0
        after = rest / np.linalg.norm(rest)
        above.append(beta)
    keep = np.flatnonzero(values > NOTHING * max(values[0], 1e-300))[:wanted]
    found = vectors[keep] @ np.array(right)
    return values[keep], found / np.linalg.norm(found, axis=1, keepdims=True)


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the main components of a table's vectors, and the deviations along them.

    Vectors with null or non-finite entries, and of another length than most, are left
    out.  Directions without any variance give no component; a table without vectors, or
    with equal ones only, gives none at all.  Repeated rows count as often as they stand.
    """
    vectors = usable_vectors(rows, vector).select(vector)
    sums = summed(vectors, lambda batch: np.append(matrix(batch.column(0)).sum(axis=0), batch.num_rows))
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, count = sums[:-1], int(sums[-1])
    shift = np.round(sums / count)
    rest = (sums - count * shift) / count
    width = len(sums)
    blocks = centred_blocks(vectors, shift)

    def times(direction: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            return sum((x - rest).T @ ((x - rest) @ direction) for x in unpacked(batch, width))

        return summed(blocks, part)

    squares = summed(blocks, lambda batch: np.array([sum(((x - rest) ** 2).sum() for x in unpacked(batch, width))]))
    if not squares[0]:
        return Whitening(count, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    values, found = bidiagonalise(times, width, min(components, width))
    return Whitening(count, sums, found, values / np.sqrt(count), float(squares[0]) / count)


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", result: str = "whitened") -> DataFrame:
    """The rows with a usable vector, and its coordinates along the components in units of their deviations.

    All columns of ``rows`` are kept; ``result`` is an array with one entry per component.
    """
    if not model.count:
        return rows.where(F.lit(False)).withColumn(result, F.array().cast("array<double>"))
    shift = np.round(model.sums / model.count)
    rest = (model.sums - model.count * shift) / model.count
    scale = (model.components / model.deviations[:, None]).T
    known = rows.where(is_finite_vector(F.col(vector)) & (F.size(vector) == len(model.sums)))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (matrix(batch.column(vector)) - shift - rest) @ scale
            ends = pa.array(np.arange(len(found) + 1) * scale.shape[1], pa.int32())
            yield batch.append_column(result, pa.ListArray.from_arrays(ends, pa.array(found.ravel())))

    return known.mapInArrow(projected, StructType([*known.schema.fields, StructField(result, ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, result: str = "whitened") -> float:
    """The largest absolute entry of the whitened coordinates' covariance less the identity; 0 without any."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column(0))
        return np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])

    sums = summed(whitened.select(result).where(F.size(result) > 0), part)
    if not len(sums):
        return 0.0
    width = int(np.sqrt(len(sums)))  # 1 + k + k² entries
    mean = sums[1:width + 1] / sums[0]
    return float(np.abs(sums[width + 1:].reshape(width, width) / sums[0] - np.outer(mean, mean) - np.eye(width)).max())
