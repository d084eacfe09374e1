"""Helpers shared by the text operators.

A *word* is a maximal run of characters other than ASCII white space (space
and U+0009 to U+000D); ``bytes.split`` cuts at exactly these, so the Python
helpers work on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.session import table_path
from retailflow.sinks.tables import stored as stored

WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_columns(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Some columns of a stored table (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def map_with_ids(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                 schema: str) -> DataFrame:
    """``mapInPandas`` on rows with a ``doc_id``, which is a text inside: pandas rounds whole numbers beside a null."""
    found = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(function, f"doc_id string, {schema}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def spread_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the first by a hash of ``key``; the same every run."""
    return rows.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(size)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds`` (null: 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def chunks(frames: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, which bounds the memory of what is made of them."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start:start + rows]


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def sigmoid(x):
    """Logistic function, safe for large arguments."""
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, dtype=float)))


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, equal in every process."""
    cells = np.empty(len(words), dtype=object)
    cells[:] = words
    return pd.util.hash_array(cells, categorize=False)
