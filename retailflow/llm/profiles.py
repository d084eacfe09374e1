"""Hashed n-gram profiles of whole texts, for linear models in numpy."""

from __future__ import annotations

import numpy as np

from retailflow.llm.common import hash_words

MIX = np.uint32(2654435761)


def byte_grams(raw: bytes, size: int, buckets: int) -> np.ndarray:
    """The bucket of every run of ``size`` (up to 4) UTF-8 bytes; ``buckets`` is a power of two."""
    units = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    count = max(0, len(units) - size + 1)
    gram = np.zeros(count, dtype=np.uint32)
    for k in range(size):
        gram |= units[k:k + count] << np.uint32(8 * k)
    return (gram * MIX + np.uint32(size)) >> np.uint32(32 - buckets.bit_length() + 1)


def word_grams(words: list[bytes], buckets: int) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words."""
    single = hash_words(words)
    pair = single[:-1] * np.uint64(31) + single[1:]
    mixed = np.concatenate([single, pair]) * np.uint64(0x9E3779B97F4A7C15)
    return mixed >> np.uint64(64 - buckets.bit_length() + 1)


def shares(grams: list[np.ndarray], buckets: int) -> np.ndarray:
    """Share of a text's n-grams in each bucket; zeros for a text without any."""
    total = sum(np.bincount(g.astype(np.int64), minlength=buckets) for g in grams)
    return (total / max(1, total.sum())).astype(np.float32)
