"""Content-defined blocks: how equal passages of different texts find each other.

A text is a sequence of units (words or bytes).  Each *window* of ``length`` units
is labelled with the smallest hash among its runs of ``grain`` units; neighbouring
windows with the same label form a block.  Labels and blocks depend on the text
inside the windows only, so a passage is cut the same way wherever it stands, and
equal windows always lie in blocks of the same label.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1


class Blocks(NamedTuple):
    """Label, content hash, and first and last window start of each block.

    ``inner`` marks rows that stand for windows known to repeat inside their text.
    """

    label: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray
    inner: np.ndarray


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, b, dtype=np.uint64))) for b in (BASE, inverse))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def prefix_sums(units: np.ndarray) -> np.ndarray:
    up, _ = powers(1 << max(12, len(units).bit_length()))
    return np.append(np.uint64(0), np.cumsum(units * up[:len(units)], dtype=np.uint64))


def span_hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hash of the units of each span, from the prefix sums of a text."""
    _, down = powers(1 << max(12, (len(sums) - 1).bit_length()))
    return mixed((sums[end] - sums[start]) * down[:len(sums)][start])


def run_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` units."""
    return span_hashes(sums, slice(0, max(0, len(sums) - size)), slice(size, None))


def least_ahead(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``size`` neighbouring values, and its first place."""
    place = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < size:
        step = min(span, size - span)
        ahead = values[step:] < values[:len(values) - step]
        place = np.where(ahead, place[step:], place[:len(place) - step])
        values = np.minimum(values[:len(values) - step], values[step:])
        span += step
    return values, place


def window_labels(sums: np.ndarray, length: int, grain: int) -> tuple[np.ndarray, np.ndarray]:
    """The label of every window and where it stands; empty for a text shorter than one."""
    if len(sums) <= length:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
    return least_ahead(run_hashes(sums, grain), length - grain + 1)


def cut_blocks(units: np.ndarray, length: int, grain: int, distinct: bool = False) -> Blocks:
    """All blocks of a text.

    A text that repeats one short run has one label throughout and is a single block.
    With ``distinct`` it is cut wherever the label's run stands at a new place, so that no
    block holds a window twice.
    """
    sums = prefix_sums(units)
    labels, place = window_labels(sums, length, grain)
    if not len(labels):
        return Blocks(*(np.zeros(0, dtype=t) for t in ("u8", "u8", "i8", "i8", "?")))
    mark = place if distinct else labels
    first = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
    last = np.append(first[1:], len(labels)) - 1
    content = span_hashes(sums, first, last + length) + (last - first).astype(np.uint64)
    return Blocks(labels[first], content, first, last, np.zeros(len(first), dtype=bool))


def fold_copies(blocks: Blocks) -> Blocks:
    """One of the equal blocks of a text, followed by an ``inner`` row per run of blocks that have an equal."""
    _, once, which, times = np.unique(blocks.content, return_index=True, return_inverse=True, return_counts=True)
    if len(once) == len(which):
        return blocks
    edge = np.diff((times[which] > 1).astype(np.int8), prepend=0, append=0)
    first, last = blocks.first[edge[:-1] == 1], blocks.last[edge[1:] == -1]
    none = np.zeros(len(first), dtype=np.uint64)
    inner = Blocks(none, none, first, last, np.ones(len(first), dtype=bool))
    return Blocks(*(np.concatenate([part[once], more]) for part, more in zip(blocks, inner)))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` units lie in one of the spans; parts beyond the text are ignored."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, np.clip(starts, 0, size), 1)
    np.add.at(steps, np.clip(ends, 0, size), -1)
    return np.cumsum(steps)[:size] > 0
