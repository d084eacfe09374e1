"""Periodic runs in texts: a passage of words said over and over, three times or more.

The words are appended one by one to a suffix automaton.  Its suffix links form a tree
whose path from the newest prefix to the root holds every suffix of the text so far.
Each node belongs to a *path segment* that remembers where its strings last ended; an
appended word gathers the segments on its path into one (the access of a link-cut tree)
and recolours it.  Where a segment's previous end lies no further back than its longest
string, that string stands twice in a row: a square, which is then extended to a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.blocks import covered, mixed
from retailflow.llm.common import chunks, hash_words, utf8

SHORTEST = 24
TIMES = 3
GRAM = 4
RUN_TYPE = "array<struct<start:int,length:int,period:int>>"


class Segment:
    """Neighbouring nodes of the suffix-link tree, shortest first, with one last end."""

    __slots__ = ("end", "nodes")

    def __init__(self, nodes: list[int], end: int):
        self.nodes, self.end = nodes, end


class LastEnds:
    """A suffix automaton that knows where each substring last ended."""

    def __init__(self):
        self.size, self.link, self.next = [0], [-1], [{}]
        self.segment: list[Segment | None] = [None]
        self.whole = 0

    def _node(self, size: int, link: int, following: dict) -> int:
        self.size.append(size)
        self.link.append(link)
        self.next.append(following)
        self.segment.append(None)
        return len(self.size) - 1

    def _split(self, node: int, word) -> int:
        """The node of the strings that ``node`` reaches by ``word``, parted from longer ones."""
        size, following, segment = self.size, self.next, self.segment
        old = following[node][word]
        if size[old] == size[node] + 1:
            return old
        part = self._node(size[node] + 1, self.link[old], following[old].copy())
        self.link[old] = part
        same = segment[part] = segment[old]
        same.nodes.insert(bisect_left(same.nodes, size[part], key=size.__getitem__), part)
        while node >= 0 and following[node].get(word) == old:
            following[node][word] = part
            node = self.link[node]
        return part

    def _cut_below(self, node: int) -> Segment:
        """The segment of ``node``, ending there; the nodes below keep their last end."""
        segment = self.segment[node]
        nodes = segment.nodes
        if nodes[-1] == node:
            return segment
        at = bisect_left(nodes, self.size[node], key=self.size.__getitem__) + 1
        if 2 * at > len(nodes):
            self._own(Segment(nodes[at:], segment.end))
            del nodes[at:]
            return segment
        upper = self._own(Segment(nodes[:at], segment.end))
        del nodes[:at]
        return upper

    def _own(self, segment: Segment) -> Segment:
        for node in segment.nodes:
            self.segment[node] = segment
        return segment

    def _join(self, upper: Segment, lower: Segment) -> Segment:
        """Both as one segment; the larger one takes in the other's nodes."""
        if len(upper.nodes) < len(lower.nodes):
            upper, lower = lower, upper
            upper.nodes[:0] = lower.nodes
        else:
            upper.nodes += lower.nodes
        for node in lower.nodes:
            self.segment[node] = upper
        return upper

    def append(self, word, place: int) -> list[tuple[int, int]]:
        """Add the word at ``place``: the previous end and the longest string of each segment on its path."""
        size, link, following = self.size, self.link, self.next
        node, new = self.whole, self._node(size[self.whole] + 1, 0, {})
        while node >= 0 and word not in following[node]:
            following[node][word] = new
            node = link[node]
        if node >= 0:
            link[new] = self._split(node, word)
        self.whole = new

        seen = []
        path = Segment([new], place)
        self.segment[new] = path
        node = link[new]
        while node:
            upper = self._cut_below(node)
            seen.append((upper.end, size[node]))
            node = link[upper.nodes[0]]
            path = self._join(upper, path)
        path.end = place
        return seen


def find_runs(words: Sequence, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    A run is a longest possible stretch with a smallest period ``p`` that is at least
    ``shortest`` words and ``times`` (two or more) periods long.
    """
    ends, known, runs = LastEnds(), {}, []
    for place, word in enumerate(words):
        for end, size in ends.append(word, place):
            period = place - end
            if period > size or known.get(period, -1) > place:
                continue
            start, stop = place - size - period + 1, place + 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            known[period] = stop
            if stop - start >= max(shortest, times * period):
                runs.append((start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def stretches(near: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every stretch of at least ``least`` true values."""
    step = np.diff(near.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(step == 1), np.flatnonzero(step == -1) - 1
    long = last - first + 1 >= least
    return first[long], last[long]


def likely_regions(words: list[bytes], sizes: np.ndarray, shortest: int = SHORTEST,
                   times: int = TIMES) -> list[tuple[int, int]]:
    """Parts of several texts (``sizes`` words each, one after the other) outside of which no run lies.

    In a run of length L and period p, L - p - 3 neighbouring runs of four words stand p
    words earlier too.  A stretch of m such places bounds the period by (m + 3) / (times - 1),
    which rules out repeats from further back; this is done until nothing changes.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    count = len(words) - GRAM + 1
    least = shortest - shortest // times - GRAM + 1
    if least < 1:  # too short to show in runs of four words: look everywhere
        ends = np.cumsum(sizes)
        return [*zip((ends - sizes).tolist(), ends.tolist())]
    if count < least:
        return []
    codes = mixed(hash_words(words) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    gram = codes[:count].copy()
    for k in range(1, GRAM):
        gram = gram * np.uint64(0xD6E8FEB86659FD93) + codes[k:k + count]
    order = np.argsort(gram, kind="stable")
    again = gram[order[1:]] == gram[order[:-1]]
    back = np.full(count, len(words))
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    back[owner[:count] != owner[GRAM - 1:]] = len(words)  # no stretch crosses from one text into the next
    near = back < len(words)
    while True:
        first, last = stretches(near, least)
        reach = (last - first + GRAM) // (times - 1)
        bound = np.zeros(count + 1, dtype=np.int64)
        bound[first], bound[last + 1] = reach, bound[last + 1] - reach
        now = back <= np.cumsum(bound)[:count]
        if (now == near).all():
            break
        near = now
    text_start = (np.cumsum(sizes) - sizes)[owner[first]]
    regions: list[tuple[int, int]] = []
    for low, high in zip(np.maximum(first - reach, text_start).tolist(), (last + GRAM).tolist()):
        if regions and low < regions[-1][1]:
            low, high = min(low, regions[-1][0]), max(high, regions.pop()[1])
        while regions and low < regions[-1][1]:
            low = min(low, regions.pop()[0])
        regions.append((low, high))
    return regions


def runs_of_texts(texts: list[list[bytes]], shortest: int = SHORTEST, times: int = TIMES) -> list[list[tuple]]:
    """The runs of each text; only parts that may hold one are put through the automaton."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(sizes) - sizes
    words = [word for text in texts for word in text]
    found: list[list[tuple]] = [[] for _ in texts]
    for low, high in likely_regions(words, sizes, shortest, times):
        text = int(np.searchsorted(starts, low, side="right")) - 1
        shift = low - int(starts[text])
        found[text] += [(start + shift, length, period)
                        for start, length, period in find_runs(words[low:high], shortest, times)]
    return found


def without_repeats(words: list[bytes], runs: list[tuple]) -> str:
    """The words that stay when every run is cut to its first period, joined by single spaces."""
    if runs:
        start, length, period = np.array(runs).T
        gone = covered(start + period, start + length, len(words))
        words = [word for word, cut in zip(words, gone.tolist()) if not cut]
    return b" ".join(words).decode("utf-8")


def periodic_runs(text: Column, shortest: int = SHORTEST, times: int = TIMES) -> Column:
    """A struct of a text's ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words are cut at ASCII white space and numbered from 0.  ``runs`` is sorted by start,
    then period, and empty for null, empty and short texts; ``collapsed`` is never null.
    """

    @F.pandas_udf(f"n_words long, runs {RUN_TYPE}, collapsed string")
    def detected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for part in chunks([batch.to_frame("text")]):
                texts = [utf8(text).split() for text in part["text"]]
                runs = runs_of_texts(texts, shortest, times)
                parts.append(pd.DataFrame({
                    "n_words": [len(words) for words in texts],
                    "runs": [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs],
                    "collapsed": [without_repeats(words, found) for words, found in zip(texts, runs)]}))
            yield pd.concat(parts) if parts else pd.DataFrame({"n_words": [], "runs": [], "collapsed": []})

    return detected(text)


def detect_runs(docs: DataFrame, result: str = "periodic") -> DataFrame:
    """Every row of ``docs``, whatever its other columns hold, with ``periodic_runs`` of its text as ``result``."""
    return docs.select("*", periodic_runs(F.col("text")).alias(result))
