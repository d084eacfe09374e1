"""Repeated passages removed by relative Lempel-Ziv parsing.

The corpus itself is the reference.  It is indexed in content-defined blocks, each
with the first place that holds it.  A block that an earlier document has is matched
whole; where a repeated passage starts or ends inside a block, the 50-word windows at
that border are looked up one by one.  Matches that go on in the same source are joined,
and each document is factored greedily from left to right into the longest of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.blocks import Blocks, covered, cut_blocks, prefix_sums, run_hashes, window_labels
from retailflow.llm.common import hash_words, stored, utf8

LENGTH = 50
GRAIN = 10
BREAKS = re.compile(rb"[ \t-\r]+")


def index_blocks(docs: DataFrame, blocks_of: Callable[[bytes], Blocks]) -> DataFrame:
    """The blocks of every text: ``label``, ``content``, ``doc_id``, ``first``, ``last``, ``inner``."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [blocks_of(utf8(t)) for t in frame["text"]]
            yield pd.DataFrame({
                "label": np.concatenate([b.label for b in found]).view(np.int64),
                "content": np.concatenate([b.content for b in found]).view(np.int64),
                "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(b.label) for b in found]),
                "first": np.concatenate([b.first for b in found]), "last": np.concatenate([b.last for b in found]),
                "inner": np.concatenate([b.inner for b in found])})

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInPandas(cut, "label long, content long, doc_id long, first int, last int, inner boolean"))


def border_windows(docs: DataFrame, borders: DataFrame, length: int, grain: int) -> DataFrame:
    """The windows of the given blocks: ``label``, ``window`` (hash), ``doc_id``, ``at`` (all its places in the text)."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
                sums = prefix_sums(hash_words(utf8(text).split()))
                labels, hashes = window_labels(sums, length, grain)[0], run_hashes(sums, length)
                at = np.flatnonzero(covered(np.array([s["first"] for s in spans]),
                                            np.array([s["last"] for s in spans]) + 1, len(labels)))
                if not len(at):
                    continue
                at = at[np.argsort(hashes[at], kind="stable")]
                new = np.flatnonzero(np.append(True, hashes[at[1:]] != hashes[at[:-1]]))
                yield pd.DataFrame({"label": labels[at[new]].view(np.int64), "window": hashes[at[new]].view(np.int64),
                                    "doc_id": doc_id, "at": np.split(at, new[1:])})

    spans = borders.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (docs.select("doc_id", "text").join(spans, "doc_id")
            .mapInPandas(listed, "label long, window long, doc_id long, at array<int>"))


def longest_factors(start: np.ndarray, end: np.ndarray, source: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """A document's matches (words ``start`` to ``end`` stand in ``source`` from ``place`` on) as the longest factors.

    Matches that go on in the same source are one.  From left to right, the factor that
    reaches farthest is taken; words that no match covers are left out.
    """
    order = np.lexsort((start, place - start, source))
    start, end, source, place = start[order], end[order], source[order], place[order]
    apart = (source[1:] != source[:-1]) | (np.diff(place - start) != 0) | (start[1:] > end[:-1])
    first = np.flatnonzero(np.append(True, apart))
    start, end, source, place = start[first], np.maximum.reduceat(end, first), source[first], place[first]

    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    reach = np.maximum.accumulate(end)
    farthest = np.maximum.accumulate(np.where(end == reach, np.arange(len(end)), 0))
    taken, at = [], start[0]
    while True:
        begun = np.searchsorted(start, at, side="right") - 1
        if reach[begun] > at:
            taken.append(farthest[begun])
            at = reach[begun]
        elif begun + 1 < len(start):
            at = start[begun + 1]
        else:
            return start[taken], end[taken], source[order][taken], place[order][taken]


def factor_lists(starts: pd.Series, ends: pd.Series, sources: pd.Series, places: pd.Series) -> pd.DataFrame:
    """``longest_factors`` for a column of documents."""
    rows = [longest_factors(*map(np.asarray, matches)) for matches in zip(starts, ends, sources, places)]
    return pd.DataFrame(rows, columns=["start", "end", "source", "source_start"])


def repeated_factors(docs: DataFrame, length: int = LENGTH, grain: int = GRAIN) -> DataFrame:
    """The passages of each document that an earlier one holds too: ``doc_id``, ``factors``.

    ``factors`` has the equally long lists ``start``, ``end``, ``source`` and
    ``source_start``: words ``start`` up to ``end`` also stand in the document ``source``
    from ``source_start`` on.  Factors may overlap.  Documents without any are left out.
    """
    blocks = stored(index_blocks(docs, lambda raw: cut_blocks(hash_words(raw.split()), length, grain))
                    .drop("inner"), "blocks")
    # What is joined back is written first: adaptive execution splits a label with very many
    # rows only where the joined stage does not aggregate too.
    labels = blocks.groupBy("label").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                         (F.min("content") != F.max("content")).alias("varied"))
    labels = stored(labels.where("low < high").select("label", "varied"), "shared-labels")
    shared = stored(blocks.join(labels, "label"), "shared-blocks")
    sources = stored(shared.groupBy("label", "content").agg(
        F.min(F.struct("doc_id", "first")).alias("origin")).select(
            "label", "content", F.col("origin.doc_id").alias("source"), F.col("origin.first").alias("place")), "sources")
    known = stored(shared.join(sources, ["label", "content"]), "known-blocks")
    blocks_known = known.where("source < doc_id").select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"), "source", "place")

    # Later copies of a block add nothing to the index, so only its first document lists its windows.
    windows = stored(border_windows(docs, known.where("varied and source = doc_id"), length, grain), "border-windows")
    earliest = stored(windows.groupBy("label", "window").agg(
        F.min(F.struct("doc_id", F.get("at", F.lit(0)).alias("first"))).alias("origin"), F.max("doc_id").alias("high"))
                      .where("origin.doc_id < high").select(
                          "label", "window", F.col("origin.doc_id").alias("source"), F.col("origin.first").alias("place")),
                      "known-windows")
    borders = (windows.join(earliest, ["label", "window"]).where("source < doc_id")
               .select("doc_id", F.explode("at").alias("start"), "source", "place")
               .select("doc_id", "start", (F.col("start") + length).alias("end"), "source", "place"))
    matches = blocks_known.unionByName(borders).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "source", "place")).alias("m"))
    longest = F.pandas_udf(factor_lists, "start array<int>, end array<int>, source array<long>, source_start array<int>")
    return matches.select("doc_id", longest("m.start", "m.end", "m.source", "m.place").alias("factors"))


def cut_words(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """A text without the words in the given spans, and how many those were; kept words keep the space after them."""
    raw = utf8(text)
    head = len(raw) - len(raw.lstrip(b" \t\n\r\x0b\x0c"))
    words = raw.split()
    gone = covered(starts, ends, len(words))
    spaces = BREAKS.findall(raw, head)
    spaces += [b""] * (len(words) - len(spaces))
    kept = b"".join(w + s for w, s, g in zip(words, spaces, gone.tolist()) if not g)
    return (raw[:head] + kept).decode("utf-8"), int(gone.sum())


def cut_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """``cut_words`` for a column; texts without spans come back unchanged."""
    rows = []
    for text, start, end in zip(texts, starts, ends):
        n_words, gone = len(utf8(text).split()), 0
        if start is not None:
            text, gone = cut_words(text, np.asarray(start), np.asarray(end))
        rows.append((text, n_words, gone))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, result: str = "repeats") -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one holds.

    A word goes when a 50-word window over it also starts in a document with a smaller
    ``doc_id``; windows are judged on the input.  Returns the columns of ``docs`` and a
    struct ``result`` of the remaining ``text``, ``n_words`` and ``n_removed``, one row
    per input row.  Texts without repeats come back unchanged, null ones too; rows
    without an id are neither cut nor indexed; rows with an equal id count as one
    document.
    """
    spans = repeated_factors(docs.select("doc_id", "text")).withColumnRenamed("doc_id", "cut_id")
    joined = docs.join(spans, docs["doc_id"] == spans["cut_id"], "left")
    cut = F.pandas_udf(cut_spans, "text string, n_words long, n_removed long")
    return joined.select(*[docs[c] for c in docs.columns], cut(
        docs["text"], spans["factors"]["start"], spans["factors"]["end"]).alias(result))
