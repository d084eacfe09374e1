"""Repeated byte strings removed with suffix arrays.

Blocks of text that occur once under their label are ruled out first, and copies of
a block are folded, first within their text, then across texts.  What is left are the
borders of repeated passages.  Two of them can only share a string if they agree on one
side of their label's run, so they are dealt to tasks by these sides, and those without a
match are ruled out.  The rest is cut into shards.  Each shard gets a suffix array by
Larsson-Sadakane refinement and its common prefixes by Kasai's method; the strings of
different shards are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.blocks import covered, cut_blocks, fold_copies, prefix_sums, run_hashes, span_hashes
from retailflow.llm.common import map_with_ids, stored, utf8
from retailflow.llm.factor_dedup import index_blocks

LENGTH = 200
GRAIN = 32
SHARD_BYTES = 1 << 20
BYTE_UNITS = np.random.default_rng(42).integers(1, 2**63, 256, dtype=np.uint64)  # a random value per byte


def byte_units(raw: bytes) -> np.ndarray:
    return BYTE_UNITS[np.frombuffer(raw, dtype=np.uint8)]


def packed_bytes(text: np.ndarray, spare: int) -> np.ndarray:
    """The 8 bytes from each place on as one big-endian number; zeros follow the text."""
    padded = np.append(text, np.zeros(spare + 8, dtype=np.uint8)).astype(np.uint64)
    out = np.zeros(len(text) + spare, dtype=np.uint64)
    for k in range(8):
        out |= padded[k:k + len(out)] << np.uint64(56 - 8 * k)
    return out


def suffix_array(packed: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, a suffix before its own continuations.

    Sorted by 8 bytes, then refined by doubling: a group of equal suffixes is ordered
    by the groups of what follows, and suffixes that stand alone are left in peace.
    """
    order = np.argsort(packed[:size], kind="stable")
    value = packed[order]
    new = np.append(True, value[1:] != value[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    group = np.empty(size, dtype=np.int64)
    group[order] = start
    known = 8
    while True:
        alone = new & np.append(new[1:], True)
        slots = np.flatnonzero(~alone)
        if not len(slots):
            return order
        suffixes = order[slots]
        rest = suffixes + known
        following = np.where(rest < size, group[np.minimum(rest, size - 1)] + size + 1, size - suffixes)
        key = group[suffixes] * (2 * size + 2) + following
        by_key = np.argsort(key, kind="stable")
        order[slots], key = suffixes[by_key], key[by_key]
        new[slots] = np.append(True, key[1:] != key[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(size), 0))
        group[order] = start
        known *= 2


def equal_lead(x: np.ndarray) -> np.ndarray:
    """How many leading bytes of each number are zero."""
    return sum((x < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(8))


def common_prefixes(packed: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                    most: int) -> np.ndarray:
    """Length, up to ``most``, that each suffix shares with the one before it in order.

    Kasai's method: from one place to the next the shared length falls by one at most.
    All segments (``starts``, ``sizes``) are walked side by side.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(order), dtype=np.int64)
    longest = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[longest], sizes[longest]
    length = np.zeros(len(starts), dtype=np.int64)
    for step in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes, -step, side="left"))
        at = starts[:live] + step
        other = before[at]
        run = np.where(other >= 0, np.maximum(length[:live] - 1, 0), 0)
        grow = np.flatnonzero((other >= 0) & (run < most))
        while len(grow):
            same = equal_lead(packed[at[grow] + run[grow]] ^ packed[other[grow] + run[grow]])
            run[grow] += same
            grow = grow[(same == 8) & (run[grow] < most)]
        shared[at] = length[:live] = np.minimum(run, len(order) - np.maximum(at, other))
    return shared


def shard_repeats(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every ``length``-byte string start of a shard: its segment, its place there, and whether it has a twin."""
    sizes = np.array([len(s) for s in segments])
    starts = np.append(0, np.cumsum(sizes)[:-1])
    text = np.frombuffer(b"".join(segments), dtype=np.uint8)
    packed = packed_bytes(text, length + 8)
    order = suffix_array(packed, len(text))
    shared = common_prefixes(packed, order, starts, sizes, length)
    segment = np.repeat(np.arange(len(segments)), sizes)
    place = np.arange(len(text)) - starts[segment]
    whole = place + length <= sizes[segment]  # the string ends inside its segment
    alike = np.cumsum(shared[order] < length) - 1
    twins = np.bincount(alike, weights=whole[order])[alike] > 1
    repeated = np.empty(len(text), dtype=bool)
    repeated[order] = twins
    return segment[whole], place[whole], repeated[whole]


def merge_shards(strings: list[np.ndarray]) -> list[np.ndarray]:
    """For the string hashes of each shard, whether another shard has them, by binary search."""
    own = [np.unique(s, return_inverse=True) for s in strings]
    merged = np.sort(np.concatenate([distinct for distinct, _ in own]))
    return [(np.searchsorted(merged, distinct, side="right") - np.searchsorted(merged, distinct) > 1)[back]
            for distinct, back in own]


def run_sides(segments: list[bytes], length: int, grain: int) -> np.ndarray:
    """Two hashes per segment: its label's run with the bytes before it, and with those behind it.

    The run takes ``grain`` bytes of a string of ``length``, so at least half of the others
    stand on one side of it: segments with a string in common agree on that side.  A side
    that the segment is too short for is 0.
    """
    ends = np.cumsum([len(s) for s in segments])
    starts = np.append(0, ends[:-1])
    sums = prefix_sums(byte_units(b"".join(segments)))
    places = starts[:, None] + np.arange(length - grain + 1)
    run = starts + run_hashes(sums, grain)[places].argmin(axis=1)
    half = (length - grain + 1) // 2
    left, right = run - half, run + grain + half
    return np.stack([np.where(left >= starts, span_hashes(sums, np.maximum(left, 0), run + grain), np.uint64(0)),
                     np.where(right <= ends, span_hashes(sums, run, np.minimum(right, ends[-1])), np.uint64(0))])


def cut_shards(rows: pd.DataFrame, shard_bytes: int) -> list[pd.DataFrame]:
    shard = (rows["segment"].map(len).cumsum() // shard_bytes).to_numpy()
    return [rows[shard == k] for k in np.unique(shard)]


def border_repeats(rows: pd.DataFrame, length: int, shard_bytes: int) -> pd.DataFrame:
    """Repeated strings among segments (``doc_id``, ``first``, ``segment``): ``doc_id``, ``start``, ``end``."""
    parts = cut_shards(rows.drop_duplicates(["doc_id", "first"]), shard_bytes)  # both sides may lead to one task
    found, strings = [], []
    for part in parts:
        segments = part["segment"].tolist()
        owner, place, repeated = shard_repeats(segments, length)
        hashes = [run_hashes(prefix_sums(byte_units(s)), length) for s in segments]
        found.append(pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[owner],
                                   "start": part["first"].to_numpy()[owner] + place, "repeated": repeated}))
        strings.append(np.concatenate(hashes))
    for part, elsewhere in zip(found, merge_shards(strings) if strings else []):
        part["repeated"] |= elsewhere
    out = pd.concat([p[p["repeated"]] for p in found]) if found else pd.DataFrame({"doc_id": [], "start": []})
    return pd.DataFrame({"doc_id": out["doc_id"], "start": out["start"], "end": out["start"] + length})


def repeated_strings(docs: DataFrame, length: int = LENGTH, grain: int = GRAIN,
                     shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Byte spans made of strings that occur more than once: ``doc_id``, ``start``, ``end``; they may overlap."""

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc_id, b["first"], raw[b["first"]:b["last"] + length])
                    for doc_id, raw, blocks in zip(frame["doc_id"], map(utf8, frame["text"]), frame["blocks"])
                    for b in blocks]
            cut = pd.DataFrame(rows, columns=["doc_id", "first", "segment"])
            for part in cut_shards(cut, shard_bytes):
                left, right = run_sides(part["segment"].tolist(), length, grain).view(np.int64)
                yield part.assign(left=left, right=right)

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(frames)
        if rows:
            yield border_repeats(pd.concat(rows), length, shard_bytes)

    known = docs.where("doc_id is not null").select("doc_id", "text")
    index = stored(index_blocks(known, lambda raw: fold_copies(
        cut_blocks(byte_units(raw), length, grain, distinct=True))), "blocks")
    blocks = index.where("not inner").drop("inner")
    labels = blocks.groupBy("label").agg(F.count("*").alias("n"),
                                         (F.min("content") != F.max("content")).alias("varied"))
    labels = stored(labels.where("n > 1").select("label", "varied"), "shared-labels")
    shared = stored(blocks.join(labels, "label"), "shared-blocks")
    copies = shared.groupBy("label", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("b"), F.max("varied").alias("varied"))
    copies = stored(copies.where("n > 1 or varied"), "copies")
    whole = (shared.join(copies.where("n > 1").select("label", "content"), ["label", "content"])
             .select("doc_id", "first", "last").unionByName(index.where("inner").select("doc_id", "first", "last"))
             .select("doc_id", F.col("first").cast("long").alias("start"),
                     (F.col("last") + length).cast("long").alias("end")))

    borders = (copies.where("varied").groupBy(F.col("b.doc_id").alias("doc_id"))
               .agg(F.collect_list(F.struct("b.first", "b.last")).alias("blocks")))
    cut = stored(known.join(borders, "doc_id").mapInPandas(
        segments, "doc_id long, first int, segment binary, left long, right long"), "border-segments")
    sides = cut.select("doc_id", "first", "segment", "left", F.explode(F.create_map(
        F.lit("left"), "left", F.lit("right"), "right")).alias("way", "side")).where("side <> 0")
    # Segments that agree on both sides meet by the left one.
    twins = sides.groupBy("way", "side").agg(F.count("*").alias("n"), F.min("left").alias("low"), F.max("left").alias("high"))
    twins = twins.where("n > 1 and (way = 'left' or low <> high or low = 0)").select("way", "side")
    dealt = sides.join(twins, ["way", "side"]).repartition("way", "side").select("doc_id", "first", "segment")
    return whole.unionByName(dealt.mapInPandas(searched, "doc_id long, start long, end long"))


def remove_repeated_strings(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every document without the 200-byte strings that also start anywhere else.

    Strings are judged on the UTF-8 bytes of the input and never cross documents; all
    their occurrences go, overlapping ones too.  Returns ``doc_id``, ``kept`` (the
    remaining bytes, which may start or end inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs), one row per input row.  Null
    texts are empty.  Rows without an id are not searched; rows with an equal id are
    copies of each other.
    """
    spans = repeated_strings(docs, shard_bytes=shard_bytes).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, found in zip(frame["text"], frame["spans"]):
                raw, gone = utf8(text), np.zeros(0, dtype=bool)
                size = len(raw)
                if found is not None:
                    gone = covered(np.array([s["start"] for s in found]), np.array([s["end"] for s in found]), size)
                    raw = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
                rows.append((raw, size, int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield out.assign(doc_id=frame["doc_id"].array)

    return map_with_ids(docs.select("doc_id", "text").join(spans, "doc_id", "left"), cut,
                        "kept binary, n_bytes long, n_removed long, n_spans long")
