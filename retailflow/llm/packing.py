"""Packing documents into training sequences of a fixed number of tokens.

How well pieces fit depends on their lengths only, so the packing is planned on the
number of pieces of each length: a table that has as many rows as a sequence has
tokens, however large the corpus.  Pieces above a third of a sequence go first; at most
two of them fit together, and each is matched with the largest that does.  Smaller
pieces, longest first, go where they leave the least space.  The plan hands out whole
ranges ("the first 900 pieces of 700 tokens start sequences 0 to 899"), and each piece
looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.common import stored
from retailflow.llm.pieces import Splitter

CAPACITY = 2048
PIECES = "doc_id long, piece int, start long, length long, ids binary"
# Encoded words that a worker keeps from one batch to the next (about 150 bytes each).
KEPT_WORDS = 400_000
LEARNED_AT_ONCE = 20_000
WORDS_IN_TEXT = 100  # new words are encoded in texts of so many: less overhead than one by one
ROWS_AT_ONCE = 500
# A space between two visible characters always starts a new pre-token.
WORD_START = re.compile("(?<=[!-~¡-ɏ]) (?=[!-~¡-ɏ])")


class WordEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once."""

    def __init__(self, tokenizer_json: str):
        splitter = Splitter(tokenizer_json)
        self.encode = splitter.tokenizer.encode_batch_fast
        names = splitter.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(names.values(), default=0) + 1, dtype=np.int64)
        for name, token in names.items():
            self.n_bytes[token] = len(name.encode() if name in splitter.special else name)
        self.known: dict[str, bytes] = {}

    def cut(self, text: str | None) -> list[str]:
        """A text in parts that are encoded independently; those after the first lack their leading space."""
        return WORD_START.split(text) if text else []

    def learn(self, words: list[str]) -> None:
        """Encode new words in one go and cut the ids where each word's bytes end."""
        for at in range(0, len(words), LEARNED_AT_ONCE):
            part = [" " + word for word in words[at:at + LEARNED_AT_ONCE]]
            texts = ["".join(part[first:first + WORDS_IN_TEXT]) for first in range(0, len(part), WORDS_IN_TEXT)]
            ids = np.concatenate([np.array(e.ids, dtype="<u4") for e in self.encode(texts, add_special_tokens=False)])
            ends = np.cumsum([len(word.encode()) for word in part])
            cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right") * 4
            packed, start = ids.tobytes(), 0
            for word, end in zip(part, cuts.tolist()):
                self.known[word[1:]] = packed[start:end]
                start = end

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.cut(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self.learn(list(set().union(*(parts[1:] for parts in cut)) - self.known.keys()))
        heads = self.encode([parts[0] if parts else "" for parts in cut], add_special_tokens=False)
        return [np.array(head.ids, dtype="<u4").tobytes() + b"".join(map(self.known.__getitem__, parts[1:]))
                for head, parts in zip(heads, cut)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker; the tasks that it runs one after the other share its words."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_token: int = 0) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``.

    A document is its text's ids and ``end_token``; null and empty texts have that one
    token.  Longer ones are cut so that only the first piece is shorter than
    ``capacity``.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids`` (packed little-endian uint32).
    """
    end = np.array([end_token], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = []
                for row, ids in enumerate(encoder.ids(part.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    first = (total - 1) % capacity + 1
                    starts = [0, *range(first, total, capacity)]
                    rows += [(row, piece, start, stop - start, ids[4 * start:4 * stop])
                             for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total]))]
                owner, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Places(NamedTuple):
    """Where ``count`` pieces of one length go, from the one with rank ``rank`` on.

    ``each`` of them stand one after the other in every sequence from ``sequence`` on,
    the first at ``offset``.
    """

    length: int
    rank: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_packing(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Places]:
    """Places for ``counts[length]`` pieces of each length, in few sequences."""
    left = {length: count for length, count in sorted(counts.items()) if count}
    placed: dict[int, int] = dict.fromkeys(left, 0)
    places: list[Places] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences as (first, number)
    sizes: list[int] = []  # the keys of room, ascending
    opened = 0

    def place(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        places.append(Places(length, placed[length], count, each, sequence, offset))
        placed[length] += count
        left[length] -= count

    def leave(free: int, sequence: int, number: int) -> None:
        if free and number:
            if free not in room:
                insort(sizes, free)
                room[free] = []
            room[free].append((sequence, number))

    large = [length for length in left if 3 * length > capacity]
    while large:
        one = large[-1]
        partners = [length for length in large[:bisect_left(large, capacity - one + 1)] if length != one or left[one] > 1]
        two = partners[-1] if partners else None
        number = left[one] if two is None else left[one] // 2 if two == one else min(left[one], left[two])
        place(one, number, 1, opened, 0)
        if two is not None:
            place(two, number, 1, opened, one)
        leave(capacity - one - (two or 0), opened, number)
        opened += number
        large = [length for length in large if left[length]]

    for length in [length for length in reversed(left) if 3 * length <= capacity]:
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left[length] // (capacity // length))
                leave(capacity, opened, number)
                opened += number
                continue
            free = sizes[at]
            sequence, number = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            each = min(free // length, left[length])
            used = min(number, left[length] // each)
            place(length, used * each, each, sequence, capacity - free)
            leave(free, sequence + used, number - used)
            leave(free - each * length, sequence, used)
    return places


def with_places(pieces: DataFrame, places: list[Places]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length`` and ``rank`` (from 0 within their length)."""
    length, rank, _, each, sequence, offset = np.array(sorted(places) or np.zeros((0, 6)), dtype=np.int64).T
    starts = np.searchsorted(length, np.arange(length.max(initial=0) + 2))  # the first range of each length

    @F.pandas_udf("sequence_id long, offset long")
    def found(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sizes, nth = lengths.to_numpy(), ranks.to_numpy()
        at, end = starts[sizes], starts[sizes + 1]
        while (end - at > 1).any():  # halve the ranges of the length until one is left
            middle = (at + end) // 2
            after = (rank[np.minimum(middle, len(rank) - 1)] <= nth) & (end - at > 1)
            at, end = np.where(after, middle, at), np.where(after | (end - at <= 1), end, middle)
        past = nth - rank[at]
        return pd.DataFrame({"sequence_id": sequence[at] + past // each[at],
                             "offset": offset[at] + past % each[at] * sizes})

    return pieces.withColumn("place", found("length", "rank"))


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Write the pieces with ``task`` and ``nth``: which of its length a piece is in the task that wrote it."""

    @F.pandas_udf("task int, nth long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), pd.Series(dtype="int64")
        for lengths in batches:
            before = lengths.map(seen).fillna(0).astype("int64")
            yield pd.DataFrame({"task": task, "nth": before + lengths.groupby(lengths).cumcount()})
            seen = seen.add(lengths.value_counts(), fill_value=0).astype("int64")

    counted = counted.asNondeterministic()
    return stored(pieces.select(F.struct("*").alias("given"), "length", counted("length").alias("at"))
                  .select("given", "length", "at.task", "at.nth"), "pieces")


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The columns of ``pieces``, and the ``sequence_id`` and ``offset`` at which each one stands.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are free, but
    for the two that are added.  Every row gets a place, also where rows repeat.
    """
    rows = numbered_by_length(pieces)
    counts = stored(rows.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = rows.join(before, ["length", "task"]).select("given", "length", (F.col("nth") + F.col("before")).alias("rank"))
    return with_places(ranked, plan_packing(total, capacity)).select("given.*", "place.*")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence: ``sequence_id``, ``length`` and ``ids``.

    ``packed`` is ``pack_sequences`` of pieces with ``ids``.  A sequence gathers at most
    as many pieces as it has tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).getField("ids")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.unhex(F.array_join(F.transform(parts, F.hex), "")).alias("ids"))
