"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two fingerprints that differ in at most 3 of 64 bits agree on at least two of five
blocks of bits.  For each of the ten pairs of blocks, fingerprints that agree on it
meet in one task, where they form binary tries over the other bits.  Each trie is
joined with itself: pairs of nodes are followed down together, their differing bits
add up, and a pair is dropped once it has more than the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import stored, utf8
from retailflow.operators.graph import connected_components

SEED = 42
BLOCKS = [range(0, 13), range(13, 26), range(26, 39), range(39, 52), range(52, 64)]  # bits, the highest first
CROWD = 20_000  # about as many fingerprints as one task joins
NODE_PAIRS = 1 << 20  # node pairs followed at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a whole text as a signed 64-bit integer.

    Words are A-Z lower-cased; a bit is set when it is set in over half of the
    shingles' XXH64 values, repeats included.  A text with fewer words than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    words = utf8(text).lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k:k + (1 << 16)], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(text)


def trie_links(values: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """For each of the sorted distinct ``values``, the index of one that it is linked to, directly or not.

    A trie node is a range of the sorted values with equal leading bits.  Values that
    agree on their first ``depth`` bits share a root.  Links are folded into groups as
    they are found, so a crowd of similar values is never written out pair by pair.
    """
    root = np.arange(len(values))
    top = values >> np.uint64(64 - depth)
    first = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
    last = np.append(first[1:], len(values))
    many = last - first > 1
    waiting = [(depth, np.stack([first, last, first, last, np.zeros_like(first)])[:, many])]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > NODE_PAIRS:
            waiting += [(level, part) for part in np.array_split(pairs, pairs.shape[1] // NODE_PAIRS + 1, axis=1)]
            continue
        a, a_end, b, b_end, differ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        near = leaves & (np.bitwise_count(values[a] ^ values[b]) <= budget)
        root = fold_links(root, a[near], b[near])
        a, a_end, b, b_end, differ = pairs[:, ~leaves]
        if not len(a):
            continue
        bit = np.uint64(1 << (63 - level))
        above = ~((bit << np.uint64(1)) - np.uint64(1)) if level else np.uint64(0)
        a_mid = np.clip(np.searchsorted(values, values[a] & above | bit), a, a_end)
        b_mid = np.clip(np.searchsorted(values, values[b] & above | bit), b, b_end)
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same]], axis=1)
        a, a_end, b, b_end, differ = children
        open_pairs = (a_end > a) & (b_end > b) & (differ <= budget) & ~((a == b) & (a_end - a == 1))
        waiting.append((level + 1, children[:, open_pairs]))
    return root


def fold_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group roots after the links ``a``-``b``; a root is the smallest index of its group."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]
    return root


def block_order(chosen: tuple[int, int]) -> list[int]:
    """All bits, those of the chosen blocks first."""
    rest = [k for k in range(len(BLOCKS)) if k not in chosen]
    return [bit for k in (*chosen, *rest) for bit in BLOCKS[k]]


def reorder(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """Each value with its bits (0 is the highest) in the order given."""
    out = np.zeros_like(values)
    for place, bit in enumerate(bits):
        out |= (values >> np.uint64(63 - bit) & np.uint64(1)) << np.uint64(63 - place)
    return out


def near_links(distinct: DataFrame, budget: int, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``budget`` (up to 3) bits of each other.

    ``distinct`` has ``fingerprint``, no value twice.  The links connect exactly the
    fingerprints that a chain of near ones connects.  Where over ``crowd`` fingerprints
    agree on two blocks, several tasks share them.
    """
    chosen = list(combinations(range(len(BLOCKS)), 2))

    def mask(blocks: tuple[int, int]) -> int:
        value = sum(1 << (63 - bit) for k in blocks for bit in BLOCKS[k])
        return value - (1 << 64) if value >> 63 else value

    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask(c)).cast("long")) for c in chosen])
    keyed = distinct.select("fingerprint", F.posexplode(keys).alias("blocks", "key"))
    # A crowded key is cut into sets of half a crowd, and every pair of sets gets a task of its own.
    crowded = (keyed.groupBy("blocks", "key").count().where(F.col("count") > crowd)
               .select("blocks", "key", F.ceil(2 * F.col("count") / crowd).cast("long").alias("sets")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("sets"))
    parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("sets") - 1),
                        lambda k: F.least(own, k) * F.col("sets") + F.greatest(own, k))
    dealt = (keyed.join(crowded, ["blocks", "key"], "left")
             .select("fingerprint", "blocks", "key", F.explode(
                 F.when(F.col("sets").isNotNull(), parts).otherwise(F.array(F.lit(0).cast("long")))).alias("part")))

    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"fingerprint": [], "blocks": [], "part": []}, dtype="int64"), *frames])
        for (blocks, _), group in rows.groupby(["blocks", "part"]):
            pair = chosen[int(blocks)]
            plain = group["fingerprint"].to_numpy(dtype=np.int64)
            moved = reorder(plain.view(np.uint64), block_order(pair))
            order = np.argsort(moved)
            root = trie_links(moved[order], sum(len(BLOCKS[k]) for k in pair), budget)
            plain = plain[order]
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": plain[linked], "b": plain[root[linked]]})

    return (dealt.repartition("blocks", "key", "part").select("fingerprint", "blocks", "part")
            .mapInPandas(joined, "a long, b long"))


def simhash_groups(docs: DataFrame, shingle: int = 3, budget: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint`` (hex), ``component_id``.

    Documents are linked when their fingerprints differ in at most ``budget`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included.  Null and empty texts have fingerprint 0 and are linked like any other.
    Rows without an id take their group's id and never name a group.  One row per input row.
    """
    if budget > 3:
        raise ValueError("links of more than 3 bits are not found")
    marked = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(distinct.select("fingerprint"), budget))
    rooted = (distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
