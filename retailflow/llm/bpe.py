"""Byte-pair encoding by guessing and checking, and decoding.

Greedy longest match proposes the tokens of each new piece.  A token sequence is
the one that merging would give exactly when every two neighbours are compatible:
no merge would have joined them across their border before each was complete.
That test runs on all neighbouring pairs of a batch at once in numpy; only pieces
with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from retailflow.llm.common import chunks, map_with_ids
from retailflow.llm.pieces import Splitter

# Encoded pieces that a worker keeps from one batch to the next (about 200 bytes each).
KEPT_PIECES = 500_000
LONG_PIECE = 40  # letters from which a piece is merged on its own
BASE = -1  # rank of a token that no merge makes
NEVER = np.int64(2**62)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the letters
    from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {byte: chr(byte if byte in shown else next(hidden)) for byte in range(256)}


class Merges:
    """The merge table of a BPE model, with tokens as ids."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        size = max(vocab.values()) + 1
        self.rank = np.full(size, BASE, dtype=np.int64)
        self.left = np.zeros(size, dtype=np.int64)
        self.right = np.zeros(size, dtype=np.int64)
        self.whole = np.zeros(len(merges), dtype=np.int64)
        self.join: dict[tuple[int, int], int] = {}
        self.size = size
        made: set[int] = set()
        twice = np.zeros(size, dtype=bool)
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.join.setdefault((left, right), rank)
            self.whole[rank] = whole
            if whole in made:
                twice[whole] = True
            made.add(whole)
            self.rank[whole], self.left[whole], self.right[whole] = rank, left, right
        keys = np.array([a * size + b for a, b in self.join], dtype=np.int64)
        ranks = np.array([*self.join.values()], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], ranks[order]
        self.sure = self._sure(twice)

    def _sure(self, twice: np.ndarray) -> np.ndarray:
        """Tokens that merging their own text gives back; guesses with others are not trusted."""
        made = np.flatnonzero(self.rank != BASE)
        made = made[np.argsort(self.rank[made])]
        whole = np.ones(self.size, dtype=bool)
        whole[made] = self.compatible(self.left[made], self.right[made], self.rank[made]) & ~twice[made]
        for token in made.tolist():
            whole[token] &= whole[self.left[token]] and whole[self.right[token]]
        return whole

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NEVER."""
        if not len(self.keys):
            return np.full(len(left), NEVER)
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins each pair of tokens across their border.

        Goes back in time from the finished tokens: undo whichever border token was
        made last, and see whether the two parts then at the border would have merged
        before the undone merge took place.  Of equal merges the left one comes first.
        """
        fine = np.ones(len(left), dtype=bool)
        open_rows = np.arange(len(left))
        a, b = left.copy(), right.copy()
        end_a = np.full(len(left), NEVER) if before is None else before.copy()
        end_b = end_a.copy()
        while len(open_rows):
            cross = self.rank_of(a, b)
            clash = (cross < end_a) & ((cross <= end_b) if before is None else (cross < end_b)) & (cross != NEVER)
            fine[open_rows[clash]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            go = ~clash & ((made_a != BASE) | (made_b != BASE))
            undo_a = made_a > made_b
            end_a, end_b = np.where(undo_a, made_a, end_a)[go], np.where(undo_a, end_b, made_b)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            open_rows = open_rows[go]
        return fine

    def merge(self, words: list[list[int]]) -> list[list[int]]:
        """Apply the merges exactly, the lowest rank first and from left to right.

        Every step does one merge in each word that still has one, for all words at once.
        """
        done: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        tokens = np.fromiter((t for w in words for t in w), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(tokens):
            rank = np.append(self.rank_of(tokens[:-1], tokens[1:]), NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            rank[np.append(first[1:] - 1, len(tokens) - 1)] = NEVER  # a word's last token has no right neighbour
            lowest = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(tokens)))
            going = np.repeat(lowest != NEVER, size)
            for start, count in zip(first[lowest == NEVER].tolist(), size[lowest == NEVER].tolist()):
                done[owner[start]] = tokens[start:start + count].tolist()
            at = np.flatnonzero(going & (rank == np.repeat(lowest, size)))
            at = at[np.append(True, owner[at][1:] != owner[at][:-1])] if len(at) else at
            tokens[at] = self.whole[lowest[lowest != NEVER]]
            going[at + 1] = False
            tokens, owner = tokens[going], owner[going]
        return done

    def merge_long(self, tokens: list[int]) -> list[int]:
        """The same for one long word, with a queue of possible merges."""
        tokens = list(tokens)
        after = [*range(1, len(tokens)), -1]
        before = [-1, *range(len(tokens) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (rank := self.join.get((tokens[at], tokens[after[at]]))) is not None:
                heapq.heappush(queue, (rank, at, tokens[at], tokens[after[at]]))

        for at in range(len(tokens) - 1):
            offer(at)
        while queue:
            rank, at, a, b = heapq.heappop(queue)
            following = after[at]
            if tokens[at] != a or following < 0 or tokens[following] != b:
                continue
            tokens[at], tokens[following] = int(self.whole[rank]), -1
            after[at] = after[following]
            if after[following] >= 0:
                before[after[following]] = at
            offer(before[at])
            offer(at)
        return [t for t in tokens if t >= 0]


class Codec:
    """Encodes and decodes texts like the tokenizers library with the same file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab: dict[str, int] = model["vocab"]
        self.splitter = Splitter(tokenizer_json)
        self.merges = Merges(vocab, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.end = model.get("end_of_word_suffix") or ""
        self.letters = byte_letters()
        self.inner = {t: i for t, i in vocab.items() if not (self.end and t.endswith(self.end))}
        self.last = {t.removesuffix(self.end): i for t, i in vocab.items() if t.endswith(self.end)}
        self.longest = max(map(len, vocab), default=1)
        self.names = np.empty(max([*vocab.values(), *self.splitter.special.values()], default=0) + 1, dtype=object)
        for name, i in [*vocab.items(), *self.splitter.special.items()]:
            self.names[i] = name
        self.known: dict[str, bytes] = {}

    def guess(self, piece: str) -> list[int]:
        """Tokens by greedy longest match."""
        tokens, at, size = [], 0, len(piece)
        while at < size:
            for end in range(min(size, at + self.longest), at, -1):
                token = (self.last if end == size else self.inner).get(piece[at:end])
                if token is not None:
                    break
            else:
                raise ValueError(f"no token for {piece[at]!r}")
            tokens.append(token)
            at = end
        return tokens

    def exact(self, pieces: list[str]) -> list[list[int]]:
        """Tokens of each piece by merging from single letters."""
        spelled = [[*map(self.inner.__getitem__, piece[:-1]), self.last[piece[-1]]] for piece in pieces]
        short = iter(self.merges.merge([s for s in spelled if len(s) <= LONG_PIECE]))
        return [next(short) if len(s) <= LONG_PIECE else self.merges.merge_long(s) for s in spelled]

    def learn(self, new: list[str]) -> None:
        """Encode pieces not met before: guess all, check all, merge those that fail."""
        spelled = [piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters) for piece in new]
        guesses = [self.guess(s) for s in spelled]
        sizes = np.fromiter(map(len, guesses), dtype=np.int64, count=len(guesses))
        flat = np.fromiter((t for g in guesses for t in g), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(new)), sizes)
        wrong = np.zeros(len(new), dtype=bool)
        wrong[owner[~self.merges.sure[flat]]] = True
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inside] * self.merges.size + flat[inside + 1], return_inverse=True)
        fine = self.merges.compatible(pairs // self.merges.size, pairs % self.merges.size)
        wrong[owner[inside[~fine[where]]]] = True
        failed = np.flatnonzero(wrong).tolist()
        for at, tokens in zip(failed, self.exact([spelled[at] for at in failed])):
            guesses[at] = tokens
        self.known.update((piece, np.array(g, dtype="<u4").tobytes()) for piece, g in zip(new, guesses))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.splitter.pieces(text) for text in texts]
        if not self.known or len(self.known) > KEPT_PIECES:
            self.known = {s: np.array([i], dtype="<u4").tobytes() for s, i in self.splitter.special.items()}
        self.learn(list(set().union(*cut) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> str:
        """The text of a sequence of ids, special tokens included."""
        names = self.names[np.frombuffer(ids, dtype="<u4")].tolist()
        decoder = self.splitter.tokenizer.decoder
        return " ".join(names) if decoder is None else decoder.decode(names)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed little-endian uint32) and ``decoded`` text of every row.

    Null and empty texts have no ids and decode to an empty text.  No begin or end
    token is added; special strings inside a text become their own tokens.
    """

    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(tokenizer_json)
        for frame in chunks(frames):
            ids = codec.encode(list(frame["text"]))
            yield pd.DataFrame({"doc_id": frame["doc_id"].array, "ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return map_with_ids(docs.select("doc_id", "text"), coded, "ids binary, decoded string")
