"""Sequence packing, periodic runs and whitening against plain versions on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailflow.llm import packing, periodic_runs, whitening
from retailflow.llm.pieces import read_tokenizer

BYTE_BPE = "byte_bpe_50k.json"
ODD = [None, "", " ", "a  b\n c <|endoftext|> d", "x <|endoftext|>", "<|endoftext|> y<|endoftext|>z é 日本 語 🙂 a", "it's 'll 12 3a"]


def plain_runs(words: list, shortest: int, times: int) -> list:
    """Every run by trying each period at each place."""
    found = []
    for period in range(1, len(words) // times + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            if end > at and length >= max(shortest, times * period) and not any(
                    words[start + p:end] == words[start:end - p] for p in range(1, period)):
                found.append((start, length, period))
            at = end + 1 if end == at else end
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(draw: random.Random) -> list[bytes]:
    words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.randint(0, 70))]
    if words and draw.random() < 0.6:
        start, period = draw.randrange(len(words)), draw.randint(1, 12)
        block = words[start:start + period]
        words[start:] = [block[i % len(block)] for i in range(len(words) - start)]
    return words + words[:draw.randint(0, 40)]


@pytest.mark.parametrize("shortest,times", [(24, 3), (6, 3), (2, 2), (10, 2)])
def test_runs_equal_a_search_of_all_periods(shortest, times):
    draw = random.Random(shortest)
    for _ in range(150):
        texts = [repetitive_words(draw) for _ in range(4)]
        want = [plain_runs(words, shortest, times) for words in texts]
        assert [periodic_runs.find_runs(words, shortest, times) for words in texts] == want
        assert periodic_runs.runs_of_texts(texts, shortest, times) == want


def test_runs_of_long_repetitive_texts():
    fib = ["a", "ab"]
    while len(fib[-1]) < 600:
        fib.append(fib[-1] + fib[-2])
    assert periodic_runs.find_runs(["a"] * 30000) == [(0, 30000, 1)]
    assert periodic_runs.find_runs(list(fib[-1])) == plain_runs(list(fib[-1]), 24, 3)


def test_documents_keep_one_period_of_each_run(spark):
    song = "la li lu " * 10
    rows = [(1, f"we sing\t{song}and  stop", "x"), (1, f"we sing\t{song}and  stop", "x"), (None, None, None), (2, "", "y"),
            (3, "la li lu la li lu", None), (9007199254740993, "ha " * 200_000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r["doc_id"], r["text"]): r["periodic"] for r in periodic_runs.detect_runs(docs).collect()}
    first = got[rows[0][:2]]
    assert [tuple(r) for r in first["runs"]] == [(2, 30, 3)]
    assert first["collapsed"] == "we sing la li lu and stop" and first["n_words"] == 34
    assert got[None, None]["runs"] == [] and got[None, None]["collapsed"] == "" and got[2, ""]["n_words"] == 0
    assert got[rows[4][:2]]["collapsed"] == "la li lu la li lu"
    assert got[rows[5][:2]]["collapsed"] == "ha"
    assert periodic_runs.detect_runs(docs).count() == len(rows)
    assert periodic_runs.detect_runs(docs.limit(0)).collect() == []


def test_words_are_encoded_like_whole_texts():
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choices("ab é'<|> \n1.日\x1c\x85\xa0", k=80)) for _ in range(500)] + ["word " * 50_000]
    library = Tokenizer.from_str(read_tokenizer(BYTE_BPE))
    got = packing.WordEncoder(read_tokenizer(BYTE_BPE)).ids(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_plans_use_no_more_sequences_than_best_fit_one_by_one():
    draw = random.Random(2)
    for _ in range(400):
        size = draw.choice([10, 30, 64])
        counts = {draw.randint(1, size): draw.randint(1, 30) for _ in range(draw.randint(0, 12))}
        sequences: dict[int, list] = {}
        for p in packing.plan_packing(counts, size):
            for k in range(p.count):
                sequences.setdefault(p.sequence + k // p.each, []).append((p.offset + k % p.each * p.length, p.length))
        placed = [length for parts in sequences.values() for _, length in parts]
        assert {length: placed.count(length) for length in placed} == counts
        for parts in sequences.values():
            ends = [0, *(offset + length for offset, length in sorted(parts))]
            assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= size
        free: list[int] = []
        for length in sorted(placed, reverse=True):
            fitting = [k for k, room in enumerate(free) if room >= length]
            if fitting:
                free[min(fitting, key=free.__getitem__)] -= length
            else:
                free.append(size - length)
        assert len(sequences) <= len(free) + 1


def test_sequences_hold_every_document_whole(spark):
    library = Tokenizer.from_str(read_tokenizer(BYTE_BPE))
    texts = ODD * 3 + ["river stone " * k for k in range(60)]
    ids = [9007199254740993 + k for k in range(len(texts))]
    ids[3] = None
    rows = [*zip(ids, texts, ["x"] * len(texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    pieces = packing.token_pieces(docs, read_tokenizer(BYTE_BPE), 32).withColumn("rank", packing.F.lit("mine"))
    packed = packing.pack_sequences(pieces, 32)
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.join_sequences(packed).collect()}
    found: dict = {}
    for r in sorted(packed.collect(), key=lambda r: r["start"]):
        part = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert r["rank"] == "mine" and len(found.setdefault(r["doc_id"], [])) == r["start"]
        assert r["length"] == 32 or r["piece"] == 0
        found[r["doc_id"]] += part
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in zip(ids, texts)}
    total = sum(map(len, found.values()))
    assert all(len(s) <= 32 for s in sequences.values()) and len(sequences) <= total // 32 + 2
    assert packing.pack_sequences(pieces.limit(0), 32).collect() == []


def covariance_parts(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.array(rows, dtype=float) - np.mean(rows, axis=0)
    values, vectors = np.linalg.eigh(x.T @ x / len(x))
    return x, values[::-1], vectors[:, ::-1].T


def test_components_equal_those_of_the_covariance(spark):
    draw = np.random.default_rng(3)
    vectors = np.floor(64 * draw.standard_normal((300, 12)) * np.arange(1, 13)) + 1_000_000
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(None, v, None) for v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)
    model = whitening.fit_whitening(table, components=5)
    x, values, wanted = covariance_parts(vectors)
    assert model.count == 300 and model.sums.tolist() == vectors.sum(axis=0).tolist()
    assert np.allclose(model.deviations ** 2, values[:5], rtol=1e-12)
    assert np.allclose(model.explained(), values[:5] / values.sum(), rtol=1e-12)
    signs = np.sign((model.components * wanted[:5]).sum(axis=1))
    assert np.abs(model.components * signs[:, None] - wanted[:5]).max() < 1e-10
    white = whitening.whiten(table, model)
    got = {r["vec_id"]: r["whitened"] for r in white.collect()}
    assert len(got) == 300
    assert np.allclose([got[k] for k in range(300)], x @ (wanted[:5] * signs[:, None]).T / np.sqrt(values[:5]), atol=1e-9)
    assert whitening.identity_error(white) < 1e-10


@pytest.mark.parametrize("rows,components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[float(k), 2.0 * k] for k in range(5)], 1),
    ([[float(i == k) for i in range(4)] for k in range(4)] * 3, 3)])
def test_directions_without_variance_give_no_component(spark, rows, components):
    table = spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(table)
    white = whitening.whiten(table, model)
    assert len(model.deviations) == components and white.count() == len(rows)
    assert all(len(r["whitened"]) == components for r in white.collect())
    assert whitening.identity_error(white) < 1e-9
