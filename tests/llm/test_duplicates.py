"""De-duplication and decontamination against brute force on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from retailflow.llm import decontamination, factor_dedup, simhash, suffix_dedup

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts that share passages, copies, near copies, repeats within a text, and odd rows."""
    draw = random.Random(11)
    words = [f"w{k}é" for k in range(400)]
    passage = draw.choices(words, k=70)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "same " * 300, 5: "ab" * 400}
    for k in range(6, 60):
        body = draw.choices(words, k=draw.randint(5, 200))
        if k % 3 == 0:
            at = draw.randint(0, len(body))
            body[at:at] = passage[draw.randint(0, 10):]
        if k % 7 == 0 and found[k - 1]:
            body = found[k - 1].split()
            body[len(body) // 2] = "changed"
        found[k] = ("\n " if k % 5 == 0 else " ").join(body)
    found[60] = found[30]
    found |= {61: "same " * 120, 62: "other start " + "same " * 90, 63: "ab" * 150, 64: "one more " + "ab" * 130}
    return found


def test_fingerprints_and_groups(spark, texts):
    rows = simhash.simhash_groups(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    marks = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    words = texts[8].lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), seed=42) for k in range(len(words) - 2)]
    assert marks[8] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert marks[0] == marks[1] == marks[2] == 0
    group = {k: k for k in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_trie_join_links_what_brute_force_links():
    draw = np.random.default_rng(4)
    centre = draw.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 50, (3, 300)).astype(np.uint64)
    values = np.unique(np.bitwise_xor.reduce(flips, axis=0) ^ draw.choice(centre, 300))
    root = simhash.trie_links(values, 0, 3)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    want = np.arange(len(values))
    for _ in values:
        want = np.array([want[row].min() for row in near])
    assert (root == want).all()


def test_crowded_fingerprints_are_linked_across_tasks(spark):
    draw = np.random.default_rng(5)
    flips = np.bitwise_xor.reduce(np.int64(1) << draw.integers(0, 30, (4, 120)), axis=0)
    values = np.unique(np.append(flips, [0, -1, 2**62]))
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.near_links(frame, 3, crowd=10).collect()]
    near = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3
    linked = (values[:, None] == values)
    for a, b in links:
        i, j = np.searchsorted(values, (a, b))
        assert (values[i], values[j]) == (a, b)
        linked[i, j] = linked[j, i] = True
    groups = [np.arange(len(values)), np.arange(len(values))]
    for _ in values:
        groups = [np.array([group[row].min() for row in rows]) for group, rows in zip(groups, (near, linked))]
    assert (groups[0] == groups[1]).all()


def test_repeated_passages(spark, texts):
    rows = {r["doc_id"]: r["repeats"] for r in factor_dedup.remove_repeats(
        spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    first: dict[tuple, int] = {}
    for doc_id, text in texts.items():
        words = (text or "").split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        for w in windows:
            first.setdefault(w, doc_id)
        gone = {k + j for k, w in enumerate(windows) if first[w] < doc_id for j in range(50)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (rows[doc_id]["text"] or "").split() == kept and rows[doc_id]["n_removed"] == len(gone)


def test_factors_are_the_longest_with_their_source(spark, texts):
    draw = random.Random(3)
    a, b, c = ([f"{name}{draw.randrange(10**6)}" for _ in range(400)] for name in "abc")
    rows = {1: a, 2: b, 3: c[:30] + a[100:250] + c[30:50] + b[:60] + a[300:349], 4: a[90:260] + c[30:50]}
    found = {r["doc_id"]: list(zip(*r["factors"])) for r in factor_dedup.repeated_factors(
        spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], DOCS)).collect()}
    assert found == {3: [(30, 180, 1, 100), (200, 260, 2, 0)], 4: [(0, 170, 1, 90)]}

    words = {k: (t or "").split() for k, t in texts.items()}
    for r in factor_dedup.repeated_factors(spark.createDataFrame(list(texts.items()), DOCS)).collect():
        for start, end, source, place in zip(*r["factors"]):
            assert source < r["doc_id"] and end - start >= 50
            assert words[r["doc_id"]][start:end] == words[source][place:place + end - start]


@pytest.mark.parametrize("shard", [1 << 20, 3000])
def test_repeated_strings(spark, texts, shard):
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    raw = {k: (t or "").encode() for k, t in texts.items()}
    starts: dict[bytes, int] = {}
    for r in raw.values():
        for k in range(len(r) - 199):
            starts[r[k:k + 200]] = starts.get(r[k:k + 200], 0) + 1
    for row in suffix_dedup.remove_repeated_strings(docs, shard).collect():
        r = raw[row["doc_id"]]
        gone = {k + j for k in range(len(r) - 199) if starts[r[k:k + 200]] > 1 for j in range(200)}
        assert row["kept"] == bytes(b for k, b in enumerate(r) if k not in gone)
        assert row["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_questions_asked_again_with_other_values(spark):
    asked = "If Anna has 12 apples and gives Bob 3.5 kg of them, how many apples does Anna keep?"
    benchmark = spark.createDataFrame([(1, asked), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Some text. {asked} More text."),
        (2, "If Maria has 40 apples and gives Tom 7 kg of them, how many apples does Maria keep?"),
        (3, "If Maria has 40 apples and gives Tom 7 kg of them, how many apples does Tom keep?"),
        (4, "A clean text about apples and how many of them there are."), (5, None), (6, "")], DOCS)
    found = {r["doc_id"]: r["verbatim_share"] for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1] == 1 and found[2] < 0.5


def leaks(spark, item: str, *texts: str) -> dict[int, float]:
    """The verbatim share of every text, by its place, that holds the item."""
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame([(1, item)], "item_id long, text string"))
    return {r["doc_id"]: r["verbatim_share"] for r in found.collect()}


def test_a_question_is_found_beside_other_matches_of_its_template(spark):
    asked = "If Anna has 12 apples and gives Bob 3.5 kg of them, how many apples does Anna keep?"
    maria = "If Maria has 40 apples and gives Tom 7 kg of them, how many apples does Maria keep?"
    clara = "If Clara has 90 apples and gives Paul 8 kg of them, how many apples does Clara keep?"
    assert set(leaks(spark, asked, f"{maria} {clara}", f"{maria} Some words stand between them. {clara}")) == {0, 1}
    twice = "the first box has 3 red apples in it and the second box has 5 red apples in it"
    again = "the first box has 4 red apples in it and the second box has 9 red apples in it"
    longer = "the first box has 4 red apples in it and then also the second box has 9 red apples in it"
    assert set(leaks(spark, twice, again, longer)) == {0, 1}


def test_a_copy_in_capitals_or_lower_case_is_verbatim(spark):
    asked = "If Anna has 12 apples and gives Bob 3.5 kg of them, how many apples does Anna keep?"
    german = "Der Bauer verkauft Äpfel, Birnen, Pflaumen und Kirschen auf dem Markt in Köln."
    assert leaks(spark, asked, asked.lower(), asked.upper()) == {0: 1, 1: 1}
    assert leaks(spark, german, german.lower(), german.upper()) == {0: 1, 1: 1}


def test_names_at_the_start_of_sentences_may_change(spark):
    asked = "Tom has 3 red apples. Sara has 5 green apples. Paul has 2 apples."
    again = "Mary has 4 red apples. John has 7 green apples. Anna has 9 apples."
    other = "Mary sold 4 red cars. John sold 7 green cars. Anna sold 9 cars."
    assert set(leaks(spark, asked, again, other, f"Then {again}")) == {0, 2}


def test_items_of_numbers_and_short_items_are_found(spark):
    for item in ("12 + 45 + 7 + 30 + 6", "Anna, Bob, Clara, Dora, Emil and Fred", "12 * 7", "What is 12?"):
        assert leaks(spark, item, f"Some words. {item} More words.", "What is 14 * 8? 12 + 45 + 7", item) == {0: 1, 2: 1}


def test_sums_asked_again_with_other_numbers(spark):
    again = ["13 + 46 + 8 + 31 + 9", "Now add 13+46+8+31+9.", "13 + 46 + 8 + 31", "13 + 46 - 8 + 31 + 9", "13, 46, 8, 31, 9"]
    assert set(leaks(spark, "12 + 45 + 7 + 30 + 6", *again)) == {0, 1}
    again = ["What is 15 * 8?", "Tell me: what is 15 × 8", "What is 15 + 8?", "What is 15?", "15 * 8"]
    assert set(leaks(spark, "What is 12 * 7?", *again)) == {0, 1}


def test_sums_equal_a_plain_search_for_their_signs(spark, monkeypatch):
    draw = random.Random(5)

    def terms(signs: str) -> str:
        numbers = draw.sample(range(2, 999), len(signs) + 1)
        return "".join(f"{n} {sign} " for n, sign in zip(numbers, signs)) + str(numbers[-1])

    asked = {k: "".join(draw.choices("+-*", k=draw.randint(2, 4))) for k in range(25)}
    held = {k: "".join(draw.choices("+-*", k=draw.randint(1, 7))) for k in range(60)}
    benchmark = spark.createDataFrame([(k, terms(s)) for k, s in asked.items()], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"We work out {terms(s)} by hand.") for k, s in held.items()], DOCS)
    want = {(d, i) for d, signs in held.items() for i, part in asked.items() if part in signs}
    for limit in (decontamination.BROADCAST_WINDOWS, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limit)
        found = decontamination.find_benchmark_items(docs, benchmark).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == want


def test_two_numbers_may_get_the_same_new_value(spark):
    asked = "a basket holds 3 apples and 5 pears, how many fruits are in the basket?"
    again = "a basket holds 4 apples and 4 pears, how many fruits are in the basket?"
    assert set(leaks(spark, asked, again)) == {0}


def test_a_long_part_of_a_longer_item_is_found(spark):
    words = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(250)]
    parts = [words[60:160], words[60:110], words[60:109], words[60:100] + ["other"] + words[100:140]]
    assert set(leaks(spark, " ".join(words), *map(" ".join, parts))) == {0, 1}


def test_stages_work_on_rows_without_an_id_or_with_a_repeated_one(spark, odd_dir, texts):
    item = spark.read.parquet(f"{odd_dir}/benchmark.parquet").first()["text"]
    other = " ".join(f"x{k}" for k in range(90))
    rows = [(None, texts[8]), (7, other), (None, texts[8]), (7, item), (None, item), (3, other)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text").cast("long"))

    def after(stage):
        return sorted(((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, odd_dir).collect()))

    assert after(corpus_pipeline.keep_one_of_near_duplicates) == sorted([(0, texts[8]), (3, other), (7, item)])
    assert after(corpus_pipeline.drop_benchmark_leaks) == sorted([(0, texts[8]), (0, texts[8]), (3, other), (7, other)])
    assert [text for _, text in after(corpus_pipeline.cut_repeated_passages)].count(other) == 1


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    ids = [None, 1152921504606846977, 3]
    docs = spark.createDataFrame([(k, "some words") for k in ids], DOCS).coalesce(1)
    assert {r["doc_id"] for r in corpus_pipeline.encode(spark, docs, "").collect()} == set(ids)
    assert {r["doc_id"] for r in suffix_dedup.remove_repeated_strings(docs).collect()} == set(ids)


def test_every_stage_takes_odd_and_empty_tables(spark, odd_dir, texts):
    columns = "doc_id long, text string, lang string, source string, n_chars long, label string, spans int, row int, given_id int, without_repeats int"
    rows = [(k, t, None, None, None, "x", 1, 2, 3, 4) for k, t in texts.items()] + [(None, texts[8], "en", "s", 1, None, None, None, None, None)]
    for docs in (spark.createDataFrame(rows, columns), spark.createDataFrame([], columns)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, odd_dir).columns == docs.columns, name
        assert corpus_pipeline.encode(spark, docs, odd_dir).count() == docs.count()
