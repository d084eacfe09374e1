"""Filters, classifiers and tokenizers against plain versions on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from retailflow.llm import bpe, language, pairwise_quality, quality_rules, token_counts, url_filter
from retailflow.llm.pieces import read_tokenizer

DOCS = "doc_id long, text string"
ODD = [None, "", " \n\t", "a", "It's 12 o'clock <|endoftext|> ok", "İ ΣΑΣ é 日本語 🙂", "x" * 3000, "\x1c \x85\xa0 b"]


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(3)
    letters = "abcdeéñßthein '.,!?-\n\t0123<>|"
    return ODD + ["".join(draw.choices(letters, k=draw.randint(1, 120))) for _ in range(n)]


def test_rules_fit_hosts_subdomains_and_paths(spark):
    urls = ["http://A.Example.org/es/1?x=1", "http://example.org/en/12", "http://example.org?q", "https://org/", "x.org/",
            "http://notexample.org/es/", "ftp://m.example.com/de/2#top", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.filter_urls(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"])
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows.collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/12", "example.org/en/1"),
        2: ("example.org", "", None), 3: ("org", "/", "org/"), 4: ("", "", None), 5: ("notexample.org", "/es/", "org/"),
        6: ("m.example.com", "/de/2", "com/de/"), 7: ("", "", None), 8: ("", "", None)}
    assert all(r["verdict"] in ("allow", "block") for r in rows.collect())
    assert url_filter.filter_urls(pages.limit(0), ["org/"], []).count() == 0


def test_trees_learn_from_labelled_urls(spark):
    good = [f"https://news.example.net/{a}/{b}" for a in ("art", "home", "city") for b in ("park", "tree", "lake", "road")]
    bad = [f"http://x{k}9-{k}7.example.net/{k}{k}?a={k}&b={k}&c=1" for k in range(10, 40)]
    labelled = spark.createDataFrame([(u, 0) for u in good * 3] + [(u, 1) for u in bad], "url string, blocked int")
    urls = spark.createDataFrame([(1, "https://news.example.net/home/bird"), (2, "http://x559-67.example.net/77?a=5&b=5&c=1")],
                                 "page_id long, url string")
    scores = {r["page_id"]: r["score"] for r in url_filter.score_urls(urls, labelled, "page_id").collect()}
    assert scores[1] < 0.5 < scores[2]


def quality_rows() -> tuple[list, list]:
    draw = random.Random(5)
    words = ["river", "stone", "walks", "over", "green", "hill", "bird", "under", "light", "cloud"]
    docs, labels = [], []
    for k in range(240):
        text = " ".join(draw.choices(words, k=60))
        docs.append((k, text if k % 4 else text.replace(" ", "$$$ ") + " !!"))
        labels.append((k, int(k % 4 > 0)))
    return docs, labels


def test_both_quality_models_tell_held_out_rows_apart(spark):
    rows, marks = quality_rows()
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, "doc_id long, quality int")
    learned = labels.where("doc_id < 160")
    truth = dict(marks)
    ranked = pairwise_quality.rank_quality(docs, pairwise_quality.train_ranker(docs, learned)).collect()
    assert all((r["score"] >= 0.3) == (truth[r["doc_id"]] == 1) for r in ranked)
    judged = quality_rules.judge_quality(docs, quality_rules.train_quality(docs, learned)).where("not base_failed")
    assert all((r["probability"] >= 0.3) == (truth[r["doc_id"]] == 1) for r in judged.collect())
    assert pairwise_quality.train_ranker(docs, labels.where("quality = 1")) is None
    assert quality_rules.train_quality(docs.limit(0), labels) is None


def test_the_ranking_fits_all_pairs_and_cuts_at_the_share_of_bad_labels(spark):
    draw = np.random.default_rng(3)
    good = np.arange(900) % 3 > 0
    measures = draw.normal(size=(900, len(pairwise_quality.MEASURES))) + 0.4 * good[:, None]
    rows = spark.createDataFrame(pd.DataFrame(measures, columns=pairwise_quality.MEASURES).assign(good=good))
    ranker = pairwise_quality.fit_ranker(rows)
    scaled = (measures - ranker.centre) / ranker.scale
    ranks = scaled @ ranker.weights
    lost = 1 / (1 + np.exp(ranks[good][:, None] - ranks[~good]))  # every pair
    slope = (lost.sum(axis=1) @ scaled[good] - lost.sum(axis=0) @ scaled[~good]) / lost.size - 1e-3 * ranker.weights
    assert np.abs(slope).max() < 1e-4
    assert (ranks < ranker.cut).sum() == (~good).sum()


def test_counts_of_the_quality_rules(spark):
    text = "a b c d e a b c d e f\nx $$ y\n\n x\nx $$ y\né|"
    row = quality_rules.judge_quality(spark.createDataFrame([(1, text), (2, None)], DOCS), None).orderBy("doc_id").collect()
    assert (row[0]["n_words"], row[0]["word_chars"], row[0]["n_symbols"], row[0]["n_dup_lines"]) == (19, 22, 5, 1)
    assert row[0]["n_repeat_words"] == 10 and row[0]["base_failed"] and not row[1]["kept"]


def test_repeated_words_match_a_plain_count():
    draw = random.Random(8)
    for _ in range(200):
        words = [draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 40))]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        hit = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert quality_rules.repeated_words(words) == len(hit)


def test_languages(spark):
    draw = random.Random(2)
    speech = {"en": ["the", "house", "with", "night"], "de": ["und", "schloss", "nicht", "über"]}
    rows = [(k, " ".join(draw.choices(speech[lang], k=12)), lang) for k in range(200) for lang in [("en", "de")[k % 2]]]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.train_languages(docs.where("doc_id < 120"))
    found = language.identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang <> lang_pred").count() == 0
    odd = language.identify_languages(spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é")], DOCS), model)
    assert [r["lang_pred"] == "und" for r in odd.orderBy("doc_id").collect()] == [True, True, True, False]
    assert language.train_languages(docs.limit(0)) is None


def test_ids_counts_and_decoding_equal_the_library(spark):
    texts = odd_texts(300)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    words, pieces = read_tokenizer("word_bpe_49k.json"), read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(words)
    for row in bpe.encode_documents(docs, words).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    library = Tokenizer.from_str(pieces)
    for row in token_counts.count_tokens(docs, pieces, 512).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
