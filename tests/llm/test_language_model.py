"""The word model: exact counts, proper probabilities, and better guesses where word order matters."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_texts import ODD_TEXTS
from pyspark.sql import functions as F

from panelcast.llm import language_model as lm


def tokens_of(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts in which each word mostly decides the next one, with some words that occur once."""
    rng = random.Random(4)
    after = {n: [rng.randrange(60) for _ in range(3)] for n in range(60)}
    out = list(ODD_TEXTS)
    for _ in range(1500):
        word, words = rng.randrange(60), []
        for _ in range(rng.randint(1, 40)):
            words.append(f"w{word}" if rng.random() < 0.95 else f"once{rng.randrange(10**6)}")
            word = rng.choice(after[word]) if rng.random() < 0.9 else rng.randrange(60)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("listed", [lm.LISTED, 80])
def test_counts_are_exact_and_word_order_is_learnt(spark, texts, monkeypatch, listed):
    monkeypatch.setattr(lm, "LISTED", listed)
    monkeypatch.setattr(lm, "CONTEXTS", 50)
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)] + [(None, "w1 w1", 0)], "doc_id long, text string, n int").repartition(3)
    got = lm.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))).collect()
    train = Counter(t for n, text in enumerate(texts) if n % 5 != 1 for t in tokens_of(text)) + Counter(["w1", "w1", ""])
    total, distinct = sum(train.values()), len(train)
    assert len(got) == len(texts) + 1
    for r in got:
        tokens = tokens_of("w1 w1" if r.doc_id is None else texts[r.doc_id])
        base = sum(math.log10((train[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in train for t in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 1]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_probabilities_of_all_dishes_sum_to_one():
    rng = np.random.default_rng(2)
    n = np.zeros(400, np.int64)
    n[rng.choice(400, 90, replace=False)] = rng.zipf(1.6, 90).clip(max=5000)
    context, word = np.divmod(np.arange(400), 20)
    pairs = lm.Restaurants(context, word, n, np.bincount(context, n), np.zeros(20))
    parent = lm.sample_parent(np.bincount(word, n > 0).astype(np.int64), np.full(20, 1 / 20))
    mean = pairs.probabilities(pairs.sample(parent[word], 0.5, seed=1)[1], parent[word], 0.5)[0]
    np.testing.assert_allclose(np.bincount(context, mean), 1)
    assert mean.min() > 0
    counts, words = np.array([1, 2, 3, 40]), np.array([50, 20, 5, 2])
    rare = lm.sample_rare(counts, words)
    assert rare[:-1] @ words + rare[-1] == pytest.approx(1) and (np.diff(rare[:-1]) > 0).all() and rare[-1] < rare[0]


def test_words_that_are_not_frequent_are_contexts_of_their_own(spark, monkeypatch):
    """In made-up texts every word always has the same follower, so it is all but certain after its own word and rare after another."""
    monkeypatch.setattr(lm, "CONTEXTS", 3)
    learnt = [(n, " ".join(f"a{k} b{k}" for k in range(n % 7, 400, 7)), True) for n in range(70)]
    held = [(100, " ".join(f"a{k} b{k}" for k in range(40)), False), (101, " ".join(f"a{k} b{(k + 1) % 40}" for k in range(40)), False)]
    got = {r.doc_id: r for r in lm.score_texts(spark.createDataFrame(learnt + held, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 40


def test_seating_follows_the_restaurant_process():
    """The mean number of tables equals the sum over all seatings of five customers."""
    elsewhere, base, discount = 7, 0.05, 0.4

    def expected(seated: int, tables: int) -> float:
        if seated == 5:
            return tables
        fresh = (lm.STRENGTH + discount * (elsewhere + tables)) * base
        chance = fresh / (fresh + seated - discount * tables)
        return chance * expected(seated + 1, tables + 1) + (1 - chance) * expected(seated + 1, tables)

    found = lm.seat(np.full(200_000, 5), np.full(200_000, elsewhere), np.full(200_000, base), discount, np.random.default_rng(3))
    assert found.mean() == pytest.approx(expected(1, 1), abs=0.005)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in lm.score_texts(docs, F.lit(False)).collect()) == [(1, 0, 0, 0), (3, 0, 0, 0)]
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
