"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from corpus_texts import ODD_TEXTS, sentence

from panelcast.llm import lexical_search
from panelcast.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank int"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs: list, items: list, k: int) -> list[tuple]:
    counted = [(d, Counter(terms_of(t))) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    found = Counter(t for _, c in counted for t in c)
    queries: dict = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in queries.items():
        scored = []
        for doc, tf in counted:
            m = 50 + 50 * sum(tf.values()) * n_docs // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in terms if tf[t])
            if score and doc is not None:
                scored.append((-score, doc))
        out += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def ranked(spark, docs: list, items: list, k: int) -> list[tuple]:
    texts = spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(3)
    queries = spark.createDataFrame([(*i, 7) for i in items], ITEMS)
    return sorted((tuple(r) for r in rank_documents(texts, queries, k).collect()), key=str)


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 40)) for _ in range(400)]
    docs = [*enumerate(texts), *enumerate(ODD_TEXTS, 800), (903, texts[3]), (None, texts[4]), (904, " ".join(texts[:60]))]
    items = [(n, " ".join(rng.sample(texts[n * 7].split() + texts[n].split(), min(12, len(texts[n * 7].split()))))) for n in range(20)]
    items += [(50, None), (51, "zzz-unknown"), (None, texts[8]), (3, texts[9]), (3, texts[9])]
    assert ranked(spark, docs, items, 5) == plain_ranking(docs, items, 5)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 500)
    assert ranked(spark, docs, items, 3) == plain_ranking(docs, items, 3)


def test_small_blocks_keep_exact_scores(spark):
    """Many copies of a few words: accumulators stop early and equal scores go to the smallest ids."""
    rng = random.Random(6)
    docs = [(n, " ".join(rng.choices(["Red", "green", "blue", "grün", "rare%d" % rng.randint(0, 40)], k=rng.randint(1, 9)))) for n in range(6000)]
    items = [(1, "red GREEN rare1 rare2"), (2, "blue"), (3, "grün rare3, rare3!")]
    assert ranked(spark, docs, items, 10) == plain_ranking(docs, items, 10)


def test_empty_tables_rank_nothing(spark):
    assert ranked(spark, [], [(1, "a")], 5) == [] == ranked(spark, [(1, "a")], [], 5)
