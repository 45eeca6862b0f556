"""Benchmark passages against looking for every window at every word."""

import random
import re

from corpus_texts import ODD_TEXTS, make_docs, sentence

from panelcast.llm import decontaminate
from panelcast.llm.decontaminate import find_benchmark_passages


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def search(text, items):
    said, hits, found = words(text), set(), set()
    for item, passage in items:
        target = words(passage)
        size = min(10, len(target))
        windows = {tuple(target[i : i + size]) for i in range(len(target) - size + 1)} if size else set()
        for at in range(len(said) - size + 1):
            if tuple(said[at : at + size]) in windows:
                hits |= set(range(at, at + size))
                found |= {str(item)} - {"None"}
    return len(said), sorted(hits), sorted(found)


def corpus():
    rng = random.Random(3)
    passages = [sentence(rng, n) for n in (25, 10, 11, 9, 4, 2)]
    items = [*enumerate(passages), (10, passages[0]), (11, None), (12, ""), (13, "中文"), (14, "lone"), (None, "nameless passage"), (None, "another one")]
    texts = [*ODD_TEXTS, *passages]
    for passage in passages:
        part = passage.split()[3:]
        texts += [sentence(rng, 30) + ". " + passage.upper() + "! " + sentence(rng, 5), " ".join(part), "lone " + ", ".join(part * 2)]
    texts += ["a nameless passage, lone", "Another one"]
    texts += [sentence(rng, 1500) + " " + passages[0], *[sentence(rng, 40) for _ in range(20)]]
    return texts, items


def check(spark, make_docs):
    texts, items = corpus()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(make_docs(texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, sorted(r.hit_words), sorted(r.hit_items)) for r in got} == {i: search(t, items) for i, t in enumerate(texts)}


def test_matches_plain_search(spark, make_docs):
    check(spark, make_docs)


def test_benchmark_in_several_passes(spark, make_docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 300)
    check(spark, make_docs)


def test_empty_tables_and_clashing_columns(spark, make_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, 9, "a b")], "doc_id long, n_words int, text string")
    assert [(r.doc_id, r.n_words, r.hit_items) for r in find_benchmark_passages(docs, nothing).collect()] == [(1, 2, [])]
    assert find_benchmark_passages(make_docs([]), nothing).count() == 0
