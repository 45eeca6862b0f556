"""Exact de-duplication against grouping the normalised texts in memory."""

import hashlib
import random
import re

from corpus_texts import ODD_TEXTS, make_docs, sentence

from panelcast.llm.exact_dedup import drop_duplicates, exact_duplicates


def bare(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id))
    return {
        doc_id: (min(groups[bare(text)])[1], len(groups[bare(text)]), hashlib.sha256(bare(text).encode()).hexdigest())
        for doc_id, text in rows
    }


def corpus():
    rng = random.Random(1)
    long = sentence(rng, 9000)
    texts = [*ODD_TEXTS, *ODD_TEXTS, long, long + "!", long + "?", long.replace(" ", "\n\n"), long]
    texts += [sentence(rng, 6) for _ in range(40)]
    texts += ["the same opening of many texts " + t for t in texts[-20:]] * 2
    texts += ["b" * n for n in (31, 32, 33, 32, 1024, 1056, 1056, 1057)]
    return list(enumerate(texts))


def test_matches_grouping_in_memory(make_docs):
    rows = corpus()
    got = exact_duplicates(make_docs([t for _, t in rows])).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got) and len(got) == len(rows)


def test_repeated_ids_and_missing_ids(make_docs):
    docs = make_docs(["one text", "one text", "one  text", "other", "other"], [5, 5, 7, None, 3])
    got = exact_duplicates(docs).collect()
    assert sum(r.kept for r in got) == 2 and {r.keep_id for r in got} == {7, 3}
    assert sorted(r.text for r in drop_duplicates(docs).collect()) == ["one  text", "other"]


def test_same_id_with_texts_in_different_groups_stays_apart(make_docs):
    start = "q" * 40
    docs = make_docs([start + "1", start + "2", start + "1", "z" * 40 + "1", "z" * 40 + "1"], [1, 1, 2, 1, 2])
    assert sorted(r.group_size for r in exact_duplicates(docs).collect()) == [1, 2, 2, 2, 2]
    assert drop_duplicates(docs).count() == 3


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, size int, kept string, `group` int")
    assert exact_duplicates(docs).count() == 0
    full = spark.createDataFrame([(1, "a", 4, "x", 2), (2, "a", 5, "y", 3)], docs.schema)
    assert [tuple(r) for r in drop_duplicates(full).collect()] == [(1, "a", 4, "x", 2)]
