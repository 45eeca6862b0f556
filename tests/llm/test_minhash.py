"""Near-duplicate groups against comparing all pairs of whole shingle sets."""

import random

import pytest
from corpus_texts import ODD_TEXTS, make_docs, sentence

from panelcast.llm import minhash
from panelcast.llm.components import connected_components
from panelcast.llm.minhash import band_minima, near_duplicates
from panelcast.sources.storage import new_run_root


def shingles(text):
    words = [w for w in _split((text or "").translate({c: c + 32 for c in range(65, 91)}))]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _split(text):
    for blank in "\t\n\x0b\x0c\r":
        text = text.replace(blank, " ")
    return [w for w in text.split(" ") if w]


def components(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (i, one) in enumerate(sets):
        for j, other in sets[:a]:
            if one and 100 * len(one & other) >= 75 * len(one | other):
                high, low = max(find(i), find(j)), min(find(i), find(j))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def edited(rng, text, share):
    return " ".join(w if rng.random() > share else "new" + str(rng.randrange(999)) for w in text.split())


def corpus():
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *ODD_TEXTS[:6]]
    for words, copies in ((200, 40), (60, 12), (7, 5), (900, 8)):
        base = sentence(rng, words)
        texts += [edited(rng, base, rng.choice([0.0, 0.01, 0.02, 0.03, 0.04])) for _ in range(copies)]
    chain = sentence(rng, 100).split()
    texts += [" ".join(chain[k : k + 60]) for k in range(0, 40, 5)]
    texts += [sentence(rng, rng.randrange(1, 80)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_all_pairs(make_docs):
    rows = corpus()
    got = {r.doc_id: r for r in near_duplicates(make_docs([t for _, t in rows])).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def family(rng, members, twins):
    """Texts that share most of their words but not enough to be linked, and some that are near one other member only."""
    header = sentence(rng, 154)
    texts = [header + " " + " ".join(f"own{i}x{k}" for k in range(46)) for i in range(members)]
    return texts + [text.rsplit(" ", 20)[0] + " " + " ".join(f"twin{i}x{k}" for k in range(20)) for i, text in enumerate(texts[:twins])]


@pytest.mark.parametrize("counters", [minhash.COUNTERS, 16])
def test_family_with_a_shared_header(make_docs, monkeypatch, counters):
    monkeypatch.setattr(minhash, "COUNTERS", counters)
    texts = family(random.Random(3), 250, 30)
    got = near_duplicates(make_docs(texts)).collect()
    expected = components(list(enumerate(texts)))
    assert len({c for _, c in expected.values()}) == 250
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_pairs_at_a_low_threshold_are_found(make_docs):
    texts = []
    for pair in range(60):
        own = [f"w{pair}x{i}" for i in range(64)]
        texts += [" ".join(own), " ".join(own[:44] + [f"v{pair}x{i}" for i in range(20)])]
    got = near_duplicates(make_docs(texts), percent=50).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(120)}


def test_minima_of_a_band():
    assert [band_minima(p) for p in (9, 50, 75)] == [1, 2, 4]
    for percent in (0, 8, 101):
        with pytest.raises(ValueError, match="percent"):
            band_minima(percent)


def test_missing_ids_and_empty_table(make_docs):
    text = "one two three four five six"
    got = near_duplicates(make_docs([text, text, text], [None, 4, 9])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(3, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, new_run_root(spark, "test_components")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}
