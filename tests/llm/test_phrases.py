"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from corpus_texts import ODD_TEXTS

from panelcast.llm import phrases


def plain_phrases(docs: list, least: int, longest: int, k: int) -> list[tuple]:
    pieces = defaultdict(list)
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]
    out = []
    for lang, own in pieces.items():
        f = Counter(tuple(p[i : i + n]) for p in own for n in range(1, longest + 1) for i in range(len(p) - n + 1))
        total = sum(map(len, own))
        candidates = [w for w, a in f.items() if len(w) > 1 and a >= least]
        rows = []
        for w in candidates:
            if any(len(v) > len(w) and f[v] >= f[w] and any(v[i : i + len(w)] == w for i in range(len(v))) for v in candidates):
                continue
            score, at = min((1000 * f[w] * total // (f[w[:i]] * f[w[i:]]), i) for i in range(1, len(w)))
            rows.append((-score, -f[w], " ".join(w).encode(), f[w[:at]], f[w[at:]]))
        out += [(lang, n, p.decode(), -a, left, right, total, -s) for n, (s, a, p, left, right) in enumerate(sorted(rows)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs() -> list:
    # Made-up texts: common words, set phrases that repeat, and odd rows.
    rng = random.Random(9)
    fixed = ["New York City council", "à la carte menu", "ha ha ha ha", "one two three four five six", "x Y"]
    out = [("en", t) for t in ODD_TEXTS] + [(None, "new york\tcity new york"), ("en", "New York City council." * 30)]
    for n in range(500):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice("the of a in river stone é".split()) for _ in range(rng.randint(0, 30))]
        out.append((("en", "fr", None)[n % 3], "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " ! ", "\r"]) for w in words)))
    return out


@pytest.mark.parametrize("sent", [phrases.SENT_PHRASES, 0])
def test_phrases_equal_a_plain_count(spark, docs, monkeypatch, sent):
    monkeypatch.setattr(phrases, "SENT_PHRASES", sent)
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "lang string, text string, phrase string, n int").repartition(3)
    got = phrases.strongest_phrases(table, 60, least=12)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_phrases(docs, 12, 5, 60)


def test_no_texts_give_no_phrases(spark):
    assert phrases.strongest_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
