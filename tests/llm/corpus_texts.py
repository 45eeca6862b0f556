"""Text tables that the tests of the corpus operators build."""

from __future__ import annotations

import random

import pytest

# All texts here are made up for the tests.
WORDS = "river stone lantern window garden silver morning letter harbour winter copper forest market shadow meadow bridge".split()
ODD_TEXTS = [None, "", " \t\n ", "a", "A b", "Ünï çödé ÉA", "中文 字 符", "x" * 5000, "one\ntwo  three\r\nfour", "!!! ... ???", "\x1c a\x1db", "🙂 smile"]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None):
        rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    return make


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))
