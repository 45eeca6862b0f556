"""Language identification: phrase counts against plain parsing, and accuracy on texts that were not learnt."""

import random

import pytest
from corpus_texts import ODD_TEXTS, make_docs
from pyspark.sql import functions as F

from panelcast.llm.languages import BLOCK, PhraseTables, identify_languages, sample_languages

# Word lists of two made-up languages.
TONGUES = {"aa": "lomi tarna veso pilat omira sandu kelo".split(), "bb": "grukh tzok brand skrell vokt drim stolz".split()}


def text_of(lang, rng, words):
    return " ".join(rng.choice(TONGUES[lang]) for _ in range(words)).capitalize() + "."


def test_phrases_are_the_longest_matches():
    rng = random.Random(1)
    sample = text_of("aa", rng, 60)
    clean = lambda t: "".join(c if c.isalpha() else "\0" for c in t.lower()).replace("\0\0", "\0")
    tables = PhraseTables([sample])
    for text in [text_of("aa", rng, 40), text_of("bb", rng, 40), "zzz", "lomi"]:
        rest, phrases = clean(text), 0
        assert len(rest) < BLOCK
        while rest:
            size = max((n for n in range(1, len(rest) + 1) if rest[:n] in clean(sample)), default=1)
            rest, phrases = rest[size:], phrases + 1
        assert tables.entropies([text])[0, 0] == pytest.approx(phrases * tables.weights[0] / len(clean(text)))


def test_samples_with_very_many_letters():
    rng = random.Random(3)
    samples = ["".join(chr(rng.randrange(0x4E00, 0x9C00)) for _ in range(45_000)) for _ in range(2)]
    bits = PhraseTables(samples).entropies([samples[0][500:700], samples[1][9000:9050]])
    assert bits.argmin(axis=1).tolist() == [0, 1]


def test_unseen_texts_are_recognised(spark):
    rng = random.Random(2)
    rows = [(i, text_of(lang, rng, rng.randrange(3, 3000 if i % 50 == 0 else 60)), lang) for i in range(400) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = sample_languages(docs.where("doc_id < 200"), F.col("doc_id"), documents=50)
    got = identify_languages(docs.where("doc_id >= 200").drop("lang"), samples).collect()
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in got) >= 198
    assert all(0 <= r.lang_score <= 1 for r in got)


def test_shared_openings_do_not_hide_the_language(spark):
    rng = random.Random(4)
    opening = text_of("bb", rng, 90)
    rows = [(i, opening + " " + text_of("aa", rng, 600), "aa") for i in range(40)] + [(i, text_of("bb", rng, 600), "bb") for i in range(40, 80)]
    samples = sample_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id"))
    assert len(opening) > 400
    assert sum(samples["aa"].count(w) for w in TONGUES["aa"]) > 5 * sum(samples["aa"].count(w) for w in TONGUES["bb"])


def test_odd_rows_and_nothing_to_learn(spark, make_docs):
    got = {r.doc_id: r for r in identify_languages(make_docs(ODD_TEXTS), {"aa": "lomi tarna", "bb": "grukh"}).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), text
    labelled = spark.createDataFrame([(1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string")
    assert sample_languages(labelled, F.col("doc_id")) == {}
    signs = make_docs(["½", "² ①", "Ⅷ 12"])
    assert {r.lang_pred for r in identify_languages(signs, {"en": "some text", "fr": "du texte"}).collect()} == {"und"}
    assert {r.lang_pred for r in identify_languages(make_docs(["some text"]), {}).collect()} == {"und"}
