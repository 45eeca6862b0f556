"""Stages of the corpus pipeline on small tables."""

import random

from corpus_texts import ODD_TEXTS, make_docs, sentence
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_known_languages, run


def test_unlabelled_documents_stay(spark, make_docs):
    docs = make_docs(ODD_TEXTS).withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")}


def test_unlabelled_documents_get_the_language_found(spark, make_docs):
    english, french = "the river and the stone with the garden", "les jardins et les rivières avec une fenêtre"
    docs = make_docs([english, french] * 20).withColumn("lang", F.when(F.col("doc_id") < 30, F.when(F.col("doc_id") % 2 == 0, "en").otherwise("fr")))
    assert {(r.doc_id % 2, r.lang) for r in keep_known_languages(spark, docs, "").collect()} == {(0, "en"), (1, "fr")}


def test_all_stages_on_one_small_table(spark, tmp_path):
    rng = random.Random(2)
    texts = [sentence(rng, 60) for _ in range(40)]
    passage = sentence(rng, 12)
    near = texts[1].rsplit(" ", 1)[0] + " changed"
    rows = [*enumerate(texts), (50, texts[0].replace(" ", "  ") + "\n"), (51, near), (52, f"{texts[2][:40]} {passage} {sentence(rng, 20)}"), (53, "123 456"), (54, None)]
    docs = [(i, t, "en" if i % 3 else None, "made up", len(t or "")) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(1, 40), 50}
    assert all(len(r.token_ids) >= 60 and r.lang == "en" for r in got.values())


def test_all_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0


def test_leaks_of_items_without_an_id_go(spark, make_docs, tmp_path):
    spark.createDataFrame([(None, "some passage")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = drop_benchmark_leaks(spark, make_docs(["with some passage", "without"]), str(tmp_path)).collect()
    assert [r.text for r in kept] == ["without"]
