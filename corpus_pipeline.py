"""Turn a table of raw documents into token ids, stage by stage.

Each stage reads the documents that its predecessor kept, with all their
columns, and its result is written before the next one starts.  So a run that
loses machines repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, decontaminate, exact_dedup, jobs, languages, minhash
from panelcast.sources.storage import new_run_root, persist_and_reload


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without text or without a letter go.

    Documents without a label get the language found.  Where no labelled document teaches a language, all text counts as one language
    and stays as it is.
    """
    samples = jobs.learn_languages(docs)
    found = languages.identify_languages(docs, samples or {"any": " "}).where(F.col("lang_pred") != languages.UNKNOWN)
    if samples:
        found = found.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return found.select(*docs.columns)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; rows without an id stay."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_benchmark_passages(docs, benchmark).where(F.size("hit_words") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the encoded documents."""
    root = new_run_root(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = persist_and_reload(spark, stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs
