"""Jobs of ``(spark, data_dir)`` that run the corpus operators over a folder of stored Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, chat, decontaminate, exact_dedup, language_model, languages, lexical_search, minhash, phrases, sharding, token_counts, token_files, url_filter
from panelcast.llm.url_filter import UrlRule
from panelcast.sources.storage import new_run_root

URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: ``page_id, host, path, rule, verdict, block_score``."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(pages, URL_RULES, model).drop("url")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which of its equal texts stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75 percent of their five-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats passages of benchmark items, and which items those are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.find_benchmark_passages(docs, _table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def place_documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 shards by its id, and say where it would go with a 25th.

    ``size`` is what the document takes in a shard: its text in UTF-8 and eight bytes for its id.
    """
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    layout = sharding.even_layout()
    placed = sharding.assign_shards(docs, "doc_id", layout)
    placed = sharding.assign_shards(placed, "doc_id", sharding.with_new_shard(layout), "grown_shard")
    return sharding.number_rows(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def _vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def learn_languages(docs: DataFrame) -> dict[str, str]:
    """Language samples from the labelled documents that are not held out for testing."""
    return languages.sample_languages(docs.where(~_held_out()).select("doc_id", "text", "lang"), F.col("doc_id"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by its text; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    found = languages.identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-end vocabulary, decode it again, and return digests of both."""
    vocabulary = _vocabulary("word_bpe_49k.json")
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = bpe.decode_texts(encoded.select("doc_id", "token_ids"), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document: ``doc_id, n_words, n_tokens``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _vocabulary("piece_bpe_32k.model")).drop("text")


def store_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token-id files in id order and describe each document as read back from them."""
    path = new_run_root(spark, "token_files") + "/files"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every logged conversation that no longer one continues: ``conv_id, part, n_turns, text``."""
    return chat.format_chats(_table(spark, data_dir, "conversations"))


def rank_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words: ``item_id, rank, doc_id, score``."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases per language whose words attract each other most: ``lang, rank, phrase, a, l, r, n, score``."""
    return phrases.strongest_phrases(_table(spark, data_dir, "documents"))


def score_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a word model that a fifth of the documents is held out from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = language_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
