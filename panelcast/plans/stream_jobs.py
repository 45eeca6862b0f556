"""Streaming ingest jobs over a folder of landed tables, run until the landed input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import storage
from panelcast.streaming.ingest import (
    article_table,
    price_table,
    run_to_end,
    start_article_stream,
    start_price_stream,
)

def landed_files(data_dir: str, name: str) -> str:
    """A glob over the landed files of one table: ``<name>.parquet`` itself, or the files of that folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


DEDUPE_COLUMNS = ["article_id", "ticker", "url", "datetime", "date", "title", "fetched_at"]


def price_upsert_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed bars streamed into the price table; latest delivery per (ticker, date) wins across batches."""
    root = storage.new_run_root(spark, "price_stream")
    query = start_price_stream(spark, landed_files(data_dir, "raw_bars"), root, root + "/checkpoint", files_per_batch)
    run_to_end(query)
    return price_table(spark, root)


def article_append_stream(spark: SparkSession, data_dir: str, dedupe: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Landed news hits streamed into the article table, de-duplicated on (ticker, url) when asked."""
    root = storage.new_run_root(spark, "article_stream")
    query = start_article_stream(spark, landed_files(data_dir, "raw_articles"), root, root + "/checkpoint", files_per_batch)
    run_to_end(query)
    out = article_table(spark, root, dedupe)
    return out.select(*DEDUPE_COLUMNS)
