"""Streaming ingest survives restarts: batches landed over several runs of one checkpoint equal one batch ingest."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from panelcast.functions import utc_timestamp
from panelcast.sources import articles as ar
from panelcast.sources.prices import ingest_prices
from panelcast.sources.schemas import read_landed
from panelcast.streaming.ingest import (
    article_table,
    price_table,
    run_to_end,
    start_article_stream,
    start_price_stream,
)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_price_stream_restarts_without_loss_or_doubling(spark, sf0001):
    raw = read_landed(spark, sf0001, "raw_bars")
    early = F.col("fetched_at") < utc_timestamp("2018-01-01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, root = f"{work}/landed", f"{work}/prices"
    raw.where(early).write.parquet(f"{src}/part=1")
    run_to_end(start_price_stream(spark, src + "/*", root, root + "/checkpoint"))
    # A later delivery lands; the same checkpoint picks up only the new files.
    raw.where(~early).write.parquet(f"{src}/part=2")
    run_to_end(start_price_stream(spark, src + "/*", root, root + "/checkpoint"))
    # A restart with nothing new changes nothing.
    run_to_end(start_price_stream(spark, src + "/*", root, root + "/checkpoint"))
    assert _sorted(price_table(spark, root)) == _sorted(ingest_prices(raw))


def test_article_stream_dedupes_across_batches(spark, sf0001):
    raw = read_landed(spark, sf0001, "raw_articles")
    early = F.col("fetched_at") < utc_timestamp("2021-01-01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, root = f"{work}/landed", f"{work}/articles"
    raw.where(early).write.parquet(f"{src}/part=1")
    run_to_end(start_article_stream(spark, src + "/*", root, root + "/checkpoint"))
    raw.where(~early).write.parquet(f"{src}/part=2")
    run_to_end(start_article_stream(spark, src + "/*", root, root + "/checkpoint"))
    batch = ar.ingest_articles(raw, keep_fetched_at=True)
    assert article_table(spark, root).count() == batch.count()
    cols = ["article_id", "ticker", "url", "fetched_at"]
    got = article_table(spark, root, dedupe=True).select(*cols)
    assert _sorted(got) == _sorted(ar.dedupe_articles(batch).select(*cols))
