"""Stored tables over several runs: merges add up, replays change nothing, and old versions stay readable."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from panelcast.functions import utc_timestamp
from panelcast.plans import market_jobs, news_jobs
from panelcast.sources import storage
from panelcast.sources.prices import ingest_prices
from panelcast.sources.schemas import read_landed


def rows_of(frame) -> list:
    return sorted(tuple(r) for r in frame.collect())


def test_two_price_deliveries_equal_one(spark, sf0001):
    raw = read_landed(spark, sf0001, "raw_bars")
    early = F.col("fetched_at") < utc_timestamp("2018-01-01")
    folder, name = storage.new_run_root(spark, "test_deliveries"), uuid.uuid4().hex
    raw.where(~early).write.parquet(f"{folder}/late/raw_bars.parquet")
    raw.where(early).write.parquet(f"{folder}/early/raw_bars.parquet")
    for part in ("late", "early", "late"):
        stored = market_jobs.ingest_prices(spark, f"{folder}/{part}", table=name)
    assert rows_of(stored) == rows_of(ingest_prices(raw))


def test_no_title_is_scored_twice(spark):
    # Made-up headlines; the scorer notes every title that it is given.
    notes = storage.new_run_root(spark, "test_notes")
    asked = spark.sparkContext.accumulator(0)

    def make_scorer():
        def score(titles):
            asked.add(len(titles))
            return [(len(t) / 100, 0.0, 0.5) for t in titles]

        return score

    def articles(*titles):
        return spark.createDataFrame([(n, "A", None, t) for n, t in enumerate(titles)], "article_id long, ticker string, date date, title string")

    def run(*titles):
        return {r.article_id: (r.pos, r.score_origin) for r in news_jobs.score_new_articles(spark, articles(*titles), make_scorer, notes[-32:]).collect()}

    assert run("up", "up", "  ", None) == {0: (0.02, "new"), 1: (0.02, "new"), 2: (0.33, "default")}
    assert asked.value == 1
    both = {0: (0.02, "stored"), 1: (0.04, "new"), 2: (0.33, "default"), 3: (0.04, "new")}
    assert run("up", "down", "", "down") == both and asked.value == 2
    assert run("up", "down") == {0: (0.02, "stored"), 1: (0.04, "stored")} and asked.value == 2
    assert run("") == {0: (0.33, "default")}
