"""Past outlooks on small made-up prices: which row and which fold each month end uses, and no look ahead."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.config import DEFAULTS, FoldConfig
from panelcast.plans import model_jobs
from panelcast.sources import storage


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def walks():
    """Made-up random walks of three tickers and the benchmark over seven years."""
    rng, rows = random.Random(3), []
    for ticker in ("IDXW", "AAA", "BBB", "CCC"):
        price, at = 100.0, day("2013-01-01")
        while at < day("2020-03-01"):
            price *= 1 + rng.gauss(0.0003, 0.01)
            if at.weekday() < 5:
                rows.append((ticker, at, price))
            at += dt.timedelta(1)
    return rows


def test_later_prices_change_no_earlier_outlook(spark, walks, monkeypatch):
    small = replace(DEFAULTS, model=replace(DEFAULTS.model, max_iter=3, max_depth=2), folds=FoldConfig(train_years=3))
    monkeypatch.setattr(model_jobs, "DEFAULTS", small)

    def history(change_from: dt.date | None) -> dict:
        changed = [(t, d, p * 3 if change_from and d >= change_from and t == "AAA" else p) for t, d, p in walks]
        bars = spark.createDataFrame(changed, "ticker string, date date, close double").select(
            "ticker", F.col("date").cast("string").alias("bar_ts"), *[F.col("close").alias(c) for c in ("open", "high", "low", "close")],
            F.lit(1000).cast("long").alias("volume"), F.lit(0.0).alias("dividends"), F.lit(0.0).alias("stock_splits"), F.lit("2021-01-01").cast("timestamp").alias("fetched_at"))
        folder = storage.new_run_root(spark, "test_history")
        bars.write.parquet(f"{folder}/raw_bars.parquet")
        return {(r.ticker, r.date): r for r in model_jobs.outlook_history(spark, folder).collect()}

    before, after = history(None), history(day("2018-09-01"))
    early = {k: v for k, v in before.items() if k[1] < day("2018-09-01")}
    assert early and early == {k: v for k, v in after.items() if k[1] < day("2018-09-01")}
    assert any(before[k].p_up_63d != after[k].p_up_63d for k in before if k[1] > day("2018-09-01"))
    assert len({r.window for r in before.values()}) > 1 and {t for t, _ in before} == {"AAA", "BBB", "CCC"}
    for r in before.values():
        assert r.date >= day(r.window[-10:]).replace(year=int(r.window[-10:-6]) - 1) and (r.date + dt.timedelta(1)).day == 1
