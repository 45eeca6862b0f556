"""Market features of many tickers are worked out by many tasks, however few bytes their prices take."""

from __future__ import annotations

import datetime as dt

from panelcast.operators.market import market_features


def test_a_small_price_table_is_spread_over_tasks(spark):
    rows = [(f"T{i}", dt.date(2020, 1, 1 + d), 2.0, 1.0, 1.5 + d, 10) for i in range(40) for d in range(5)]
    prices = spark.createDataFrame(rows, "ticker string, date date, high double, low double, adj_close double, volume long")
    features = market_features(prices, families=("momentum",))
    assert features.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert features.count() == len(rows)
