"""Versions of one day's price from hand-made deliveries."""

from __future__ import annotations

import datetime as dt

from panelcast.sources.prices import ingest_prices, price_versions, prices_at


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, h)


def test_versions_and_the_table_at_past_instants(spark):
    # Deliveries made up for the test: a repeat, a correction to NULL, a return to the first price, two at the same instant.
    closes = [(9, 5.0), (10, 5.0), (11, None), (12, None), (13, 5.0), (14, 6.0), (14, 7.0)]
    rows = [("AAA", "2024-02-29", 1.0, float("nan"), 1.0, c, 10, hour(h)) for h, c in closes] + [("AAA", "unknown", 1.0, 1.0, 1.0, 1.0, 10, hour(9))]
    raw = spark.createDataFrame(rows[::-1], "ticker string, bar_ts string, open double, high double, low double, close double, volume long, fetched_at timestamp")
    versions = price_versions(raw)
    got = [(r.version, r.valid_from, r.valid_to, r.close) for r in versions.orderBy("version").collect()]
    assert got == [(1, hour(9), hour(11), 5.0), (2, hour(11), hour(13), None), (3, hour(13), hour(14), 5.0), (4, hour(14), None, 7.0)]
    for at in (8, 9, 11, 12, 13, 14, 20):
        seen = ingest_prices(raw.where(raw.fetched_at <= hour(at)))
        assert prices_at(versions, hour(at)).collect() == seen.collect()
