"""Small hand-worked cases: warm-up rows, ties, gaps, thresholds and merge rules, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast.config import LabelConfig, MarketConfig
from panelcast.operators import labels as lb
from panelcast.operators import regime as rg
from panelcast.operators import sentiment as st
from panelcast.operators.market import market_features

PRICE_DDL = "ticker string, date date, open double, high double, low double, close double, adj_close double, volume bigint"
D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def prices(spark, closes, ticker="AAA", highs=None, lows=None, volumes=None):
    rows = []
    for i, p in enumerate(closes):
        hi = highs[i] if highs else p
        lo = lows[i] if lows else p
        vol = volumes[i] if volumes else 1000
        rows.append((ticker, day(i), p, hi, lo, p, p, vol))
    return spark.createDataFrame(rows, PRICE_DDL)


def column(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(got, want, tol=1e-9):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None, (got, want)
        else:
            assert g is not None and math.isclose(g, w, rel_tol=tol, abs_tol=tol), (got, want)


def test_momentum_fills_gaps_for_returns_but_not_log_returns(spark):
    cfg = MarketConfig(momentum_windows=(1,))
    out = market_features(prices(spark, [100.0, None, 110.0]), cfg, ("momentum",))
    approx(column(out, "return_1d"), [None, 0.0, 0.1])
    assert column(out, "log_return_1d") == [None, None, None]


def test_moving_average_needs_a_full_frame(spark):
    cfg = MarketConfig(ma_windows=(3,))
    out = market_features(prices(spark, [1.0, 2.0, 3.0, 4.0]), cfg, ("trend",))
    approx(column(out, "ma_3d"), [None, None, 2.0, 3.0])


def test_drawdown_partial_peak_and_full_frame_minimum(spark):
    cfg = MarketConfig(drawdown_window=3)
    out = market_features(prices(spark, [10.0, 8.0, 9.0, 6.0]), cfg, ("drawdown",))
    approx(column(out, "drawdown"), [0.0, -0.2, -0.1, -1 / 3])
    approx(column(out, "max_drawdown_252d"), [None, None, -0.2, -1 / 3])


def test_days_since_peak_counts_from_the_earliest_maximum(spark):
    cfg = MarketConfig(drawdown_window=3)
    out = market_features(prices(spark, [5.0, 7.0, 7.0, 6.0, 4.0]), cfg, ("drawdown",))
    assert column(out, "days_since_peak") == [0, 0, 1, 2, 2]


def test_features_of_one_ticker_ignore_other_tickers_and_later_rows(spark):
    cfg = MarketConfig()
    a = [100.0 + (i % 7) - (i % 3) for i in range(300)]
    alone = market_features(prices(spark, a[:280]), cfg)
    # A second ticker and 20 later rows are added; AAA's first 280 rows must not change.
    mixed = market_features(prices(spark, a).unionByName(prices(spark, [50.0] * 300, "BBB")), cfg)
    got = mixed.where((F.col("ticker") == "AAA") & (F.col("date") < day(280))).orderBy("date").collect()
    want = alone.orderBy("date").collect()
    assert [r.asDict() for r in got] == [r.asDict() for r in want]


def test_coverage_zscore_uses_a_partial_frame(spark):
    daily = spark.createDataFrame(
        [("AAA", day(0), 1, 0.5, 0.2, 0.3, 0.3), ("AAA", day(1), 3, 0.5, 0.2, 0.3, 0.3)],
        "ticker string, date date, n_articles bigint, mean_pos double, mean_neg double, mean_neu double, mean_net double",
    )
    out = st.sentiment_table(daily)
    approx(column(out, "coverage_zscore"), [None, 1 / (math.sqrt(2) + 1e-6)])


def test_forward_returns_leave_the_tail_null(spark):
    out = lb.forward_return_labels(prices(spark, [100.0, 110.0, 110.0]), LabelConfig(horizons=(1,)), benchmark=None)
    approx(column(out, "forward_return_1d"), [0.1, 0.0, None])
    assert column(out, "label_horizon_1d") == [1, 0, None]


@pytest.mark.parametrize(
    "highs,lows,last_close,label,outcome,ret",
    [
        ([106.0, 104.0], [99.0, 96.0], 104.0, 1, "profit", 0.05),
        ([102.0, 107.0], [96.0, 98.0], 100.0, -1, "stop", -0.03),
        ([101.0, 106.0], [99.0, 96.0], 100.0, 1, "profit", 0.05),
        ([102.0, 103.0], [99.0, 99.0], 102.0, 0, "time", 0.02),
    ],
)
def test_barrier_order_and_ties(spark, highs, lows, last_close, label, outcome, ret):
    closes = [100.0, 101.0, last_close]
    df = prices(spark, closes, highs=[100.0, *highs], lows=[100.0, *lows])
    out = lb.barrier_labels(df, LabelConfig(time_barrier=2), benchmark=None).orderBy("date").collect()
    first = out[0]
    assert (first["triple_barrier_label"], first["triple_barrier_outcome"]) == (label, outcome)
    assert math.isclose(first["barrier_return"], ret, abs_tol=1e-12)
    # Rows with fewer than two following rows get no label, even if the next row hits a barrier.
    assert out[1]["triple_barrier_label"] is None and out[2]["triple_barrier_label"] is None


def test_barrier_null_high_never_hits(spark):
    df = prices(spark, [100.0, 101.0, 101.0], highs=[100.0, None, 101.0], lows=[100.0, 99.0, 99.0])
    first = lb.barrier_labels(df, LabelConfig(time_barrier=2), benchmark=None).orderBy("date").first()
    assert first["triple_barrier_outcome"] == "time"


def test_regime_rules_first_match(spark):
    rows = [(day(0), 1, 0, 0, 1, 0, 1), (day(1), 1, 0, 0, 1, 0, 0), (day(2), 0, 0, 1, 1, 0, 0), (day(3), 0, 0, 1, 0, 1, 0)]
    df = spark.createDataFrame(
        rows, "date date, bull_market int, bear_market int, sideways int, high_vol_regime int, low_vol_regime int, extreme_vol_regime int"
    )
    assert column(rg.classify(df), "regime_code") == [3, 1, 2, 0]


GOLDEN = [
    (0.5744496981302897, 0.1103594784189529, "Long", 0.022334909439086902),
    (0.5479653477668762, 0.1423514908737655, "No Trade", 0.014389604330062866),
    (0.5736374060312907, 0.21724213990003494, "Long", 0.022091221809387194),
    (0.6082199215888977, 0.23421580137228543, "Long", 0.03246597647666931),
    (0.5479653477668762, 0.4043596838431119, "No Trade", 0.014389604330062866),
    (0.5744496981302897, 0.3039216097762991, "Long", 0.022334909439086902),
    (0.5487776398658752, 0.17742659385120277, "No Trade", 0.014633291959762573),
]


def _predictions(spark, pairs):
    return spark.createDataFrame([("w", "test", p, y) for p, y in pairs], "window string, split string, probability double, label int")


MERGE_DDL = "k int, a int, b int"


def test_partition_count_changes_nothing(spark, sf0001):
    from panelcast.plans import inputs

    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return sorted(tuple(r) for r in inputs.market(spark, sf0001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(3) == run(11)
