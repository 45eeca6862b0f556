"""Peers, backtests, event studies, scorecards and the headline model against plain programs on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from oracle import duck, mismatches
from panelcast.config import BacktestConfig
from panelcast.operators import headline_model as hm
from panelcast.operators.backtest import replay_targets
from panelcast.operators.peers import return_peers
from panelcast.operators.reactions import headline_reactions, news_event_study
from panelcast.plans import review_jobs
from panelcast.sources import storage

START = dt.date(2024, 1, 1)
PRICES = "ticker string, date date, adj_close double"


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


@pytest.fixture(scope="module")
def walks():
    """Made-up random walks with gaps, missing and zero prices, a late listing, a flat ticker and an early end."""
    rng, rows = random.Random(5), []
    for t in ["IDXW", "FLAT", *(f"T{n:02}" for n in range(15))]:
        price = 50.0
        for n in range(40 if t == "T03" else 0, 60 if t == "T04" else 120):
            price *= 1 if t == "FLAT" else 1 + rng.gauss(0, 0.03)
            if rng.random() < 0.9:
                rows.append((t, day(n), rng.choice([None, 0.0]) if rng.random() < 0.05 else price))
    return rows


@pytest.mark.parametrize("block", [4, 512])
def test_peers_equal_pairwise_correlation(spark, walks, block):
    got = return_peers(spark.createDataFrame(walks, PRICES), n_days=100, least_days=30, n_peers=4, block=block).collect()
    dates = sorted(d for t, d, _ in walks if t == "IDXW")[-101:]
    price = {(t, d): p for t, d, p in walks if p}
    moves = {}
    for t in {t for t, _, _ in walks} - {"IDXW"}:
        for a, b in zip(dates, dates[1:]):
            if (t, a) in price and (t, b) in price:
                moves.setdefault(t, {})[b] = price[t, b] / price[t, a] - 1
    expected = {}
    for t in moves:
        found = []
        for u in moves.keys() - {t}:
            both = sorted(moves[t].keys() & moves[u].keys())
            x, y = [moves[t][d] for d in both], [moves[u][d] for d in both]
            if len(both) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-np.corrcoef(x, y)[0, 1], u, len(both)))
        expected |= {(t, n + 1): f for n, f in enumerate(sorted(found)[:4])}
    assert {(r.ticker, r["rank"]): (r.peer, r.n_days) for r in got} == {k: (u, n) for k, (_, u, n) in expected.items()}
    assert all(abs(r.correlation + expected[r.ticker, r["rank"]][0]) < 1e-9 for r in got)
    assert "FLAT" not in {r.ticker for r in got} | {r.peer for r in got}


def test_peers_of_an_empty_table(spark):
    assert return_peers(spark.createDataFrame([], PRICES)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peers_match_sql(spark, folder):
    from conftest import data_root

    path = str(data_root() / folder)
    assert not mismatches(review_jobs.return_peers(spark, path), duck(path), review_jobs.RETURN_PEERS_SQL, ["ticker", "rank"])


def replayed(targets, walks, end, cfg):
    """The same portfolio, traded one grid day after the other."""
    held, equity, rows, first = {}, cfg.capital, [], None
    prices = {}
    for t, d, p in walks:
        if p:
            prices.setdefault(t, []).append((d, p))
    latest = lambda t, d: max((x for x in prices.get(t, []) if x[0] <= d), default=None)
    at = START
    while at <= end:
        values = {t: equity * w * latest(t, at)[1] / p for t, (w, p) in held.items()}
        equity = equity * (1 - sum(w for w, _ in held.values())) + sum(values.values())
        wanted = sorted((-w, t) for t, d, w in targets if d == at and w > 0 and latest(t, at) and (at - latest(t, at)[0]).days < 7)[:cfg.max_positions]
        total = max(1, -sum(w for w, _ in wanted))
        new = {t: -w / total for w, t in wanted}
        turnover = sum(abs(new.get(t, 0) - values.get(t, 0) / equity) for t in new.keys() | values.keys())
        equity *= 1 - turnover * (cfg.fee + cfg.slippage)
        held = {t: (w, latest(t, at)[1]) for t, w in new.items()}
        market = latest("IDXW", at)
        first = first or market
        top = max([equity, *(r[3] for r in rows)])
        rows.append((at, len(new), turnover, equity, equity / top - 1, market and cfg.capital * market[1] / first[1]))
        at += dt.timedelta(7)
    return rows


def test_backtest_equals_a_day_by_day_replay(spark, walks):
    rng = random.Random(6)
    targets = [(f"T{n:02}", day(7 * k), rng.choice([0.0, 0.1, 0.15, 0.15, 0.3])) for n in range(15) for k in range(18) if k not in (0, 9)]
    cfg = BacktestConfig(max_positions=5)
    late = [r for r in walks if r[0] != "IDXW" or r[1] > day(10)]
    got = replay_targets(spark.createDataFrame(targets, "ticker string, rebalance_date date, target_weight double"), spark.createDataFrame(late, PRICES), START, day(119), cfg=cfg)
    expected = replayed(targets, late, day(119), cfg)
    got = [tuple(r) for r in got.orderBy("rebalance_date").collect()]
    assert [r[:2] for r in got] == [r[:2] for r in expected] and got[0][5] is None
    for mine, plain in zip(got, expected):
        assert mine[2:] == pytest.approx(plain[2:], abs=1e-6)


def test_events_count_common_days(spark):
    # Weekday prices made up so that the ticker gains 1 % on day 0 of the one complete event and nothing else moves.
    dates = [day(n) for n in range(60) if day(n).weekday() < 5]
    jump = dates[10]
    rows = [("IDXW", d, 10.0) for d in dates] + [("AAA", d, 101.0 if d >= jump else 100.0) for d in dates]
    news = [("AAA", jump - dt.timedelta(2), 3.0, 0.2), ("AAA", jump, 2.0, 0.2), ("AAA", dates[3], 5.0, 0.2), ("AAA", dates[-3], 5.0, 0.2), ("BBB", jump, 5.0, 0.2)]
    assert jump.weekday() == 0
    out = news_event_study(spark.createDataFrame(news, "ticker string, date date, coverage_zscore double, mean_net double"), spark.createDataFrame(rows, PRICES)).orderBy("day_offset").collect()
    assert [r.day_offset for r in out] == list(range(-5, 21)) and {(r.tone, r.n_events) for r in out} == {("positive", 1)}
    assert [round(r.mean_excess, 9) for r in out] == [0.01 if r.day_offset == 0 else 0 for r in out]
    assert [round(r.cumulative_excess, 9) for r in out] == [0.01 if r.day_offset >= 0 else 0 for r in out]


def test_reactions_begin_before_the_headline(spark):
    dates = [day(n) for n in (0, 1, 2, 3, 4, 7, 8, 9)]
    rows = [("IDXW", d, 10.0) for d in dates] + [("AAA", d, 100.0 + n) for n, d in enumerate(dates)]
    news = spark.createDataFrame([("AAA", day(n), str(n)) for n in (0, 1, 5, 6, 7, 8, 30)], "ticker string, date date, title string")
    got = {r.title: (r.start, r.end, round(r.reaction, 9)) for r in headline_reactions(news, spark.createDataFrame(rows, PRICES)).collect()}
    weekend = (day(4), day(9), round(107 / 104 - 1, 9))
    assert got == {"1": (day(0), day(3), 0.03), "5": weekend, "6": weekend, "7": weekend}


def test_headline_model_learns_the_deciding_word(spark):
    # Titles made up for the test; one word in three languages decides each class.
    rng = random.Random(7)
    deciding = [["plunges", "verlust", "損"], ["meets", "treffen", "会"], ["soars", "gewinn", "益"]]
    filler = [f"word{n}" for n in range(200)]
    rows = []
    for n in range(1500):
        label = rng.randrange(3)
        rows.append((" ".join([*rng.sample(filler, 5), rng.choice(deciding[label]), *rng.sample(filler, 2)]), float(label), "train" if n < 1000 else "test"))
    table = spark.createDataFrame(rows, "title string, label double, split string").cache()
    path = storage.new_run_root(spark, "test_headlines")
    hm.train_headline_model(table.where("split = 'train'")).save(path)
    model = PipelineModel.load(path)
    report = {r.split: r for r in hm.headline_report(model, table).collect()}
    assert report["test"].accuracy > 0.95 and report["test"].n_headlines == 500
    odd = spark.createDataFrame([(None, 1), ("", 2), ("　 ", 3), ("unseen", 4), ("x" * 50000, 5), ("SOARS", 6)], "title string, pos int")
    scored = hm.headline_sentiment(model, odd).collect()
    assert [r.title for r in scored] == [r.title for r in odd.collect()]
    assert all(abs(r.pos + r.neg + r.neu - 1) < 1e-9 for r in scored) and scored[5].pos > 0.5 and scored[2].neu == 0.34


def test_headline_model_of_one_class_and_of_no_rows(spark):
    schema = "title string, label double"
    rows = spark.createDataFrame([(f"good news {n}", 2.0) for n in range(20)], schema)
    (row,) = hm.headline_sentiment(hm.train_headline_model(rows), spark.createDataFrame([("bad news",)], "title string")).collect()
    assert row.pos > 0.99 and row.neg > 0
    with pytest.raises(ValueError, match="no headline"):
        hm.train_headline_model(spark.createDataFrame([], schema))
