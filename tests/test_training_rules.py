"""Hand-made cases of training: targets, fold dates, calibration, retries, tuning and restarts."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pandas as pd
import pytest

from panelcast.config import DEFAULTS, FoldConfig
from panelcast.operators.dataset import fold_bounds, join_labels
from panelcast.operators.labels import forward_return_labels, relative_forward_labels
from panelcast.operators.sentiment import NEUTRAL_SCORES, score_headlines
from panelcast.plans import model_jobs
from panelcast.sources import storage

SMALL = replace(DEFAULTS.model, max_iter=4, max_depth=2)


def test_rows_without_a_barrier_label_are_dropped(spark):
    day = dt.date(2020, 1, 2)
    feats = spark.createDataFrame([(t, day, 1.0) for t in "ABCD"], "ticker string, date date, x double")
    labels = spark.createDataFrame([("A", day, 1), ("B", day, -1), ("C", day, 0), ("D", day, None)], "ticker string, date date, triple_barrier_label int")
    got = {r.ticker: r.label for r in join_labels(feats, labels, None, None, "barrier").collect()}
    assert got == {"A": 1, "B": 0, "C": 0}


def test_a_zero_price_ahead_gives_no_forward_return(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in range(64)]
    rows = [("A", d, 0.0 if n == 63 else 5.0) for n, d in enumerate(days)] + [("IDXW", d, 100.0 + n) for n, d in enumerate(days)]
    prices = spark.createDataFrame(rows, "ticker string, date date, adj_close double")
    for labels in (forward_return_labels(prices), relative_forward_labels(prices)):
        first = labels.where("ticker = 'A'").orderBy("date").first()
        assert first.forward_return_63d is None and first.label_horizon_63d is None


def test_fold_dates_from_a_leap_day():
    spans = {b["split"]: b["span_end"] for b in fold_bounds(dt.date(2012, 2, 29), dt.date(2020, 3, 5), FoldConfig())}
    assert spans == {"train": dt.date(2018, 2, 28), "validation": dt.date(2019, 2, 28), "test": dt.date(2020, 2, 29)}


def test_one_bad_headline_does_not_spoil_its_chunk(spark):
    def make_scorer():
        def score(titles):
            if any("bad" in t for t in titles):
                raise ValueError("cannot read this one")
            return [(0.7, 0.1, 0.2)] * len(titles)

        return score

    titles = pd.DataFrame({"article_id": range(6), "title": ["good", "fine", "bad", "calm", "", "well"]})
    got = {r.article_id: (r.pos, r.neg, r.neu) for r in score_headlines(spark.createDataFrame(titles).coalesce(1), make_scorer).collect()}
    assert got == {i: tuple(NEUTRAL_SCORES) if i in (2, 4) else (0.7, 0.1, 0.2) for i in range(6)}


@pytest.fixture(scope="module")
def signal_rows(spark):
    """Nine years of weekly rows whose label follows ``x`` and not ``noise``."""
    rng = random.Random(8)
    rows = []
    for week in range(470):
        for ticker in "ABC":
            x = rng.gauss(0, 1)
            rows.append((ticker, dt.date(2011, 1, 3) + dt.timedelta(7 * week), int(x + rng.gauss(0, 0.3) > 0), x, rng.gauss(0, 1)))
    frame = spark.createDataFrame(rows, "ticker string, date date, label int, x double, noise double")
    return storage.persist_and_reload(spark, frame, storage.new_run_root(spark, "test_signal"))


def test_enhanced_model_is_saved_with_the_features_it_was_fitted_on(spark, signal_rows, monkeypatch):
    monkeypatch.setattr(model_jobs, "DEFAULTS", replace(DEFAULTS, model=SMALL))
    folder = storage.new_run_root(spark, "test_enhanced")
    fit = model_jobs.enhanced_fit(select_top=1, n_trials=0, selection_trees=3)
    model_jobs.run_walk_forward(spark, signal_rows, ["x", "noise"], folder, fit=fit)
    assert model_jobs.load_model(spark, folder + "/model")[1]["features"] == ["x"]
