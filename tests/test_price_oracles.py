"""Price, market feature and label queries agree with their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from oracle import duck, mismatches
from panelcast.plans import label_jobs as lj
from panelcast.plans import market_jobs as mj

CASES = [
    ("ingest_prices", mj.ingest_prices, mj.PRICES_SQL, ["ticker", "date"]),
    ("price_versions", mj.price_versions, mj.PRICE_VERSIONS_SQL, ["ticker", "date", "version"]),
    ("upsert_replace", mj.upsert_replace, mj.UPSERT_REPLACE_SQL, ["ticker", "date"]),
    ("panel_coverage", mj.panel_coverage, mj.PANEL_COVERAGE_SQL, ["ticker"]),
    ("series_scan", mj.series_scan, mj.SERIES_SCAN_SQL, ["ticker", "date"]),
    ("latest_price", mj.latest_price, mj.LATEST_PRICE_SQL, ["ticker"]),
    ("momentum", mj.momentum, mj.MOMENTUM_SQL, ["ticker", "date"]),
    ("trend", mj.trend, mj.TREND_SQL, ["ticker", "date"]),
    ("ma_crossover", mj.ma_crossover, mj.MA_CROSSOVER_SQL, ["ticker", "date"]),
    ("realized_volatility", mj.realized_volatility, mj.REALIZED_VOLATILITY_SQL, ["ticker", "date"]),
    ("high_low_range", mj.high_low_range, mj.HIGH_LOW_RANGE_SQL, ["ticker", "date"]),
    ("drawdown", mj.drawdown, mj.DRAWDOWN_SQL, ["ticker", "date"]),
    ("days_since_peak", mj.days_since_peak, mj.DAYS_SINCE_PEAK_SQL, ["ticker", "date"]),
    ("relative_strength", mj.relative_strength, mj.RELATIVE_STRENGTH_SQL, ["ticker", "date"]),
    ("liquidity", mj.liquidity, mj.LIQUIDITY_SQL, ["ticker", "date"]),
    ("forward_return_labels", lj.forward_return_labels, lj.FORWARD_RETURN_LABELS_SQL, ["ticker", "date"]),
    ("make_forward_labels", lj.make_forward_labels, lj.FORWARD_LABELS_SQL, ["ticker", "date"]),
    ("relative_return_labels", lj.relative_return_labels, lj.RELATIVE_RETURN_LABELS_SQL, ["ticker", "date"]),
    ("make_barrier_labels", lj.make_barrier_labels, lj.BARRIER_LABELS_SQL, ["ticker", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, keys):
    from conftest import data_root

    data_dir = str(data_root() / folder)
    problems = mismatches(job(spark, data_dir), duck(data_dir), sql, keys, rel=1e-9, abs_=1e-9)
    assert not problems, problems
