"""Macro, regime, article and universe queries agree with their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from oracle import duck, mismatches
from panelcast.plans import macro_jobs as mj
from panelcast.plans import news_jobs as nj
from panelcast.plans import quality_jobs as qj

CASES = [
    ("ingest_macro", mj.ingest_macro, mj.MACRO_SQL, ["date"]),
    ("build_macro_features", mj.build_macro_features, mj.MACRO_FEATURES_SQL, ["date"]),
    ("vix_features", mj.vix_features, mj.VIX_FEATURES_SQL, ["date"]),
    ("rate_features", mj.rate_features, mj.RATE_FEATURES_SQL, ["date"]),
    ("dollar_features", mj.dollar_features, mj.DOLLAR_FEATURES_SQL, ["date"]),
    ("macro_flags", mj.macro_flags, mj.MACRO_FLAGS_SQL, ["date"]),
    ("yield_spread", mj.yield_spread, mj.YIELD_SPREAD_SQL, ["date"]),
    ("macro_calendar", mj.macro_calendar, mj.MACRO_CALENDAR_SQL, ["date"]),
    ("macro_upsert_coalesce", mj.macro_upsert_coalesce, mj.MACRO_UPSERT_COALESCE_SQL, ["date"]),
    ("trend_regime", mj.trend_regime, mj.TREND_REGIME_SQL, ["date"]),
    ("volatility_regime", mj.volatility_regime, mj.VOLATILITY_REGIME_SQL, ["date"]),
    ("detect_regimes", mj.detect_regimes, mj.DETECT_REGIMES_SQL, ["date"]),
    ("regime_classify", mj.regime_classify, mj.REGIME_CLASSIFY_SQL, ["date"]),
    ("regime_distribution", mj.regime_distribution, mj.REGIME_DISTRIBUTION_SQL, ["regime"]),
    ("attach_macro", mj.attach_macro, mj.ATTACH_MACRO_SQL, ["ticker", "date"]),
    ("attach_regime", mj.attach_regime, mj.ATTACH_REGIME_SQL, ["ticker", "date"]),
    ("ingest_articles", nj.ingest_articles, nj.INGEST_ARTICLES_SQL, ["article_id"]),
    ("dedupe_articles", nj.dedupe_articles, nj.DEDUPE_ARTICLES_SQL, ["ticker", "url"]),
    ("scorable_articles", nj.scorable_articles, nj.SCORABLE_ARTICLES_SQL, ["article_id"]),
    ("article_append", nj.article_append, nj.ARTICLE_APPEND_SQL, ["article_id"]),
    ("universe_merge", nj.universe_merge, nj.UNIVERSE_MERGE_SQL, ["ticker"]),
    ("quarantine_report", qj.quarantine_report, qj.QUARANTINE_REPORT_SQL, ["table_name", "landed_on"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, keys):
    from conftest import data_root

    data_dir = str(data_root() / folder)
    problems = mismatches(job(spark, data_dir), duck(data_dir), sql, keys, rel=1e-9, abs_=1e-9)
    assert not problems, problems


def test_alias_tagging_matches_sql(spark):
    from conftest import data_root

    data_dir = str(data_root() / "sf0.001")
    got = nj.tag_articles_by_alias(spark, data_dir)
    problems = mismatches(got, duck(data_dir), nj.TAG_ARTICLES_SQL, ["article_id", "ticker"])
    assert not problems, problems
