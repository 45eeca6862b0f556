"""Jobs over market-wide instruments: the macro table, macro features and market regimes.

These tables hold one row per calendar day whatever the number of tickers,
so they are computed once and broadcast onto the ticker panel by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULTS
from panelcast.functions import utc_timestamp
from panelcast.operators import macro_features as mf
from panelcast.operators import regime as rg
from panelcast.operators.assemble import attach_macro as attach_macro_columns
from panelcast.operators.assemble import attach_regime as attach_regime_columns
from panelcast.plans import inputs
from panelcast.sources import macro as mc
from panelcast.sources import storage
from panelcast.sources.macro import MACRO_SQL, SERIES_DAILY_SQL
from panelcast.sources.merges import upsert_coalesce
from panelcast.sources.prices import PRICES_SQL

BENCH = DEFAULTS.market.benchmark


def ingest_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument quotes -> the stored daily macro table (vix, rates, spread, dollar index)."""
    path = storage.new_run_root(spark, "macro") + "/macro"
    return storage.persist_and_reload(spark, inputs.macro(spark, data_dir), path)


def macro_upsert_coalesce(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """The macro table of later deliveries merged into the one of earlier deliveries; only non-null values overwrite."""
    quotes = inputs.landed(spark, data_dir, "macro_quotes")
    smap = inputs.landed(spark, data_dir, "macro_series_map")
    before = F.col("fetched_at") < utc_timestamp(cutoff)
    stored = mc.ingest_macro(quotes.where(before), smap)
    incoming = mc.ingest_macro(quotes.where(~before), smap)
    return upsert_coalesce(stored, incoming, ["date"])


def build_macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 macro features per macro date, stored as the macro family table."""
    path = storage.new_run_root(spark, "macro_features") + "/macro_features"
    return storage.persist_and_reload(spark, inputs.macro_feature_table(spark, data_dir), path)


def vix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.vix_features(inputs.macro(spark, data_dir))


def rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.rate_features(inputs.macro(spark, data_dir))


def dollar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.dollar_features(inputs.macro(spark, data_dir))


def macro_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.macro_flags(inputs.macro(spark, data_dir))


def yield_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return mc.yield_spread(inputs.macro_values(spark, data_dir))


def macro_calendar(spark: SparkSession, data_dir: str, start: str = "2011-01-01", end: str = "2026-12-31") -> DataFrame:
    return mc.macro_calendar(inputs.macro_values(spark, data_dir), start, end)


def detect_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime, code, flags and inputs per benchmark trading day, stored as the regime table."""
    path = storage.new_run_root(spark, "regimes") + "/regimes"
    return storage.persist_and_reload(spark, inputs.regimes(spark, data_dir), path)


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.trend_regime(inputs.prices(spark, data_dir), BENCH)


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.volatility_regime(inputs.prices(spark, data_dir), inputs.macro(spark, data_dir), BENCH)


def regime_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.regimes(spark, data_dir).select("date", "regime", "regime_code")


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.regime_distribution(inputs.regimes(spark, data_dir))


def attach_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 macro features on every market feature row of the same date."""
    return attach_macro_columns(inputs.market(spark, data_dir), inputs.macro_feature_table(spark, data_dir))


def attach_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime code and the 8 regime flags on every market feature row of the same date."""
    return attach_regime_columns(inputs.market(spark, data_dir), inputs.regimes(spark, data_dir))


# ---- DuckDB statements of the same results, over views of the landed tables ----------------


def _frame(n: int) -> str:
    return f"(ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _roll(fn: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER {_frame(n)} = {n} THEN {fn}({x}) OVER {_frame(n)} END"


def _ffill(x: str) -> str:
    return f"last_value({x} IGNORE NULLS) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING)"


def _pct(x: str, n: int) -> str:
    return f"CASE WHEN lag({x}, {n}) OVER (ORDER BY date) <> 0 THEN {x} / lag({x}, {n}) OVER (ORDER BY date) - 1 END"


MACRO_FEATURES_SQL = f"""
WITH m AS ({MACRO_SQL}),
f AS (SELECT *, {_ffill("vix")} AS vf, {_ffill("dxy")} AS df FROM m)
SELECT date,
  vix, {_roll("avg", "vix", 20)} AS vix_ma_20d, {_roll("avg", "vix", 63)} AS vix_ma_63d,
  {_pct("vf", 5)} AS vix_change_5d, {_pct("vf", 20)} AS vix_change_20d,
  (vix - {_roll("avg", "vix", 20)}) / ({_roll("stddev_samp", "vix", 20)} + 1e-6) AS vix_zscore_20d,
  rate_10y, rate_2y, rate_spread,
  rate_10y - lag(rate_10y, 5) OVER (ORDER BY date) AS rate_10y_change_5d,
  rate_10y - lag(rate_10y, 20) OVER (ORDER BY date) AS rate_10y_change_20d,
  rate_2y - lag(rate_2y, 5) OVER (ORDER BY date) AS rate_2y_change_5d,
  rate_spread - lag(rate_spread, 5) OVER (ORDER BY date) AS rate_spread_change_5d,
  dxy, {_pct("df", 5)} AS dxy_change_5d, {_pct("df", 20)} AS dxy_change_20d,
  CASE WHEN rate_spread < 0 THEN 1 ELSE 0 END AS yield_curve_inverted,
  CASE WHEN vix > 20 THEN 1 ELSE 0 END AS risk_off_regime,
  CASE WHEN vix > 30 THEN 1 ELSE 0 END AS high_vol_regime
FROM f
"""

VIX_FEATURES_SQL = f"""
SELECT date, vix, vix_ma_20d, vix_ma_63d, vix_change_5d, vix_change_20d, vix_zscore_20d FROM ({MACRO_FEATURES_SQL})
"""

RATE_FEATURES_SQL = f"""
SELECT date, rate_10y, rate_2y, rate_spread, rate_10y_change_5d, rate_10y_change_20d, rate_2y_change_5d,
       rate_spread_change_5d
FROM ({MACRO_FEATURES_SQL})
"""

DOLLAR_FEATURES_SQL = f"SELECT date, dxy, dxy_change_5d, dxy_change_20d FROM ({MACRO_FEATURES_SQL})"

MACRO_FLAGS_SQL = f"SELECT date, yield_curve_inverted, risk_off_regime, high_vol_regime FROM ({MACRO_FEATURES_SQL})"

YIELD_SPREAD_SQL = f"""
WITH s AS ({SERIES_DAILY_SQL})
SELECT a.date, a.value AS rate_10y, b.value AS rate_2y, a.value - b.value AS rate_spread
FROM s a JOIN s b ON a.date = b.date AND a.series = 'rate_10y' AND b.series = 'rate_2y'
"""

MACRO_CALENDAR_SQL = f"""
SELECT * FROM ({MACRO_SQL}) WHERE date BETWEEN DATE '2011-01-01' AND DATE '2026-12-31'
"""


_STORED = SERIES_DAILY_SQL.replace("FROM macro_quotes\n  WHERE", "FROM macro_quotes\n  WHERE fetched_at < TIMESTAMP '2020-01-01' AND")
_INCOMING = SERIES_DAILY_SQL.replace("FROM macro_quotes\n  WHERE", "FROM macro_quotes\n  WHERE fetched_at >= TIMESTAMP '2020-01-01' AND")


def _macro_from(series_sql: str) -> str:
    return MACRO_SQL.replace(SERIES_DAILY_SQL, series_sql)


MACRO_UPSERT_COALESCE_SQL = f"""
WITH a AS ({_macro_from(_STORED)}), b AS ({_macro_from(_INCOMING)})
SELECT coalesce(b.date, a.date) AS date,
       coalesce(b.vix, a.vix) AS vix, coalesce(b.rate_10y, a.rate_10y) AS rate_10y,
       coalesce(b.rate_2y, a.rate_2y) AS rate_2y, coalesce(b.rate_spread, a.rate_spread) AS rate_spread,
       coalesce(b.dxy, a.dxy) AS dxy
FROM a FULL OUTER JOIN b ON a.date = b.date
"""

TREND_REGIME_SQL = f"""
WITH prices AS ({PRICES_SQL}),
b AS (SELECT date, adj_close AS p FROM prices WHERE ticker = '{BENCH}'),
f AS (SELECT *, {_ffill("p")} AS pf FROM b),
r AS (SELECT *, {_roll("avg", "p", 200)} AS ma200, {_roll("avg", "p", 50)} AS ma50,
             {_pct("pf", 63)} AS return_63d, {_pct("pf", 1)} AS r1 FROM f),
v AS (SELECT *, {_roll("stddev_samp", "r1", 63)} * sqrt(252) AS volatility_63d,
             CASE WHEN p > ma200 THEN 1 ELSE 0 END AS above_200ma,
             CASE WHEN p > ma50 THEN 1 ELSE 0 END AS above_50ma FROM r)
SELECT date, above_200ma, above_50ma, return_63d, volatility_63d,
       CASE WHEN above_200ma = 1 AND above_50ma = 1 AND return_63d > 0.05 THEN 1 ELSE 0 END AS bull_market,
       CASE WHEN above_200ma = 0 AND return_63d < -0.05 THEN 1 ELSE 0 END AS bear_market,
       CASE WHEN abs(return_63d) < 0.05 THEN 1 ELSE 0 END AS sideways
FROM v
"""

VOLATILITY_REGIME_SQL = f"""
WITH prices AS ({PRICES_SQL}), m AS ({MACRO_SQL}),
j AS (SELECT p.date, m.vix FROM prices p LEFT JOIN m USING (date) WHERE p.ticker = '{BENCH}'),
f AS (SELECT date, {_ffill("vix")} AS vix FROM j)
SELECT date, vix, CASE WHEN vix > 25 THEN 1 ELSE 0 END AS high_vol_regime,
       CASE WHEN vix < 15 THEN 1 ELSE 0 END AS low_vol_regime,
       CASE WHEN vix > 30 THEN 1 ELSE 0 END AS extreme_vol_regime
FROM f
"""

DETECT_REGIMES_SQL = f"""
WITH t AS ({TREND_REGIME_SQL}), v AS ({VOLATILITY_REGIME_SQL}),
j AS (SELECT * FROM t JOIN v USING (date))
SELECT date,
  CASE WHEN extreme_vol_regime = 1 THEN 'extreme_volatility' WHEN bear_market = 1 THEN 'bear_market'
       WHEN bull_market = 1 THEN 'bull_market' WHEN high_vol_regime = 1 THEN 'high_volatility'
       WHEN sideways = 1 THEN 'sideways' WHEN low_vol_regime = 1 THEN 'low_volatility' ELSE 'normal' END AS regime,
  CAST(CASE WHEN extreme_vol_regime = 1 THEN 3 WHEN bear_market = 1 THEN -1 WHEN bull_market = 1 THEN 1
       WHEN high_vol_regime = 1 THEN 2 WHEN sideways = 1 THEN 0 WHEN low_vol_regime = 1 THEN -2 ELSE 0 END AS INTEGER)
       AS regime_code,
  bull_market, bear_market, sideways, above_200ma, above_50ma, high_vol_regime, low_vol_regime,
  extreme_vol_regime, return_63d, volatility_63d, vix
FROM j
"""

REGIME_CLASSIFY_SQL = f"SELECT date, regime, regime_code FROM ({DETECT_REGIMES_SQL})"

REGIME_DISTRIBUTION_SQL = f"""
SELECT regime, count(*) AS days FROM ({DETECT_REGIMES_SQL}) GROUP BY regime ORDER BY days DESC, regime
"""

_MARKET_KEYS_SQL = f"""
SELECT DISTINCT ticker, date FROM ({PRICES_SQL}) WHERE ticker <> '{BENCH}'
"""

ATTACH_MACRO_SQL = f"""
SELECT k.ticker, k.date, f.vix, f.vix_zscore_20d, f.rate_spread, f.dxy_change_20d, f.risk_off_regime
FROM ({_MARKET_KEYS_SQL}) k LEFT JOIN ({MACRO_FEATURES_SQL}) f USING (date)
"""

ATTACH_REGIME_SQL = f"""
SELECT k.ticker, k.date, r.regime_code, r.bull_market, r.bear_market, r.sideways, r.above_200ma, r.above_50ma,
       r.high_vol_regime, r.low_vol_regime, r.extreme_vol_regime
FROM ({_MARKET_KEYS_SQL}) k LEFT JOIN ({DETECT_REGIMES_SQL}) r USING (date)
"""
