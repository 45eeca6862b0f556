"""Jobs over landed price bars: the price table, its coverage, and the market feature family.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables, and returns a DataFrame.  Jobs that store a table write it under the
shared folder named by ``spark.checkpoint.dir`` and return the table read
back, which also cuts the plan's lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULTS
from panelcast.functions import utc_timestamp
from panelcast.operators import market as mk
from panelcast.operators.dataset import latest_price as latest_close
from panelcast.operators.assemble import pack_features, union_panels as union_by_name, unpack_features
from panelcast.operators.macro_features import macro_flags
from panelcast.plans import inputs
from panelcast.sources import storage
from panelcast.sources.merges import upsert_replace as replace_rows
from panelcast.sources.prices import PRICES_SQL, PRICE_COLUMNS, PRICE_VERSIONS_SQL, latest_bars, merge_latest, parse_bars, price_versions as versions_of, quarantined_bars, series_scan as scan
from panelcast.sources.stored_table import StoredTable

KEYS = ["ticker", "date"]


def ingest_prices(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Landed bars merged into the stored price table (divided by year), latest delivery per (ticker, date).

    ``table`` names a table that later deliveries are merged into too, each data folder once; without a name a new one is made.
    Rows whose ``bar_ts`` has no date go to a quarantine table beside it.
    """
    root = storage.run_root(spark, "prices", table) if table else storage.new_run_root(spark, "prices")
    raw = inputs.landed(spark, data_dir, "raw_bars")
    storage.write_table(quarantined_bars(raw), f"{root}/quarantine/{uuid.uuid4().hex}")
    bars = latest_bars(parse_bars(raw)).withColumn("year", F.year("date"))
    stored = StoredTable(spark, root).merge(bars, merge_latest, data_dir)
    return bars.select(*PRICE_COLUMNS) if stored is None else stored.select(*PRICE_COLUMNS)


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily price and when it was valid, so that a past run can be repeated on the data it saw."""
    return versions_of(inputs.landed(spark, data_dir, "raw_bars"))


def series_scan(spark: SparkSession, data_dir: str, tickers: list[str] | None = None, start: str = "2015-01-01") -> DataFrame:
    """Price rows of the chosen tickers (default: the whole universe) from ``start``, in ticker and date order."""
    chosen = tickers if tickers is not None else inputs.landed(spark, data_dir, "universe").select("ticker")
    return scan(inputs.prices(spark, data_dir), chosen, start)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows per ticker and overall (ticker NULL), with first and last dates; one rollup pass."""
    p = inputs.prices(spark, data_dir)
    out = p.rollup("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return out.select("ticker", F.col("rows").cast("long"), "first_date", "last_date")


def build_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33 market features for every non-benchmark price row, stored as the market family table."""
    path = storage.new_run_root(spark, "market_features") + "/market"
    return storage.persist_and_reload(spark, inputs.market(spark, data_dir), path)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.momentum(inputs.prices(spark, data_dir), DEFAULTS.market)


def trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.trend(inputs.prices(spark, data_dir), DEFAULTS.market)


def ma_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.ma_crossover(inputs.prices(spark, data_dir), DEFAULTS.market)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.realized_volatility(inputs.prices(spark, data_dir), DEFAULTS.market)


def high_low_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.high_low_range(inputs.prices(spark, data_dir), DEFAULTS.market)


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.drawdown(inputs.prices(spark, data_dir), DEFAULTS.market)


def days_since_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.days_since_peak(inputs.prices(spark, data_dir), DEFAULTS.market)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.relative_strength(inputs.prices(spark, data_dir), DEFAULTS.market)


def liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.liquidity(inputs.prices(spark, data_dir), DEFAULTS.market)


SNAPSHOT_COLUMNS = ["return_20d", "return_63d", "return_126d", "ma_20d", "ma_63d", "ma_200d", "volatility_20d", "volatility_63d"]


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-06-28") -> DataFrame:
    """Each ticker's momentum, trend and volatility from its last price row on or before ``as_of``."""
    prices = inputs.prices(spark, data_dir).where(F.col("date") <= F.to_date(F.lit(as_of)))
    feats = mk.market_features(prices, DEFAULTS.market, ("momentum", "trend", "volatility"))
    return mk.snapshot_as_of(feats, as_of, SNAPSHOT_COLUMNS)


def latest_price(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Each ticker's latest price date on or before ``as_of`` and its adjusted close (NULL when 0)."""
    return latest_close(inputs.prices(spark, data_dir), as_of)


def export_feature_matrix(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the market feature matrix as Parquet (path ends in ``.parquet``) or CSV with a header; return it read back."""
    feats = inputs.market(spark, data_dir)
    path = output_path or storage.new_run_root(spark, "feature_export") + "/features.parquet"
    return export_matrix(spark, feats, path)


def export_matrix(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must not exist yet, and return it read back.

    Row count and row hashes are taken while writing and compared with those of the files; a difference raises an error.
    """
    contents = [F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*df.columns)).alias("hashes")]
    written = Observation()
    writer = df.observe(written, *contents).write
    if path.endswith(".parquet"):
        writer.parquet(path)
        back = spark.read.parquet(path)
    else:
        writer.option("header", True).csv(path)
        back = spark.read.schema(df.schema).option("header", True).option("enforceSchema", False).csv(path)
    if back.agg(*contents).first().asDict() != written.get:
        raise RuntimeError(f"the exported matrix differs from its source: {path}")
    return back


def feature_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market feature row packed into a 33-key name -> value map (NULL values keep their key)."""
    return pack_features(inputs.market(spark, data_dir), mk.feature_names(DEFAULTS.market))


def feature_unpack_packed(packed: DataFrame, start: str = "2016-01-01", end: str = "2024-12-31") -> DataFrame:
    """Packed maps in the inclusive range widened to one column per key present there."""
    return unpack_features(packed, start, end)


def upsert_replace(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Deliveries landed from ``cutoff`` on (UTC) replace whole rows of the table built from earlier ones."""
    raw = inputs.landed(spark, data_dir, "raw_bars")
    before = F.col("fetched_at") < utc_timestamp(cutoff)
    stored = latest_bars(parse_bars(raw.where(before))).select(*PRICE_COLUMNS)
    incoming = latest_bars(parse_bars(raw.where(~before))).select(*PRICE_COLUMNS)
    return replace_rows(stored, incoming, KEYS)


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum rows and (ticker-less) macro flag rows in one panel aligned by column name."""
    mom = momentum(spark, data_dir)
    flags = macro_flags(inputs.macro(spark, data_dir)).withColumn("ticker", F.lit(None).cast("string"))
    return union_by_name(mom, flags)


# ---- DuckDB statements of the same results, over views of the landed tables ----------------

# Non-benchmark prices with p = adj_close and the per-ticker row window ``w``.
_PX = f"""
prices AS ({PRICES_SQL}),
px AS (SELECT ticker, date, high, low, adj_close AS p, volume FROM prices WHERE ticker <> 'IDXW')"""

_W = "WINDOW w AS (PARTITION BY ticker ORDER BY date)"


def _rows(n: int) -> str:
    return f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _roll(fn: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER {_rows(n)} = {n} THEN {fn}({x}) OVER {_rows(n)} END"


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) END"


PANEL_COVERAGE_SQL = f"""
WITH prices AS ({PRICES_SQL})
SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM prices GROUP BY ROLLUP (ticker)
"""

SERIES_SCAN_SQL = f"""
WITH prices AS ({PRICES_SQL})
SELECT ticker, date, adj_close, volume FROM prices
WHERE ticker IN (SELECT ticker FROM universe) AND date >= DATE '2015-01-01'
ORDER BY ticker, date
"""

LATEST_PRICE_SQL = f"""
WITH prices AS ({PRICES_SQL})
SELECT ticker, max(date) AS price_date,
       CASE WHEN arg_max(adj_close, date) <> 0 THEN arg_max(adj_close, date) END AS current_price
FROM prices WHERE date <= DATE '2025-06-30' GROUP BY ticker
"""

MOMENTUM_SQL = f"""
WITH {_PX},
f AS (SELECT *, last_value(p IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS pf FROM px)
SELECT ticker, date,
  {_div("pf", "lag(pf, 20) OVER w")} - 1 AS return_20d,
  {_div("pf", "lag(pf, 63) OVER w")} - 1 AS return_63d,
  {_div("pf", "lag(pf, 126) OVER w")} - 1 AS return_126d,
  CASE WHEN p > 0 AND lag(p, 20) OVER w > 0 THEN ln(p / lag(p, 20) OVER w) END AS log_return_20d,
  CASE WHEN p > 0 AND lag(p, 63) OVER w > 0 THEN ln(p / lag(p, 63) OVER w) END AS log_return_63d,
  CASE WHEN p > 0 AND lag(p, 126) OVER w > 0 THEN ln(p / lag(p, 126) OVER w) END AS log_return_126d
FROM f {_W}
"""

TREND_SQL = f"""
WITH {_PX},
m AS (SELECT *, {_roll("avg", "p", 20)} AS ma_20d, {_roll("avg", "p", 63)} AS ma_63d, {_roll("avg", "p", 200)} AS ma_200d FROM px)
SELECT ticker, date, ma_20d, ma_63d, ma_200d,
  {_div("p - ma_20d", "ma_20d")} AS price_vs_ma_20d,
  {_div("p - ma_63d", "ma_63d")} AS price_vs_ma_63d,
  {_div("p - ma_200d", "ma_200d")} AS price_vs_ma_200d,
  {_div("ma_20d - lag(ma_20d, 5) OVER w", "lag(ma_20d, 5) OVER w")} AS ma_slope_20d,
  {_div("ma_63d - lag(ma_63d, 5) OVER w", "lag(ma_63d, 5) OVER w")} AS ma_slope_63d,
  {_div("ma_200d - lag(ma_200d, 5) OVER w", "lag(ma_200d, 5) OVER w")} AS ma_slope_200d
FROM m {_W}
"""

MA_CROSSOVER_SQL = f"""
WITH {_PX},
m AS (SELECT *, {_roll("avg", "p", 20)} AS ma_20d, {_roll("avg", "p", 63)} AS ma_63d FROM px)
SELECT ticker, date, {_div("ma_20d - ma_63d", "ma_63d")} AS ma_cross_20_63,
       CASE WHEN ma_20d > ma_63d THEN 1 ELSE 0 END AS ma_cross_signal
FROM m
"""

REALIZED_VOLATILITY_SQL = f"""
WITH {_PX},
f AS (SELECT *, last_value(p IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS pf FROM px),
r AS (SELECT *, {_div("pf", "lag(pf, 1) OVER w")} - 1 AS r1 FROM f {_W})
SELECT ticker, date, {_roll("stddev_samp", "r1", 20)} * sqrt(252) AS volatility_20d,
       {_roll("stddev_samp", "r1", 63)} * sqrt(252) AS volatility_63d
FROM r
"""

HIGH_LOW_RANGE_SQL = f"""
WITH {_PX},
x AS (SELECT *, {_div("high - low", "p")} AS hl FROM px)
SELECT ticker, date, {_roll("avg", "hl", 20)} AS hl_range_20d, {_roll("avg", "hl", 63)} AS hl_range_63d FROM x
"""

DRAWDOWN_SQL = f"""
WITH {_PX},
k AS (SELECT *, max(p) OVER {_rows(252)} AS peak FROM px),
d AS (SELECT *, {_div("p - peak", "peak")} AS drawdown FROM k)
SELECT ticker, date, drawdown, {_roll("min", "drawdown", 252)} AS max_drawdown_252d FROM d
"""

DAYS_SINCE_PEAK_SQL = f"""
WITH {_PX},
n AS (SELECT *, row_number() OVER w AS rn FROM px {_W}),
k AS (SELECT *, max(p) OVER {_rows(252)} AS peak,
             arg_max(rn, CASE WHEN p IS NOT NULL THEN {{'p': p, 'neg': -rn}} END) OVER {_rows(252)} AS peak_rn FROM n)
SELECT ticker, date, CAST(CASE WHEN rn < 252 THEN 0 WHEN peak IS NOT NULL THEN rn - peak_rn END AS INTEGER) AS days_since_peak
FROM k
"""

RELATIVE_STRENGTH_SQL = f"""
WITH {_PX},
bench AS (SELECT date, adj_close AS b FROM prices WHERE ticker = 'IDXW'),
j AS (SELECT px.ticker, px.date, px.p, bench.b FROM px JOIN bench USING (date)),
jf AS (SELECT *, last_value(p IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS pj,
                 last_value(b IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS bj FROM j),
jd AS (SELECT *, ({_div("pj", "lag(pj, 1) OVER w")} - 1) - ({_div("bj", "lag(bj, 1) OVER w")} - 1) AS d FROM jf {_W}),
jr AS (SELECT ticker, date, {_roll("sum", "d", 20)} AS r20, {_roll("sum", "d", 63)} AS r63, {_roll("sum", "d", 126)} AS r126 FROM jd)
SELECT px.ticker, px.date, coalesce(jr.r20, 0) AS relative_return_20d, coalesce(jr.r63, 0) AS relative_return_63d,
       coalesce(jr.r126, 0) AS relative_return_126d
FROM px ASOF LEFT JOIN jr ON px.ticker = jr.ticker AND px.date >= jr.date
"""

LIQUIDITY_SQL = f"""
WITH {_PX},
f AS (SELECT *, p * volume AS dv,
             CAST(last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS vf
      FROM px)
SELECT ticker, date,
  {_roll("avg", "dv", 20)} AS avg_dollar_volume_20d, {_roll("avg", "dv", 63)} AS avg_dollar_volume_63d,
  {_div("vf", "lag(vf, 20) OVER w")} - 1 AS volume_change_20d, {_div("vf", "lag(vf, 63) OVER w")} - 1 AS volume_change_63d,
  {_div("volume", _roll("avg", "volume", 20))} AS volume_ratio_20d, {_div("volume", _roll("avg", "volume", 63))} AS volume_ratio_63d
FROM f {_W}
"""

# Stored rows replaced by every later delivery equal the table resolved from all deliveries at once.
UPSERT_REPLACE_SQL = PRICES_SQL

BUILD_MARKET_FEATURES_SQL = f"""
SELECT m.ticker, m.date, m.return_20d, t.ma_200d, v.volatility_20d, r.relative_return_63d, d.drawdown,
       p.days_since_peak, c.ma_cross_signal
FROM ({MOMENTUM_SQL}) m
JOIN ({TREND_SQL}) t USING (ticker, date)
JOIN ({REALIZED_VOLATILITY_SQL}) v USING (ticker, date)
JOIN ({RELATIVE_STRENGTH_SQL}) r USING (ticker, date)
JOIN ({DRAWDOWN_SQL}) d USING (ticker, date)
JOIN ({DAYS_SINCE_PEAK_SQL}) p USING (ticker, date)
JOIN ({MA_CROSSOVER_SQL}) c USING (ticker, date)
"""

SNAPSHOT_AS_OF_SQL = f"""
WITH f AS (
  SELECT m.ticker, m.date, m.return_20d, m.return_63d, m.return_126d, t.ma_20d, t.ma_63d, t.ma_200d,
         v.volatility_20d, v.volatility_63d
  FROM ({MOMENTUM_SQL}) m JOIN ({TREND_SQL}) t USING (ticker, date) JOIN ({REALIZED_VOLATILITY_SQL}) v USING (ticker, date)
  WHERE m.date <= DATE '2024-06-28'
), r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM f)
SELECT ticker, date AS feature_date, return_20d, return_63d, return_126d, ma_20d, ma_63d, ma_200d,
       volatility_20d, volatility_63d
FROM r WHERE rn = 1
"""


def _all_features_sql() -> str:
    parts = [MOMENTUM_SQL, TREND_SQL, MA_CROSSOVER_SQL, REALIZED_VOLATILITY_SQL, HIGH_LOW_RANGE_SQL,
             DRAWDOWN_SQL, DAYS_SINCE_PEAK_SQL, RELATIVE_STRENGTH_SQL, LIQUIDITY_SQL]
    joined = " JOIN ".join(f"({p}) t{i}" + (" USING (ticker, date)" if i else "") for i, p in enumerate(parts))
    return f"SELECT ticker, date, {', '.join(mk.feature_names(DEFAULTS.market))} FROM {joined}"


# All 33 market features per non-benchmark price row.
MARKET_FEATURES_SQL = _all_features_sql()

# The exported matrix read back equals the feature rows.
EXPORT_FEATURE_MATRIX_SQL = f"SELECT ticker, date, return_20d, drawdown FROM ({MARKET_FEATURES_SQL})"
