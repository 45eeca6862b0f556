"""Instrument quotes -> the market-wide daily macro table.

``macro_series_map`` names which symbol feeds which series (``vix``,
``rate_10y``, ``rate_2y``, ``dxy``) and with what priority.  A series takes
the symbol of lowest priority number that has any non-null close at all; a
proxy is never mixed in day by day.  Per symbol and day the value is the close
of the latest delivery whose close is not NULL.

The macro table holds one row per date and is bounded by the calendar, so
it is always small enough to broadcast onto the ticker panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import latest_per_key, leading_date, nan_to_null
from panelcast.sources.prices import null_nan

SERIES = ("vix", "rate_10y", "rate_2y", "dxy")
MACRO_COLUMNS = ["date", "vix", "rate_10y", "rate_2y", "rate_spread", "dxy"]

# Oracle of the per-series daily values for DuckDB over ``macro_quotes`` and ``macro_series_map``.
SERIES_DAILY_SQL = f"""
WITH q AS (
  SELECT DISTINCT symbol, TRY_CAST(SUBSTR(quote_ts, 1, 10) AS DATE) AS date, {null_nan('close')} AS close, fetched_at
  FROM macro_quotes
  WHERE {null_nan('close')} IS NOT NULL
), daily AS (
  SELECT symbol, date, arg_max(close, (fetched_at, close)) AS value FROM q WHERE date IS NOT NULL GROUP BY symbol, date
), chosen AS (
  SELECT series, arg_min(m.symbol, priority) AS symbol
  FROM macro_series_map m WHERE m.symbol IN (SELECT symbol FROM daily) GROUP BY series
)
SELECT c.series, d.date, d.value FROM daily d JOIN chosen c ON c.symbol = d.symbol
"""

# Oracle of ingest_macro.
MACRO_SQL = f"""
WITH s AS ({SERIES_DAILY_SQL}),
vix AS (SELECT date, value AS vix FROM s WHERE series = 'vix'),
dxy AS (SELECT date, value AS dxy FROM s WHERE series = 'dxy'),
rates AS (
  SELECT a.date, a.value AS rate_10y, b.value AS rate_2y, a.value - b.value AS rate_spread
  FROM s a JOIN s b ON a.date = b.date AND a.series = 'rate_10y' AND b.series = 'rate_2y'
), dates AS (SELECT date FROM vix UNION SELECT date FROM dxy UNION SELECT date FROM rates)
SELECT d.date, vix, rate_10y, rate_2y, rate_spread, dxy
FROM dates d LEFT JOIN vix USING (date) LEFT JOIN rates USING (date) LEFT JOIN dxy USING (date)
"""


def daily_quotes(quotes: DataFrame) -> DataFrame:
    """(symbol, date, value): the close of the latest non-null delivery per symbol and day."""
    parsed = quotes.select(
        "symbol", leading_date("quote_ts").alias("date"), nan_to_null("close").alias("close"), "fetched_at"
    ).where(F.col("date").isNotNull() & F.col("close").isNotNull())
    return latest_per_key(parsed, ["symbol", "date"], "fetched_at", ["close"]).select(
        "symbol", "date", F.col("close").alias("value")
    )


def series_values(quotes: DataFrame, series_map: DataFrame) -> DataFrame:
    """(series, date, value) with each series fed by its best symbol that has any data.

    The symbol map is a small fixed dimension (a handful of instruments).
    """
    daily = daily_quotes(quotes)
    present = daily.select("symbol").distinct()
    candidates = F.broadcast(series_map).join(present, "symbol", "left_semi")
    best = Window.partitionBy("series").orderBy("priority", "symbol")
    chosen = (candidates.withColumn("rk", F.row_number().over(best)).where("rk = 1").select("series", "symbol"))
    return daily.join(F.broadcast(chosen), "symbol").select("series", "date", "value")


def _series(values: DataFrame, name: str) -> DataFrame:
    return values.where(F.col("series") == name).select("date", F.col("value").alias(name))


def yield_spread(values: DataFrame) -> DataFrame:
    """Long and short rates paired on common dates, with their spread; unpaired dates vanish."""
    long_ = _series(values, "rate_10y")
    short = _series(values, "rate_2y")
    return long_.join(short, "date", "inner").select(
        "date", "rate_10y", "rate_2y", (F.col("rate_10y") - F.col("rate_2y")).alias("rate_spread")
    )


def macro_table(values: DataFrame) -> DataFrame:
    """One row per date where vix, the paired rates or dxy is present; nothing is filled."""
    vix = _series(values, "vix")
    dxy = _series(values, "dxy")
    rates = yield_spread(values)
    out = vix.join(rates, "date", "full").join(dxy, "date", "full")
    return out.select(*MACRO_COLUMNS)


def ingest_macro(quotes: DataFrame, series_map: DataFrame) -> DataFrame:
    return macro_table(series_values(quotes, series_map))


def macro_calendar(values: DataFrame, start: str, end: str) -> DataFrame:
    """Every calendar day in [start, end] left-joined to the series; days with no core value dropped."""
    days = values.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    vix = _series(values, "vix")
    dxy = _series(values, "dxy")
    out = days.join(vix, "date", "left").join(yield_spread(values), "date", "left").join(dxy, "date", "left")
    keep = F.col("vix").isNotNull() | F.col("rate_10y").isNotNull() | F.col("dxy").isNotNull()
    return out.where(keep).select(*MACRO_COLUMNS)
