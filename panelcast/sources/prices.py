"""Vendor daily bars -> the canonical price table.

The price table holds one row per ``(ticker, date)``: ``open, high, low,
close, adj_close, volume``.  The market date is the date written in the bar's
timestamp text, read before any zone conversion, so a bar stamped
``2024-03-01 00:00:00-05:00`` belongs to 1 March whatever the session zone.
When a bar is delivered several times the delivery with the latest
``fetched_at`` wins, even when it carries NULLs (a vendor correction).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import latest_per_key, leading_date, nan_to_null

PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]
_VALUES = ["open", "high", "low", "close", "volume"]

def null_nan(c: str) -> str:
    """A DuckDB expression: the double column ``c`` with NaN as NULL.

    The test goes through the text form because DuckDB can fold ``isnan`` to
    false from Parquet column statistics that leave NaN out.
    """
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END"


# Oracle of ingest_prices for DuckDB over the landed table ``raw_bars``.  Deliveries landed at the
# same instant are ordered by their values, largest first, as the struct maximum in Spark does.
PRICES_SQL = f"""
WITH parsed AS (
  SELECT DISTINCT ticker, TRY_CAST(SUBSTR(bar_ts, 1, 10) AS DATE) AS date,
         {null_nan('open')} AS open,
         {null_nan('high')} AS high,
         {null_nan('low')} AS low,
         {null_nan('close')} AS close,
         volume, fetched_at
  FROM raw_bars
  WHERE regexp_full_match(SUBSTR(bar_ts, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, open DESC NULLS LAST,
                               high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                               volume DESC NULLS LAST) AS rn
  FROM parsed WHERE date IS NOT NULL
)
SELECT ticker, date, open, high, low, close, close AS adj_close, volume
FROM ranked WHERE rn = 1
"""


# Oracle of price_versions for DuckDB over the landed table ``raw_bars``.
PRICE_VERSIONS_SQL = f"""
WITH parsed AS (
  SELECT ticker, TRY_CAST(SUBSTR(bar_ts, 1, 10) AS DATE) AS date, fetched_at,
         {null_nan('open')} AS open, {null_nan('high')} AS high, {null_nan('low')} AS low, {null_nan('close')} AS close, volume
  FROM raw_bars
  WHERE regexp_full_match(SUBSTR(bar_ts, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, date, fetched_at
                               ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM parsed WHERE date IS NOT NULL
), compared AS (
  SELECT *, ROW_NUMBER() OVER w AS nth,
         LAG(open) OVER w IS NOT DISTINCT FROM open AND LAG(high) OVER w IS NOT DISTINCT FROM high
         AND LAG(low) OVER w IS NOT DISTINCT FROM low AND LAG(close) OVER w IS NOT DISTINCT FROM close
         AND LAG(volume) OVER w IS NOT DISTINCT FROM volume AS same
  FROM ranked WHERE rn = 1
  WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at)
)
SELECT ticker, date, CAST(ROW_NUMBER() OVER v AS INTEGER) AS version, fetched_at AS valid_from,
       LEAD(fetched_at) OVER v AS valid_to, open, high, low, close, volume
FROM compared WHERE nth = 1 OR NOT same
WINDOW v AS (PARTITION BY ticker, date ORDER BY fetched_at)
"""


def bar_date(bar_ts: str | Column = "bar_ts") -> Column:
    return leading_date(bar_ts)


def parse_bars(raw: DataFrame) -> DataFrame:
    """Landed bars with their market ``date``; NaN prices become NULL."""
    return raw.select(
        "ticker",
        bar_date("bar_ts").alias("date"),
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
        "fetched_at",
        "bar_ts",
    )


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Landed rows whose ``bar_ts`` holds no valid date; they never reach the price table."""
    return raw.where(bar_date("bar_ts").isNull())


def latest_bars(parsed: DataFrame) -> DataFrame:
    """One row per (ticker, date): the delivery with the greatest ``fetched_at``.

    Keeps ``fetched_at`` so that later deliveries can be merged in.
    Exact repeats collapse; the kept row's values stand even when NULL.
    """
    # The aggregate shuffles on (ticker, date) after a map-side partial step, so
    # even a ticker whose deliveries make up a large share of the landed rows is
    # spread over many tasks.  Its output holds one row per ticker and day; the
    # per-ticker windows downstream cluster that by ticker, and a window
    # partition is then bounded by the calendar.
    valid = parsed.where(F.col("date").isNotNull())
    latest = latest_per_key(valid, ["ticker", "date"], "fetched_at", _VALUES)
    return latest.select(
        "ticker", "date", "open", "high", "low", "close",
        F.col("close").alias("adj_close"), "volume", "fetched_at",
    )


def ingest_prices(raw: DataFrame) -> DataFrame:
    """The canonical price table from landed bars (without the delivery time)."""
    return latest_bars(parse_bars(raw)).select(*PRICE_COLUMNS)


def price_versions(raw: DataFrame) -> DataFrame:
    """Every version of each daily price with the span of time in which it was valid.

    ``version`` counts from 1; ``valid_to`` is the start of the next version, NULL for the last.  A delivery that
    repeats the valid values (NULL equals NULL) starts no version, one that returns to earlier values does.
    """
    # Both the aggregate and the window run on one shuffle by ticker and date; a day has a handful of deliveries.
    valid = parse_bars(raw).where(F.col("date").isNotNull()).repartition("ticker", "date")
    landed = valid.groupBy("ticker", "date", "fetched_at").agg(F.max(F.struct(*_VALUES)).alias("bar"))
    by_time = Window.partitionBy("ticker", "date").orderBy("fetched_at")
    changed = landed.withColumn("before", F.lag("bar").over(by_time)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return changed.select(
        "ticker", "date", F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"), "bar.*",
    )


def prices_at(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The price table as it was at ``instant``, from ``price_versions``."""
    at = F.lit(instant)
    then = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return then.withColumn("adj_close", F.col("close")).select(*PRICE_COLUMNS)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two delivery-stamped price tables: per key the row with the later ``fetched_at`` wins.

    Merging the same incoming rows twice changes nothing, and merging batches
    one by one equals resolving all deliveries at once.
    """
    cols = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "fetched_at"]
    both = stored.select(*cols).unionByName(incoming.select(*cols))
    out = latest_per_key(both, ["ticker", "date"], "fetched_at", ["open", "high", "low", "close", "adj_close", "volume"])
    return out.select(*cols, *[F.year("date").alias(c) for c in stored.columns if c == "year"])


def series_scan(prices: DataFrame, tickers: DataFrame | list[str] | None, start: str | None) -> DataFrame:
    """Price rows of the chosen tickers from an inclusive start date, in ticker and date order.

    ``tickers`` is a list, or a one-column DataFrame of ticker symbols that is
    semi-joined (a ticker dimension can be large, so it is not collected).
    """
    out = prices
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if isinstance(tickers, list):
        out = out.where(F.col("ticker").isin(tickers))
    elif tickers is not None:
        out = out.join(tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct(), "ticker", "left_semi")
    return out.select("ticker", "date", "adj_close", "volume").orderBy("ticker", "date")
