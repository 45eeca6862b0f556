"""Explicit schemas of landed inputs and stored tables.

Landed files are always read with these schemas, never inferred, so a
malformed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_BARS = _s(
    ("ticker", StringType()), ("bar_ts", StringType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("dividends", DoubleType()), ("stock_splits", DoubleType()),
    ("fetched_at", TimestampType()),
)

RAW_ARTICLES = _s(
    ("article_id", LongType()), ("query_ticker", StringType()), ("seen_at", StringType()),
    ("title", StringType()), ("url", StringType()), ("source_domain", StringType()),
    ("language", StringType()), ("source_country", StringType()),
    ("extra", MapType(StringType(), StringType())), ("fetched_at", TimestampType()),
)

MACRO_QUOTES = _s(
    ("symbol", StringType()), ("quote_ts", StringType()), ("close", DoubleType()), ("fetched_at", TimestampType()),
)

MACRO_SERIES_MAP = _s(("symbol", StringType()), ("series", StringType()), ("priority", IntegerType()))

UNIVERSE = _s(
    ("ticker", StringType()), ("company", StringType()), ("aliases", ArrayType(StringType())),
    ("sector", StringType()), ("listed_on", DateType()), ("delisted_on", DateType()),
    ("is_benchmark", BooleanType()),
)

WATCHLIST_REQUESTS = _s(
    ("request_id", LongType()), ("requested_ticker", StringType()),
    ("requested_at", TimestampType()), ("requested_by", StringType()),
)

PRICES = _s(
    ("ticker", StringType()), ("date", DateType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("adj_close", DoubleType()), ("volume", LongType()),
)

ARTICLES = _s(
    ("article_id", LongType()), ("ticker", StringType()), ("datetime", TimestampType()), ("date", DateType()),
    ("title", StringType()), ("url", StringType()), ("source", StringType()), ("language", StringType()),
    ("country", StringType()), ("extra_fields", MapType(StringType(), StringType())),
)

MACRO = _s(
    ("date", DateType()), ("vix", DoubleType()), ("rate_10y", DoubleType()), ("rate_2y", DoubleType()),
    ("rate_spread", DoubleType()), ("dxy", DoubleType()),
)

LANDED = {
    "raw_bars": RAW_BARS,
    "raw_articles": RAW_ARTICLES,
    "macro_quotes": MACRO_QUOTES,
    "macro_series_map": MACRO_SERIES_MAP,
    "universe": UNIVERSE,
    "watchlist_requests": WATCHLIST_REQUESTS,
}


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` with its explicit schema."""
    return spark.read.schema(LANDED[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
