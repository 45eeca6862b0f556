"""The derived tables every job starts from, built lazily from a folder of landed tables.

Each function takes the folder that holds the landed Parquet tables
(``raw_bars``, ``raw_articles``, ``macro_quotes``, ``macro_series_map``,
``universe``, ``watchlist_requests``) and returns a DataFrame whose plan
starts at those scans, so filters and column pruning reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import DEFAULTS
from panelcast.operators.macro_features import macro_features
from panelcast.operators.market import market_features
from panelcast.operators.regime import detect_regimes
from panelcast.sources.articles import ingest_articles
from panelcast.sources.macro import ingest_macro, series_values
from panelcast.sources.prices import ingest_prices
from panelcast.sources.schemas import read_landed


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_landed(spark, data_dir, name)


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical price table: one row per (ticker, market date), latest delivery winning."""
    return ingest_prices(landed(spark, data_dir, "raw_bars"))


def articles(spark: SparkSession, data_dir: str, keep_fetched_at: bool = False) -> DataFrame:
    """The article table: every landed hit with a parseable publication time."""
    return ingest_articles(landed(spark, data_dir, "raw_articles"), keep_fetched_at)


def macro_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series, date, value): each macro series from its best-priority symbol."""
    return series_values(landed(spark, data_dir, "macro_quotes"), landed(spark, data_dir, "macro_series_map"))


def macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily macro table: vix, rate_10y, rate_2y, rate_spread, dxy."""
    return ingest_macro(landed(spark, data_dir, "macro_quotes"), landed(spark, data_dir, "macro_series_map"))


def market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33 market features for every non-benchmark price row."""
    return market_features(prices(spark, data_dir), DEFAULTS.market)


def macro_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_features(macro(spark, data_dir))


def regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_regimes(prices(spark, data_dir), macro(spark, data_dir), DEFAULTS.market.benchmark)
