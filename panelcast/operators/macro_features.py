"""Macro features: volatility index, rates and the dollar, per date.

Windows run over the macro table's rows in date order (rows, not days).  The
macro table has one row per calendar day at most, so these windows run in a
single partition that is bounded by the calendar, never by the data volume;
they are computed once, before the result is broadcast onto the ticker panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import diff, flag, pct_change, roll, zscore

MACRO_FEATURES = [
    "vix", "vix_ma_20d", "vix_ma_63d", "vix_change_5d", "vix_change_20d", "vix_zscore_20d",
    "rate_10y", "rate_2y", "rate_spread", "rate_10y_change_5d", "rate_10y_change_20d",
    "rate_2y_change_5d", "rate_spread_change_5d",
    "dxy", "dxy_change_5d", "dxy_change_20d",
    "yield_curve_inverted", "risk_off_regime", "high_vol_regime",
]


def _by_date() -> Window:
    return Window.orderBy("date")


def vix_columns(w) -> list:
    return [
        F.col("vix"),
        roll(F.avg, "vix", 20, w).alias("vix_ma_20d"),
        roll(F.avg, "vix", 63, w).alias("vix_ma_63d"),
        pct_change("vix", 5, w).alias("vix_change_5d"),
        pct_change("vix", 20, w).alias("vix_change_20d"),
        zscore("vix", 20, w).alias("vix_zscore_20d"),
    ]


def rate_columns(w) -> list:
    return [
        F.col("rate_10y"), F.col("rate_2y"), F.col("rate_spread"),
        diff("rate_10y", 5, w).alias("rate_10y_change_5d"),
        diff("rate_10y", 20, w).alias("rate_10y_change_20d"),
        diff("rate_2y", 5, w).alias("rate_2y_change_5d"),
        diff("rate_spread", 5, w).alias("rate_spread_change_5d"),
    ]


def dollar_columns(w) -> list:
    return [
        F.col("dxy"),
        pct_change("dxy", 5, w).alias("dxy_change_5d"),
        pct_change("dxy", 20, w).alias("dxy_change_20d"),
    ]


def flag_columns() -> list:
    return [
        flag(F.col("rate_spread") < 0).alias("yield_curve_inverted"),
        flag(F.col("vix") > 20).alias("risk_off_regime"),
        flag(F.col("vix") > 30).alias("high_vol_regime"),
    ]


def vix_features(macro: DataFrame) -> DataFrame:
    return macro.select("date", *vix_columns(_by_date()))


def rate_features(macro: DataFrame) -> DataFrame:
    return macro.select("date", *rate_columns(_by_date()))


def dollar_features(macro: DataFrame) -> DataFrame:
    return macro.select("date", *dollar_columns(_by_date()))


def macro_flags(macro: DataFrame) -> DataFrame:
    return macro.select("date", *flag_columns())


def macro_features(macro: DataFrame) -> DataFrame:
    """All 19 macro features per macro date; a family is skipped when its input column is absent."""
    w = _by_date()
    cols = []
    if "vix" in macro.columns:
        cols += vix_columns(w)
    if "rate_10y" in macro.columns:
        cols += rate_columns(w)
    if "dxy" in macro.columns:
        cols += dollar_columns(w)
    return macro.select("date", *cols, *flag_columns())
