"""Market regimes on benchmark trading days.

The trend state comes from the benchmark's own prices (position against its
50- and 200-row means, 63-row return and volatility); the volatility state
from the volatility index, carried forward over its gaps after it is
attached to the benchmark's dates.  The first matching rule names the regime.
Both inputs hold one row per trading day, so the single-partition windows
here are bounded by the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import broadcast_daily, ffill, flag, pct_change, roll

REGIME_FLAGS = [
    "bull_market", "bear_market", "sideways", "above_200ma", "above_50ma",
    "high_vol_regime", "low_vol_regime", "extreme_vol_regime",
]

# Regime rules in priority order: (flag, name, code).
REGIME_RULES = [
    ("extreme_vol_regime", "extreme_volatility", 3),
    ("bear_market", "bear_market", -1),
    ("bull_market", "bull_market", 1),
    ("high_vol_regime", "high_volatility", 2),
    ("sideways", "sideways", 0),
    ("low_vol_regime", "low_volatility", -2),
]


def trend_regime(prices: DataFrame, benchmark: str = "IDXW") -> DataFrame:
    w = Window.orderBy("date")
    b = prices.where(F.col("ticker") == F.lit(benchmark)).select("date", F.col("adj_close").alias("p"))
    pf = ffill("p", w)
    b = b.select("*", pf.alias("pf"))
    b = b.select(
        "*",
        roll(F.avg, "p", 200, w).alias("ma200"),
        roll(F.avg, "p", 50, w).alias("ma50"),
        pct_change("p", 63, w, filled=F.col("pf")).alias("return_63d"),
        pct_change("p", 1, w, filled=F.col("pf")).alias("r1"),
    )
    b = b.select(
        "*",
        (roll(F.stddev_samp, "r1", 63, w) * F.lit(math.sqrt(252))).alias("volatility_63d"),
        flag(F.col("p") > F.col("ma200")).alias("above_200ma"),
        flag(F.col("p") > F.col("ma50")).alias("above_50ma"),
    )
    r = F.col("return_63d")
    return b.select(
        "date", "above_200ma", "above_50ma", "return_63d", "volatility_63d",
        flag((F.col("above_200ma") == 1) & (F.col("above_50ma") == 1) & (r > 0.05)).alias("bull_market"),
        flag((F.col("above_200ma") == 0) & (r < -0.05)).alias("bear_market"),
        flag(F.abs(r) < 0.05).alias("sideways"),
    )


def volatility_regime(prices: DataFrame, macro: DataFrame, benchmark: str = "IDXW") -> DataFrame:
    """Benchmark dates left-joined to the volatility index, then carried forward over gaps."""
    w = Window.orderBy("date")
    dates = prices.where(F.col("ticker") == F.lit(benchmark)).select("date")
    joined = dates.join(broadcast_daily(macro.select("date", "vix")), "date", "left")
    v = joined.select("date", ffill("vix", w).alias("vix"))
    return v.select(
        "date", "vix",
        flag(F.col("vix") > 25).alias("high_vol_regime"),
        flag(F.col("vix") < 15).alias("low_vol_regime"),
        flag(F.col("vix") > 30).alias("extreme_vol_regime"),
    )


def classify(df: DataFrame) -> DataFrame:
    """Add ``regime`` and ``regime_code`` by the first matching rule (else ``normal``, 0)."""
    name = code = None
    for fl, nm, cd in REGIME_RULES:
        cond = F.col(fl) == 1
        name = F.when(cond, F.lit(nm)) if name is None else name.when(cond, F.lit(nm))
        code = F.when(cond, F.lit(cd)) if code is None else code.when(cond, F.lit(cd))
    return df.withColumn("regime", name.otherwise(F.lit("normal"))).withColumn(
        "regime_code", code.otherwise(F.lit(0)).cast("int")
    )


def detect_regimes(prices: DataFrame, macro: DataFrame, benchmark: str = "IDXW") -> DataFrame:
    """One row per benchmark date: regime, code, the 8 flags, and the trend and volatility inputs."""
    t = trend_regime(prices, benchmark)
    v = volatility_regime(prices, macro, benchmark)
    df = classify(t.join(v, "date", "inner"))
    return df.select("date", "regime", "regime_code", *REGIME_FLAGS, "return_63d", "volatility_63d", "vix")


def regime_distribution(regimes: DataFrame) -> DataFrame:
    return regimes.groupBy("regime").agg(F.count(F.lit(1)).alias("days")).orderBy(F.desc("days"), "regime")
