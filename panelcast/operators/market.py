"""Market features: momentum, trend, volatility, drawdown, relative strength, liquidity.

Every window counts rows of a ticker's own history in date order, never
calendar days.  All features are computed in one plan over the whole panel:
the rows are hash-partitioned by ticker once and every window layer below
reuses that partitioning (each layer only re-sorts within partitions).  Rolling
statistics are then computed for whole tickers, a column at a time.  A
ticker's history is bounded by its trading days, so no window partition can
grow with the number of tickers.

Relative strength follows the benchmark only on the dates both trade: its
window runs over ``(ticker, has benchmark row)`` partitions, which the same
ticker partitioning already satisfies, and its value is carried forward to
the ticker's other dates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.config import LabelConfig, MarketConfig
from panelcast.functions import broadcast_daily, ffill, flag, safe_div
from panelcast.functions.rolling import Series, add_by_group, places

FAMILIES = ("momentum", "trend", "ma_crossover", "volatility", "hl_range", "drawdown", "relative", "liquidity")


def feature_names(cfg: MarketConfig = MarketConfig()) -> list[str]:
    """The market feature columns in output order (33 with the default windows)."""
    names: list[str] = []
    for n in cfg.momentum_windows:
        names += [f"return_{n}d", f"log_return_{n}d"]
    for n in cfg.ma_windows:
        names += [f"ma_{n}d", f"price_vs_ma_{n}d", f"ma_slope_{n}d"]
    if 20 in cfg.ma_windows and 63 in cfg.ma_windows:
        names += ["ma_cross_20_63", "ma_cross_signal"]
    for n in cfg.volatility_windows:
        names += [f"volatility_{n}d", f"hl_range_{n}d"]
    names += ["drawdown", "max_drawdown_252d", "days_since_peak"]
    for n in cfg.momentum_windows:
        names.append(f"relative_return_{n}d")
    for n in cfg.liquidity_windows:
        names += [f"avg_dollar_volume_{n}d", f"volume_change_{n}d", f"volume_ratio_{n}d"]
    return names


INT_FEATURES = ("ma_cross_signal", "days_since_peak")


def _lagged_ratio(x, n: int, w) -> F.Column:
    return safe_div(x, F.lag(x, n).over(w)) - F.lit(1.0)


def market_features(
    prices: DataFrame,
    cfg: MarketConfig = MarketConfig(),
    families: tuple[str, ...] = FAMILIES,
    labels: LabelConfig | None = None,
) -> DataFrame:
    """Market features for every non-benchmark price row, all tickers at once.

    ``prices`` is the canonical price table.  Returns ``ticker, date`` and
    the columns of the requested families (all 33 by default).

    With ``labels`` the forward labels against the benchmark are added in
    the same pass: ``forward_return_{h}d``, ``benchmark_return_{h}d`` and
    ``label_horizon_{h}d`` looking ``h`` rows ahead over the dates both
    trade, NULL on dates the benchmark lacks.  Training rows then need no
    join of a feature table with a label table.
    """
    fam = set(families)
    if labels is not None:
        fam.add("relative")
    w = Window.partitionBy("ticker").orderBy("date")
    wj = Window.partitionBy("ticker", "in_bench").orderBy("date")
    ann = math.sqrt(cfg.annualisation)

    # One hash partitioning by ticker serves every window below, both the ones over
    # (ticker, in_bench) and the ones over ticker alone; the price table holds one row per
    # ticker and day, so a partition's share of a ticker is bounded by the calendar.  The rows
    # are few bytes but much work, so their partitions are counted by cores, not by size.
    panel = prices.where(F.col("ticker") != F.lit(cfg.benchmark)).select(
        "ticker", "date", "high", "low", F.col("adj_close").alias("p"), "volume"
    ).repartition(4 * prices.sparkSession.sparkContext.defaultParallelism, "ticker")
    if "relative" in fam:
        bench = prices.where(F.col("ticker") == F.lit(cfg.benchmark)).select(
            "date", F.col("adj_close").alias("b"), F.lit(True).alias("in_bench")
        )
        panel = panel.join(broadcast_daily(bench), "date", "left").withColumn(
            "in_bench", F.coalesce(F.col("in_bench"), F.lit(False))
        )

    # The windows over benchmark-aligned rows (partitioned by ticker and
    # in_bench) run first, then those over the ticker's whole history: the panel
    # is sorted twice, not once per layer.
    if "relative" in fam:
        # Relative strength on the dates both trade: forward-filled prices,
        # one-row return differences, then their full-frame rolling sums.
        df = panel.select(F.col("*"), ffill("p", wj).alias("pj"), ffill("b", wj).alias("bj"))
        ahead = []
        for h in labels.horizons if labels is not None else ():
            ahead.append(F.when(F.col("in_bench"), _ahead(F.col("p"), h, wj)).alias(f"forward_return_{h}d"))
            ahead.append(F.when(F.col("in_bench"), _ahead(F.col("b"), h, wj)).alias(f"benchmark_return_{h}d"))
            ahead.append(F.when(F.col("in_bench"), F.lead("date", h).over(wj)).alias(f"label_end_{h}d"))
        df = df.select(
            F.col("*"),
            F.when(F.col("in_bench"), _lagged_ratio(F.col("pj"), 1, wj) - _lagged_ratio(F.col("bj"), 1, wj)).alias("d"),
            *ahead,
        )
        panel = df.drop("pj", "bj", "b")

    # Layer 1: per-row inputs and forward fills.
    df = panel.select(
        F.col("*"),
        ffill("p", w).alias("pf"),
        ffill("volume", w).cast("double").alias("vf"),
        safe_div(F.col("high") - F.col("low"), F.col("p")).alias("hl"),
        (F.col("p") * F.col("volume")).alias("dv"),
    ).drop("high", "low")

    # Layer 2: lags of layer-1 columns.
    l2 = [F.col("*"), _lagged_ratio(F.col("pf"), 1, w).alias("r1")]
    if "momentum" in fam:
        for n in cfg.momentum_windows:
            prev = F.lag("p", n).over(w)
            l2.append(_lagged_ratio(F.col("pf"), n, w).alias(f"return_{n}d"))
            l2.append(
                F.when((F.col("p") > 0) & (prev > 0), F.log(F.col("p") / prev)).alias(f"log_return_{n}d")
            )
    if "liquidity" in fam:
        l2 += [_lagged_ratio(F.col("vf"), n, w).alias(f"volume_change_{n}d") for n in cfg.liquidity_windows]
    df = df.select(*l2).drop("pf", "vf")

    # Layer 3: rolling statistics, then features of them.
    df = _with_rolling(df, cfg, fam)
    l3 = [F.col("*")]
    if "trend" in fam:
        for n in cfg.ma_windows:
            ma, prev = F.col(f"ma_{n}d"), F.col(f"ma_before_{n}d")
            l3.append(safe_div(F.col("p") - ma, ma).alias(f"price_vs_ma_{n}d"))
            l3.append(safe_div(ma - prev, prev).alias(f"ma_slope_{n}d"))
    if "ma_crossover" in fam:
        l3.append(safe_div(F.col("ma_20d") - F.col("ma_63d"), F.col("ma_63d")).alias("ma_cross_20_63"))
        l3.append(flag(F.col("ma_20d") > F.col("ma_63d")).alias("ma_cross_signal"))
    if "volatility" in fam:
        l3 += [(F.col(f"deviation_{n}d") * F.lit(ann)).alias(f"volatility_{n}d") for n in cfg.volatility_windows]
    if "liquidity" in fam:
        l3 += [safe_div("volume", f"mean_volume_{n}d").alias(f"volume_ratio_{n}d") for n in cfg.liquidity_windows]
    df = df.select(*l3)

    wanted = [c for c in feature_names(cfg) if _family_of(c) in set(families)]
    label_cols = []
    for h in labels.horizons if labels is not None else ():
        fr, br = F.col(f"forward_return_{h}d"), F.col(f"benchmark_return_{h}d")
        label_cols += [fr, br, F.when(fr.isNotNull() & br.isNotNull(), (fr > br).cast("int")).alias(f"label_horizon_{h}d"), F.col(f"label_end_{h}d")]
    return df.select("ticker", "date", *wanted, *label_cols)


def _with_rolling(rows: DataFrame, cfg: MarketConfig, fam: set[str]) -> DataFrame:
    """``rows`` with the rolling statistics that the families need, NULL where a frame lacks a value.

    Relative strength counts rows on dates that the benchmark has; other dates carry the last value.
    """
    rolls: list[tuple[str, str, str, int]] = []
    if fam & {"trend", "ma_crossover"}:
        rolls += [(f"ma_{n}d", "mean", "p", n) for n in sorted({*cfg.ma_windows, 20, 63})]
    if "volatility" in fam:
        rolls += [(f"deviation_{n}d", "deviation", "r1", n) for n in cfg.volatility_windows]
    if "hl_range" in fam:
        rolls += [(f"hl_range_{n}d", "mean", "hl", n) for n in cfg.volatility_windows]
    if "liquidity" in fam:
        rolls += [(f"avg_dollar_volume_{n}d", "mean", "dv", n) for n in cfg.liquidity_windows]
        rolls += [(f"mean_volume_{n}d", "mean", "volume", n) for n in cfg.liquidity_windows]
    added = [f"{name} double" for name, *_ in rolls]
    if "trend" in fam:
        added += [f"ma_before_{n}d double" for n in cfg.ma_windows]
    if "drawdown" in fam:
        added += ["drawdown double", "max_drawdown_252d double", "days_since_peak int"]
    if "relative" in fam:
        added += [f"relative_return_{n}d double" for n in cfg.momentum_windows]
    if not added:
        return rows

    def compute(table: pa.Table, starts: np.ndarray) -> list[pa.Array]:
        place = places(starts)
        found = {name: getattr(Series.of(table[column], place), statistic)(n) for name, statistic, column, n in rolls}
        out = [found[name].arrow() for name, *_ in rolls]
        if "trend" in fam:
            out += [found[f"ma_{n}d"].before(cfg.slope_lag).arrow() for n in cfg.ma_windows]
        if "drawdown" in fam:
            price, n = Series.of(table["p"], place), cfg.drawdown_window
            peak, ago = price.peak(n)
            drawdown = Series((price.values - peak.values) / peak.values, price.present & peak.present & (peak.values != 0), place)
            whole = place >= n - 1
            out += [drawdown.arrow(), drawdown.least(n).arrow(), Series(np.where(whole, ago, 0), peak.present | ~whole, place).arrow(pa.int32())]
        if "relative" in fam:
            shared = table["in_bench"].to_numpy()
            so_far = np.cumsum(shared)
            before = (so_far - shared)[np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))]
            differences = Series.of(table["d"], place).where(shared, (so_far - before - 1)[shared])
            for n in cfg.momentum_windows:
                sums = differences.total(n)
                carried = np.append(np.where(sums.present, sums.values, 0.0), 0.0)
                out.append(pa.array(np.where(so_far > before, carried[so_far - 1], 0.0)))
        return out

    return add_by_group(rows, "ticker", "date", T._parse_datatype_string(", ".join(added)), compute)


def _ahead(x: F.Column, h: int, w) -> F.Column:
    """(x h rows ahead - x) / x; NULL when fewer than h rows follow or a price is NULL or zero."""
    ahead = F.lead(x, h).over(w)
    return F.when((x != 0) & (ahead != 0), safe_div(ahead - x, x))


def _family_of(name: str) -> str:
    if name.startswith(("return_", "log_return_")):
        return "momentum"
    if name.startswith(("ma_cross",)):
        return "ma_crossover"
    if name.startswith(("ma_", "price_vs_ma_")):
        return "trend"
    if name.startswith("volatility_"):
        return "volatility"
    if name.startswith("hl_range_"):
        return "hl_range"
    if name in ("drawdown", "max_drawdown_252d", "days_since_peak"):
        return "drawdown"
    if name.startswith("relative_return_"):
        return "relative"
    return "liquidity"


def momentum(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    out = market_features(prices, cfg, ("momentum",))
    ns = cfg.momentum_windows
    return out.select("ticker", "date", *[f"return_{n}d" for n in ns], *[f"log_return_{n}d" for n in ns])


def trend(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    out = market_features(prices, cfg, ("trend",))
    ns = cfg.ma_windows
    cols = [f"ma_{n}d" for n in ns] + [f"price_vs_ma_{n}d" for n in ns] + [f"ma_slope_{n}d" for n in ns]
    return out.select("ticker", "date", *cols)


def ma_crossover(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    return market_features(prices, cfg, ("ma_crossover",))


def realized_volatility(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    return market_features(prices, cfg, ("volatility",))


def high_low_range(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    return market_features(prices, cfg, ("hl_range",))


def drawdown(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    return market_features(prices, cfg, ("drawdown",)).select("ticker", "date", "drawdown", "max_drawdown_252d")


def days_since_peak(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    return market_features(prices, cfg, ("drawdown",)).select("ticker", "date", "days_since_peak")


def relative_strength(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    return market_features(prices, cfg, ("relative",))


def liquidity(prices: DataFrame, cfg: MarketConfig = MarketConfig()) -> DataFrame:
    out = market_features(prices, cfg, ("liquidity",))
    ns = cfg.liquidity_windows
    cols = [f"avg_dollar_volume_{n}d" for n in ns] + [f"volume_change_{n}d" for n in ns] + [f"volume_ratio_{n}d" for n in ns]
    return out.select("ticker", "date", *cols)


def snapshot_as_of(features: DataFrame, as_of: str, columns: list[str]) -> DataFrame:
    """Each ticker's chosen feature values from its last row dated on or before ``as_of``, however old."""
    from panelcast.functions import latest_per_key

    rows = features.where(F.col("date") <= F.to_date(F.lit(as_of)))
    out = latest_per_key(rows, ["ticker"], "date", columns)
    return out.select("ticker", F.col("date").alias("feature_date"), *columns)
