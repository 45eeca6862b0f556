"""Assemble feature families into the wide per-ticker daily matrix.

Each family (market, media, macro, regime) is stored on its own and joined
on read, so rebuilding one family never erases another.  Market and media
are both keyed by ``(ticker, date)`` and meet in a full outer join (news-only
days create rows).  Macro and regime are keyed by date only, hold one row per
calendar day, and are broadcast onto the panel: their size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import broadcast_daily
from panelcast.operators.macro_features import MACRO_FEATURES
from panelcast.operators.regime import REGIME_FLAGS

KEYS = ["ticker", "date"]
REGIME_COLUMNS = ["regime_code", *REGIME_FLAGS]


def attach_by_date(panel: DataFrame, daily: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join date-keyed columns onto existing panel rows on the exact date; no rows added."""
    right = daily.select("date", *columns)
    return panel.join(broadcast_daily(right), "date", "left")


def attach_macro(market: DataFrame, macro_feats: DataFrame) -> DataFrame:
    return attach_by_date(market, macro_feats, MACRO_FEATURES)


def attach_regime(market: DataFrame, regimes: DataFrame) -> DataFrame:
    return attach_by_date(market, regimes, REGIME_COLUMNS)


def attach_media(market: DataFrame, media: DataFrame, benchmark: str = "IDXW") -> DataFrame:
    """Full outer join of market and media rows; ``has_price`` marks rows with market features."""
    m = market.withColumn("has_price", F.lit(1))
    md = media.where(F.col("ticker") != F.lit(benchmark))
    out = m.join(md, KEYS, "full")
    return out.withColumn("has_price", F.coalesce(F.col("has_price"), F.lit(0)).cast("int"))


def assemble_features(
    market: DataFrame, media: DataFrame, macro_feats: DataFrame, regimes: DataFrame, benchmark: str = "IDXW"
) -> DataFrame:
    """The wide matrix: market x media (full), then macro and regime columns on the exact date.

    ``high_vol_regime`` appears once: the regime value when the date has a
    regime row, else the macro value.
    """
    panel = attach_media(market, media, benchmark)
    mac = macro_feats.select("date", *[F.col(c).alias("macro_" + c) if c == "high_vol_regime" else F.col(c) for c in MACRO_FEATURES])
    reg = regimes.select("date", *[F.col(c).alias("regime_" + c) if c == "high_vol_regime" else F.col(c) for c in REGIME_COLUMNS])
    panel = panel.join(broadcast_daily(mac), "date", "left").join(broadcast_daily(reg), "date", "left")
    panel = panel.withColumn("high_vol_regime", F.coalesce(F.col("regime_high_vol_regime"), F.col("macro_high_vol_regime")))
    return panel.drop("regime_high_vol_regime", "macro_high_vol_regime")


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = ("ticker", "date", "has_price", "label")) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def pack_features(df: DataFrame, names: list[str]) -> DataFrame:
    """Pack feature columns into a name -> double map; a NULL value keeps its key."""
    entries = []
    for n in names:
        entries += [F.lit(n), F.col(n).cast("double")]
    return df.select(*KEYS, F.create_map(*entries).alias("features"))


def unpack_features(packed: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Widen feature maps in an inclusive date range to one column per key present in that range.

    The distinct key names (bounded by the feature catalogue, not the data)
    are gathered first; columns are in name order.
    """
    rows = packed
    if start is not None:
        rows = rows.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        rows = rows.where(F.col("date") <= F.to_date(F.lit(end)))
    names = sorted(
        r[0] for r in rows.select(F.explode(F.map_keys("features")).alias("k")).distinct().collect()
    )
    return rows.select(*KEYS, *[F.try_element_at("features", F.lit(n)).alias(n) for n in names])


def union_panels(*frames: DataFrame) -> DataFrame:
    """Union-all aligned by column name; a column a side lacks is NULL; columns in name order."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*sorted(out.columns))
