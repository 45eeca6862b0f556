"""Join helpers: broadcast of date-keyed tables and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_daily(df: DataFrame) -> DataFrame:
    """Mark a table with at most one row per calendar date for broadcast.

    The benchmark's price history, the macro table, macro features and
    regimes are keyed by date alone, so their size is bounded by the days of
    their span (about 366 a year), never by the number of tickers or
    deliveries.  That bound needs no count job to prove it.
    """
    return F.broadcast(df)


def latest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str], prefix: str = "") -> DataFrame:
    """For each key, the values of ``cols`` on the row with the greatest ``order``.

    Written as one aggregate of ``max(struct(order, cols...))`` so Spark
    combines partial results map-side: a hot key never lands whole in one
    task.  Ties on ``order`` are broken by the remaining struct fields, which
    keeps the result deterministic.
    """
    packed = F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in cols])).alias("__m")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, F.col("__m.__o").alias(prefix + order), *[F.col("__m." + c).alias(c) for c in cols])
