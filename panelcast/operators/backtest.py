"""Replay of target weights as a portfolio with trading costs.

What is held after a rebalance depends on that day's targets alone, so no day
waits for the one before: the weights just before trading follow from the last
holdings and the prices since, and equity is a running product over the grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import BacktestConfig


def prices_on_grid(prices: DataFrame, start: dt.date, end: dt.date, step: int) -> DataFrame:
    """Per ticker and grid day ``k`` (``start`` plus ``k * step`` days), the latest price above 0, its date and its growth to the next grid day."""
    by_day = Window.partitionBy("ticker").orderBy("date")
    priced = prices.where((F.col("adj_close") > 0) & (F.col("date") <= F.lit(end))).select("ticker", "date", F.col("adj_close").alias("price"))
    until = F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.lit(end))
    first = F.greatest(F.ceil(F.datediff("date", F.lit(start)) / step), F.lit(0)).cast("int")
    last = F.floor(F.datediff(until, F.lit(start)) / step).cast("int")
    spans = priced.select("*", first.alias("first"), last.alias("last")).where("first <= last")
    grid = spans.select("ticker", F.explode(F.sequence("first", "last")).alias("k"), "price", F.col("date").alias("price_date"))
    return grid.withColumn("growth", F.lead("price").over(Window.partitionBy("ticker").orderBy("k")) / F.col("price"))


def replay_targets(targets: DataFrame, prices: DataFrame, start: dt.date, end: dt.date, step: int = 7,
                   cfg: BacktestConfig = BacktestConfig(), benchmark: str = "IDXW") -> DataFrame:
    """One row per grid day: ``rebalance_date, positions, turnover, equity, drawdown, benchmark_equity``.

    ``targets`` holds ``ticker, rebalance_date, target_weight``.  On each grid day the largest targets above 0 among tickers
    with a fresh price are held (ties by ticker), scaled down where they sum above 1; the rest is cash without interest.
    """
    grid = prices_on_grid(prices, start, end, step)
    date = F.date_add(F.lit(start), (F.col("k") * step).cast("int"))
    fresh = grid.where(F.datediff(date, "price_date") < cfg.price_age_days)
    wanted = targets.where(F.col("target_weight") > 0).select("ticker", (F.datediff("rebalance_date", F.lit(start)) / step).cast("int").alias("k"), "target_weight")
    place = F.row_number().over(Window.partitionBy("k").orderBy(F.desc("target_weight"), "ticker"))
    held = wanted.join(fresh, ["ticker", "k"]).withColumn("place", place).where(F.col("place") <= cfg.max_positions)
    on_day = Window.partitionBy("k")
    held = held.withColumn("weight", F.col("target_weight") / F.greatest(F.lit(1.0), F.sum("target_weight").over(on_day)))
    held = held.withColumn("total", 1 + F.sum(F.col("weight") * (F.col("growth") - 1)).over(on_day))

    before = held.where("growth is not null").select((F.col("k") + 1).alias("k"), "ticker", (-F.col("weight") * F.col("growth") / F.col("total")).alias("change"), "total", F.lit(0).alias("held"))
    after = held.select("k", "ticker", F.col("weight").alias("change"), F.lit(None).cast("double").alias("total"), F.lit(1).alias("held"))
    trades = before.unionByName(after).groupBy("k", "ticker").agg(F.sum("change").alias("change"), F.max("total").alias("total"), F.max("held").alias("held"))
    traded = trades.groupBy("k").agg(F.sum(F.abs("change")).alias("turnover"), F.max("total").alias("total"), F.sum("held").alias("positions"))

    # From here on there is one row per grid day, a bounded calendar.
    days = prices.sparkSession.range((end - start).days // step + 1).select(F.col("id").cast("int").alias("k"))
    market = grid.where(F.col("ticker") == benchmark).select("k", F.col("price").alias("market"))
    days = days.join(traded, "k", "left").join(market, "k", "left").fillna({"turnover": 0.0, "total": 1.0, "positions": 0})
    so_far = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("total") * (1 - F.col("turnover") * (cfg.fee + cfg.slippage))
    days = days.withColumn("equity", cfg.capital * F.exp(F.sum(F.log(change)).over(so_far)))
    return days.select(
        date.alias("rebalance_date"), F.col("positions").cast("int").alias("positions"), "turnover", "equity",
        (F.col("equity") / F.max("equity").over(so_far) - 1).alias("drawdown"),
        (cfg.capital * F.col("market") / F.first("market", ignorenulls=True).over(so_far)).alias("benchmark_equity"),
    )
