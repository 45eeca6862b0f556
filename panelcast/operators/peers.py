"""Tickers whose daily returns move together.

Every pair of tickers is compared, in blocks: tickers are dealt to blocks of
about ``BLOCK`` by hash, each pair of blocks is one group, and a group's
correlations come from a few matrix products.  A group holds two blocks of at
most a year of returns whatever the number of tickers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 512
#: Returns that differ by no more than this count as equal.
FLAT = 1e-12


def correlations(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and number of common days of every pair of rows; NaN marks a missing return.

    A pair has no correlation (NaN) when one side's returns are all equal on the common days.
    """
    known = ~np.isnan(returns)
    count = np.maximum(known.sum(axis=1, keepdims=True), 1)
    x = np.where(known, returns, 0.0)
    x = np.where(known, x - x.sum(axis=1, keepdims=True) / count, 0.0)
    spread = np.sqrt((x**2).sum(axis=1, keepdims=True) / count)
    x /= np.where(spread > 0, spread, 1.0)
    mask = known.astype(float)
    n = mask @ mask.T
    days = np.maximum(n, 1.0)
    sums = x @ mask.T
    squares = x**2 @ mask.T - sums**2 / days
    shared = x @ x.T - sums * sums.T / days
    with np.errstate(divide="ignore", invalid="ignore"):
        found = shared / np.sqrt(squares * squares.T)
    # Where little of a row's variance lies on the common days, the sums have lost digits: look at the returns themselves.
    doubtful = np.minimum(squares, squares.T) < 1e-4 * days
    for i, j in zip(*np.nonzero(np.triu(doubtful & (n > 0), 1)), strict=True):
        both = returns[np.ix_([i, j], known[i] & known[j])]
        flat = np.ptp(both, axis=1).min() <= FLAT
        found[i, j] = found[j, i] = np.nan if flat else np.corrcoef(both)[0, 1]
    return np.clip(found, -1, 1), n.astype(int)


def _best(n_days: int, least_days: int, n_peers: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def best(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ticker", ignore_index=True)
        prices = np.full((len(group), n_days + 1), np.nan)
        for row, (places, values) in enumerate(zip(group["places"], group["prices"], strict=True)):
            prices[row, places] = values
        found, common = correlations(prices[:, 1:] / prices[:, :-1] - 1)
        own = group["block"].to_numpy()
        # Pairs within one block belong to that block's own group.
        counted = (common >= least_days) & ~np.isnan(found) & ((own[:, None] != own) | (group["low"] == group["high"]).to_numpy())
        np.fill_diagonal(counted, False)
        order = np.argsort(np.where(counted, -found, np.inf), axis=1, kind="stable")[:, :n_peers]
        rows, places = np.nonzero(np.take_along_axis(counted, order, axis=1))
        peers, tickers = order[rows, places], group["ticker"].to_numpy()
        return pd.DataFrame({"ticker": tickers[rows], "peer": tickers[peers], "correlation": found[rows, peers], "n_days": common[rows, peers]})

    return best


def return_peers(prices: DataFrame, benchmark: str = "IDXW", n_days: int = 252, least_days: int = 126, n_peers: int = 10, block: int = BLOCK) -> DataFrame:
    """Per ticker, the ``n_peers`` others with the highest correlation of daily returns: ``ticker, rank, peer, correlation, n_days``.

    Returns run between consecutive ones of the benchmark's last ``n_days + 1`` dates, where both prices are above 0.  Pairs
    with fewer than ``least_days`` common returns, or with a side that doesn't move, don't count.  Ties rank by peer.
    """
    dates = prices.where(F.col("ticker") == benchmark).select("date").orderBy(F.desc("date")).limit(n_days + 1)
    calendar = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("place"))
    priced = prices.where((F.col("ticker") != benchmark) & (F.col("adj_close") > 0)).join(F.broadcast(calendar), "date")
    # A ticker has one price a day, so its list is bounded by the calendar.
    days = F.array_sort(F.collect_list(F.struct("place", "adj_close")))
    histories = priced.groupBy("ticker").agg(days.alias("days")).where(F.size("days") > 1)
    blocks = -(-prices.select("ticker").distinct().count() // block) or 1
    mine = histories.select("ticker", F.col("days.place").alias("places"), F.col("days.adj_close").alias("prices"), F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int").alias("block"))
    dealt = mine.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("ticker", "places", "prices", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    pairs = dealt.groupBy("low", "high").applyInPandas(_best(n_days, least_days, n_peers), "ticker string, peer string, correlation double, n_days int")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= n_peers).select("ticker", "rank", "peer", "correlation", "n_days")
