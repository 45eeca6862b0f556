"""How prices move around the news: event studies and the reaction that follows each headline.

Both count in common days, on which a ticker and the benchmark have a price
above 0.  News can fall on any day, so each common day lists the few calendar
days that it stands for, and news joins it on equal ticker and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions import broadcast_daily


def _by_day() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def common_days(prices: DataFrame, benchmark: str = "IDXW") -> DataFrame:
    """``ticker, date, p, b``: the prices of ticker and benchmark on the days when both are above 0."""
    priced = prices.where(F.col("adj_close") > 0).select("ticker", "date", F.col("adj_close").alias("p"))
    bench = priced.where(F.col("ticker") == benchmark).select("date", F.col("p").alias("b"))
    return priced.where(F.col("ticker") != benchmark).join(broadcast_daily(bench), "date")


def news_event_study(sentiment: DataFrame, prices: DataFrame, benchmark: str = "IDXW", spike_z: float = 2.0,
                     before: int = 5, after: int = 20, max_wait: int = 7) -> DataFrame:
    """Mean return above the benchmark's around days of heavy news, per tone and common day from ``-before`` to ``after``.

    An event is a row of the daily ``sentiment`` table with ``coverage_zscore`` above ``spike_z``.  Its day 0 is the first
    common day on or after it, ``max_wait`` calendar days later at most.  Events that lack a day of the span are left out,
    so all offsets of a tone average the same events.  An unknown ``mean_net`` counts as neutral.
    """
    by_day = _by_day()
    excess = F.col("p") / F.lag("p").over(by_day) - F.col("b") / F.lag("b").over(by_day)
    days = common_days(prices, benchmark).select("ticker", "date", F.lag("date").over(by_day).alias("since"), excess.alias("excess"))
    path = F.collect_list("excess").over(by_day.rowsBetween(-before, after))
    days = days.withColumn("path", path).where(F.size("path") == before + after + 1)
    stands_for = F.sequence(F.greatest(F.date_add("since", 1), F.date_sub("date", max_wait)), F.col("date"))
    days = days.select("ticker", F.explode(stands_for).alias("date"), "path")
    net = F.col("mean_net")
    tone = F.when(net > 1e-9, "positive").when(net < -1e-9, "negative").otherwise("neutral")
    events = sentiment.where(F.col("coverage_zscore") > spike_z).select("ticker", "date", tone.alias("tone"))
    moves = events.join(days, ["ticker", "date"]).select("tone", F.posexplode("path").alias("place", "excess"))
    means = moves.groupBy("tone", (F.col("place") - before).alias("day_offset")).agg(F.count("*").alias("n_events"), F.avg("excess").alias("mean_excess"))
    return means.withColumn("cumulative_excess", F.sum("mean_excess").over(Window.partitionBy("tone").orderBy("day_offset")))


def headline_reactions(headlines: DataFrame, prices: DataFrame, benchmark: str = "IDXW", days: int = 3) -> DataFrame:
    """Each headline with ``start``, ``end`` and ``reaction``, its ticker's return above the benchmark's between them.

    ``start`` is the last common day before the headline's ``date`` and ``end`` the ``days``-th one after it.  Headlines
    without both are left out.
    """
    by_day = _by_day()
    later = F.lead(F.struct("date", "p", "b"), days).over(by_day)
    spans = common_days(prices, benchmark).select("*", F.lead("date").over(by_day).alias("following"), later.alias("later")).where("later is not null")
    reaction = F.col("later.p") / F.col("p") - F.col("later.b") / F.col("b")
    stands_for = F.sequence(F.date_add("date", 1), F.col("following"))
    spans = spans.select("ticker", F.explode(stands_for).alias("date"), F.col("date").alias("start"), F.col("later.date").alias("end"), reaction.alias("reaction"))
    return headlines.join(spans, ["ticker", "date"])
