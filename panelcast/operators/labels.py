"""Labels: what happened after each trading day.

* forward labels -- the return ``h`` rows ahead, absolute or against the benchmark
* barrier labels -- which of a profit, stop or time barrier the next rows hit first

The last ``h`` rows of a ticker have no future and get NULL labels, not 0.
The barrier scan is a bounded forward frame (``rowsBetween(1, H)``): each row
sees only its next ``H`` rows, never a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import LabelConfig, MarketConfig
from panelcast.functions import broadcast_daily, safe_div

LABEL_COLUMNS = [
    "ticker", "date", "label_horizon_63d", "label_horizon_84d", "forward_return_63d", "forward_return_84d",
    "benchmark_return_63d", "benchmark_return_84d", "triple_barrier_label", "triple_barrier_outcome",
]


def _ahead(x, h: int, w) -> F.Column:
    """(x h rows ahead - x) / x; NULL when fewer than h rows follow or a price is NULL or zero."""
    nxt = F.lead(x, h).over(w)
    return F.when((x != 0) & (nxt != 0), safe_div(nxt - x, x))


def forward_return_labels(prices: DataFrame, cfg: LabelConfig = LabelConfig(), benchmark: str | None = "IDXW") -> DataFrame:
    """Absolute forward returns and whether each is positive, over all of a ticker's price rows."""
    w = Window.partitionBy("ticker").orderBy("date")
    src = prices if benchmark is None else prices.where(F.col("ticker") != F.lit(benchmark))
    cols = []
    for h in cfg.horizons:
        fr = _ahead(F.col("adj_close"), h, w)
        cols.append(fr.alias(f"forward_return_{h}d"))
    out = src.select("ticker", "date", *cols)
    for h in cfg.horizons:
        fr = F.col(f"forward_return_{h}d")
        out = out.withColumn(f"label_horizon_{h}d", F.when(fr.isNotNull(), (fr > 0).cast("int")))
    return out


def relative_forward_labels(
    prices: DataFrame, cfg: LabelConfig = LabelConfig(), market: MarketConfig = MarketConfig()
) -> DataFrame:
    """Forward returns of ticker and benchmark on the dates both trade, and whether the ticker beat it.

    Each ticker's rows are inner-joined with the benchmark's on date first;
    ``h`` rows ahead then counts joined rows.  The benchmark is one ticker's
    history (one row per trading day, so bounded by the calendar), broadcast.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    bench = prices.where(F.col("ticker") == F.lit(market.benchmark)).select("date", F.col("adj_close").alias("b"))
    joined = prices.where(F.col("ticker") != F.lit(market.benchmark)).join(broadcast_daily(bench), "date", "inner")
    cols = []
    for h in cfg.horizons:
        cols.append(_ahead(F.col("adj_close"), h, w).alias(f"forward_return_{h}d"))
        cols.append(_ahead(F.col("b"), h, w).alias(f"benchmark_return_{h}d"))
    out = joined.select("ticker", "date", *cols)
    for h in cfg.horizons:
        fr, br = F.col(f"forward_return_{h}d"), F.col(f"benchmark_return_{h}d")
        out = out.withColumn(f"label_horizon_{h}d", F.when(fr.isNotNull() & br.isNotNull(), (fr > br).cast("int")))
    order = ["ticker", "date"]
    for h in cfg.horizons:
        order += [f"forward_return_{h}d"]
    for h in cfg.horizons:
        order += [f"benchmark_return_{h}d"]
    for h in cfg.horizons:
        order += [f"label_horizon_{h}d"]
    return out.select(*order)


def barrier_labels(prices: DataFrame, cfg: LabelConfig = LabelConfig(), benchmark: str | None = "IDXW") -> DataFrame:
    """First barrier hit within the next ``time_barrier`` rows.

    A row whose high reaches ``entry * (1 + profit_take)`` gives 1 / ``profit``
    with return ``profit_take``; one whose low reaches ``entry * (1 - stop_loss)``
    gives -1 / ``stop`` with return ``-stop_loss``; a row hitting both counts
    as profit.  No hit gives 0 / ``time`` with the actual return at the last
    row.  ``days_to_exit`` counts calendar days to the exit row.  Rows with
    fewer than ``time_barrier`` following rows get NULL everywhere.
    """
    H = cfg.time_barrier
    w = Window.partitionBy("ticker").orderBy("date")
    src = prices if benchmark is None else prices.where(F.col("ticker") != F.lit(benchmark))
    nxt = F.collect_list(F.struct("high", "low", "date")).over(w.rowsBetween(1, H))
    df = src.select("ticker", "date", F.col("adj_close").alias("entry"), nxt.alias("nxt"),
                    F.lead("adj_close", H).over(w).alias("p_end"), F.lead("date", H).over(w).alias("d_end"))
    up = F.col("entry") * F.lit(1.0 + cfg.profit_take)
    dn = F.col("entry") * F.lit(1.0 - cfg.stop_loss)
    df = df.select(
        "*",
        F.array_position(F.transform("nxt", lambda x: x["high"] >= up), True).alias("i_up"),
        F.array_position(F.transform("nxt", lambda x: x["low"] <= dn), True).alias("i_dn"),
    )
    full = F.size("nxt") == H
    profit = (F.col("i_up") > 0) & ((F.col("i_dn") == 0) | (F.col("i_up") <= F.col("i_dn")))
    stop = F.col("i_dn") > 0
    exit_at = F.when(profit, F.col("i_up")).when(stop, F.col("i_dn"))
    exit_date = F.when(exit_at.isNotNull(), F.element_at("nxt", exit_at.cast("int"))["date"]).otherwise(F.col("d_end"))
    return df.select(
        "ticker",
        "date",
        F.when(full, F.when(profit, 1).when(stop, -1).otherwise(0)).cast("int").alias("triple_barrier_label"),
        F.when(full, F.when(profit, "profit").when(stop, "stop").otherwise("time")).alias("triple_barrier_outcome"),
        F.when(full, F.when(profit, F.lit(cfg.profit_take)).when(stop, F.lit(-cfg.stop_loss))
               .otherwise(safe_div(F.col("p_end") - F.col("entry"), F.col("entry")))).alias("barrier_return"),
        F.when(full, F.datediff(exit_date, F.col("date"))).cast("int").alias("days_to_exit"),
    )


def label_distribution(training_rows: DataFrame, barriers: DataFrame) -> DataFrame:
    """Rows per target class, plus a NULL-label row counting non-null barrier labels.

    A zero barrier count means training must fall back to forward labels.
    """
    classes = training_rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    nb = barriers.agg(F.count("triple_barrier_label").alias("rows")).select(F.lit(None).cast("int").alias("label"), "rows")
    return classes.select(F.col("label").cast("int").alias("label"), "rows").unionByName(nb)
