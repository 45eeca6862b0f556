"""Headline sentiment: scoring, the daily sentiment table and the 21 media features.

Scored articles carry ``pos``, ``neg`` and ``neu`` probabilities.  The daily
table aggregates them per ``(ticker, date)`` (days without news have no row);
its windows count news days of a ticker, never calendar days.  The daily
aggregate is combined map-side, so a heavily covered ticker does not load one
task with its raw articles; its daily rows are bounded by the calendar.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql import functions as F

from panelcast.config import MediaConfig
from panelcast.functions import diff, flag, roll

log = logging.getLogger(__name__)

NEUTRAL_SCORES = (0.33, 0.33, 0.34)

MEDIA_FEATURES = [
    "n_articles", "mean_pos", "mean_neg", "mean_neu", "mean_net",
    "sentiment_change_5d", "sentiment_change_20d", "coverage_zscore", "volume_spike",
    "sentiment_ma_5d", "sentiment_std_5d", "article_count_ma_5d",
    "sentiment_ma_20d", "sentiment_std_20d", "article_count_ma_20d",
    "sentiment_momentum_5d", "sentiment_momentum_20d",
    "pos_ratio", "neg_ratio", "coverage_spike", "coverage_drop",
]


def _score_alone(scorer, title: str) -> tuple[float, float, float]:
    """The scores of one title of a chunk that failed; neutral if it is the one that fails."""
    try:
        return scorer([title])[0]
    except Exception:
        log.exception("a headline could not be scored and counts as neutral")
        return NEUTRAL_SCORES


def score_headlines(articles: DataFrame, make_scorer: Callable[[], Callable[[list[str]], list[tuple]]], batch_size: int = 32) -> DataFrame:
    """Distributed batch inference of (pos, neg, neu) per headline.

    ``make_scorer`` is called once per Python worker task and returns a
    function from a list of texts to a list of ``(pos, neg, neu)`` triples.
    Rows travel to Python in Arrow batches (``mapInPandas``) and come back
    with their scores beside them, so no join or shuffle follows.  Empty or
    blank titles, and any title the scorer fails on alone, get the neutral triple.
    """
    out_schema = StructType([*articles.schema.fields, *[StructField(c, DoubleType()) for c in ("pos", "neg", "neu")]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = make_scorer()
        for pdf in batches:
            titles = pdf["title"].fillna("").astype(str)
            scores = [NEUTRAL_SCORES] * len(pdf)
            idx = [i for i, t in enumerate(titles) if t.strip()]
            for start in range(0, len(idx), batch_size):
                chunk = idx[start:start + batch_size]
                try:
                    out = scorer([titles.iloc[i] for i in chunk])
                except Exception:
                    out = [_score_alone(scorer, titles.iloc[i]) for i in chunk]
                for i, sc in zip(chunk, out):
                    scores[i] = tuple(float(v) for v in sc)
            yield pdf.assign(pos=[sc[0] for sc in scores], neg=[sc[1] for sc in scores], neu=[sc[2] for sc in scores])

    return articles.mapInPandas(run, out_schema)


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Per ticker and news day: article count and mean scores; repeated hits count each time."""
    agg = scored.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("pos").alias("mean_pos"),
        F.avg("neg").alias("mean_neg"),
        F.avg("neu").alias("mean_neu"),
    )
    return agg.withColumn("mean_net", F.col("mean_pos") - F.col("mean_neg"))


def sentiment_table(daily: DataFrame, cfg: MediaConfig = MediaConfig()) -> DataFrame:
    """The stored daily sentiment table: daily means with net changes and the coverage z-score."""
    w = Window.partitionBy("ticker").orderBy("date")
    frame = w.rowsBetween(1 - cfg.coverage_window, 0)
    n = F.col("n_articles")
    z = (n - F.avg(n).over(frame)) / (F.stddev_samp(n).over(frame) + F.lit(1e-6))
    cols = [diff("mean_net", k, w).alias(f"sentiment_change_{k}d") for k in cfg.windows]
    return daily.select(
        "ticker", "date", "n_articles", "mean_pos", "mean_neg", "mean_neu", "mean_net",
        *cols, z.alias("coverage_zscore"), z.alias("volume_spike"),
    )


def sentiment_change(daily: DataFrame, cfg: MediaConfig = MediaConfig()) -> DataFrame:
    return sentiment_table(daily, cfg).select("ticker", "date", *[f"sentiment_change_{k}d" for k in cfg.windows])


def coverage_zscore(daily: DataFrame, cfg: MediaConfig = MediaConfig()) -> DataFrame:
    return sentiment_table(daily, cfg).select("ticker", "date", "coverage_zscore", "volume_spike")


def ratio_columns() -> list:
    denom = F.col("mean_pos") + F.col("mean_neg") + F.lit(1e-6)
    return [(F.col("mean_pos") / denom).alias("pos_ratio"), (F.col("mean_neg") / denom).alias("neg_ratio")]


def coverage_flag_columns(cfg: MediaConfig = MediaConfig()) -> list:
    z = F.col("coverage_zscore")
    return [flag(z > cfg.spike_z).alias("coverage_spike"), flag(z < -cfg.spike_z).alias("coverage_drop")]


def sentiment_ratios(daily: DataFrame) -> DataFrame:
    return daily.select("ticker", "date", *ratio_columns())


def coverage_flags(zscores: DataFrame, cfg: MediaConfig = MediaConfig()) -> DataFrame:
    return zscores.select("ticker", "date", *coverage_flag_columns(cfg))


def media_features(table: DataFrame, cfg: MediaConfig = MediaConfig()) -> DataFrame:
    """The 21 media features per ticker and news day from the daily sentiment table."""
    w = Window.partitionBy("ticker").orderBy("date")
    rolls = []
    for k in cfg.windows:
        rolls += [
            roll(F.avg, "mean_net", k, w).alias(f"sentiment_ma_{k}d"),
            roll(F.stddev_samp, "mean_net", k, w).alias(f"sentiment_std_{k}d"),
            roll(F.avg, "n_articles", k, w).alias(f"article_count_ma_{k}d"),
        ]
    moms = [F.col(f"sentiment_change_{k}d").alias(f"sentiment_momentum_{k}d") for k in cfg.windows]
    out = table.select("*", *rolls, *moms, *ratio_columns(), *coverage_flag_columns(cfg))
    return out.select("ticker", "date", *MEDIA_FEATURES)
