"""Jobs that look at the market beside the outlook: tickers that move together, and a headline model learnt from prices."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULTS
from panelcast.operators import headline_model as hm
from panelcast.operators import peers
from panelcast.operators.reactions import headline_reactions
from panelcast.plans import inputs, news_jobs
from panelcast.sources import storage
from panelcast.sources.prices import PRICES_SQL

#: Headlines whose reaction is over by then are learnt from; later ones test the model.
TRAIN_UNTIL = "2025-01-01"


def return_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ticker the ten others whose returns of the last year move most like its own, so that positions don't repeat one bet."""
    prices = storage.persist_and_reload(spark, inputs.prices(spark, data_dir), storage.new_run_root(spark, "return_peers") + "/prices")
    return peers.return_peers(prices, DEFAULTS.market.benchmark)


def labelled_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines with the class of the price reaction that followed, and whether they train or test a model."""
    titled = news_jobs.dedupe_articles(spark, data_dir).where(F.col("title").rlike(r"(?U)\S"))
    rows = headline_reactions(titled, inputs.prices(spark, data_dir), DEFAULTS.market.benchmark)
    cut = F.to_date(F.lit(TRAIN_UNTIL))
    split = F.when(F.col("end") < cut, "train").when(F.col("start") >= cut, "test")
    return rows.select("title", hm.reaction_class(F.col("reaction")).alias("label"), split.alias("split")).where("split is not null")


def train_headline_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn good and bad news from price reactions, save the model at ``model_path`` and report how it does per split.

    ``headline_model.headline_sentiment(PipelineModel.load(model_path), articles)`` then scores any articles, also as the
    scorer of the end-to-end runs.
    """
    root = storage.new_run_root(spark, "headline_model")
    rows = storage.persist_and_reload(spark, labelled_headlines(spark, data_dir), f"{root}/headlines", ["split"])
    path = model_path or f"{root}/model"
    hm.train_headline_model(rows.where("split = 'train'")).save(path)
    return hm.headline_report(PipelineModel.load(path), rows)


# ---- DuckDB statement of the same result, over views of the landed tables ------------------

RETURN_PEERS_SQL = f"""
WITH prices AS ({PRICES_SQL}),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS k
      FROM (SELECT date FROM prices WHERE ticker = 'IDXW' ORDER BY date DESC LIMIT 253)),
p AS (SELECT ticker, k, adj_close AS p FROM prices JOIN d USING (date) WHERE ticker <> 'IDXW' AND adj_close > 0),
r AS (SELECT a.ticker, a.k, a.p / b.p - 1 AS r FROM p a JOIN p b ON a.ticker = b.ticker AND a.k = b.k + 1),
c AS (SELECT a.ticker, b.ticker AS peer, corr(a.r, b.r) AS correlation, CAST(count(*) AS INTEGER) AS n_days
      FROM r a JOIN r b ON a.k = b.k AND a.ticker <> b.ticker
      GROUP BY a.ticker, b.ticker HAVING count(*) >= 126 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, CAST(rank AS INTEGER) AS rank, peer, correlation, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank FROM c
) WHERE rank <= 10
"""
