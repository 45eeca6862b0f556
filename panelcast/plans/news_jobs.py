"""Jobs over landed news hits: the article table, alias tagging, sentiment and the media family.

Sentiment scores come from a caller-supplied scorer (see
``panelcast.operators.sentiment.score_headlines``); the jobs that take a
``scored`` DataFrame work from any table of ``(article_id, ticker, date,
pos, neg, neu)`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULTS
from panelcast.functions import utc_timestamp
from panelcast.operators import sentiment as st
from panelcast.operators.assemble import assemble_features as assemble_wide
from panelcast.operators.assemble import attach_media as attach_media_rows
from panelcast.operators.dataset import features_as_of as as_of_rows
from panelcast.operators.macro_features import MACRO_FEATURES, macro_features
from panelcast.operators.market import feature_names as market_names
from panelcast.operators.market import market_features
from panelcast.operators.regime import detect_regimes
from panelcast.operators.tagging import tag_articles
from panelcast.plans import inputs
from panelcast.sources import articles as ar
from panelcast.sources import storage
from panelcast.sources.merges import upsert_replace
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.universe import UNIVERSE_MERGE_SQL
from panelcast.sources.universe import universe_merge as merge_universe

KEYS = ["ticker", "date"]


def ingest_articles(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Landed hits appended to the article table; unparseable times go to a quarantine table.

    Without ``table_path`` a fresh table is started under the shared folder.
    Appending the same batch twice doubles its rows, as reruns of a search do.
    """
    root = storage.new_run_root(spark, "articles")
    raw = inputs.landed(spark, data_dir, "raw_articles")
    storage.write_table(ar.quarantined_articles(raw), root + "/quarantine")
    path = table_path or root + "/articles"
    storage.write_table(ar.ingest_articles(raw), path, mode="append")
    return storage.read_table(spark, path).select(*ar.ARTICLE_COLUMNS)


DEDUPE_COLUMNS = ["article_id", "ticker", "url", "datetime", "date", "title", "fetched_at"]


def dedupe_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (ticker, url): the earliest landing, then the smallest article id."""
    return ar.dedupe_articles(inputs.articles(spark, data_dir, keep_fetched_at=True)).select(*DEDUPE_COLUMNS)


def tag_articles_by_alias(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Every (article, universe ticker) whose alias phrase appears in the headline as whole words."""
    return tag_articles(inputs.articles(spark, data_dir), inputs.landed(spark, data_dir, "universe"), start, end)


def universe_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested tickers the universe lacks, added with their symbol as sole alias; stored."""
    merged = merge_universe(inputs.landed(spark, data_dir, "universe"), inputs.landed(spark, data_dir, "watchlist_requests"))
    path = storage.new_run_root(spark, "universe") + "/universe"
    return storage.persist_and_reload(spark, merged, path)


def scorable_articles(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    out = ar.scorable_articles(inputs.articles(spark, data_dir), ticker)
    return out.select("article_id", "ticker", "date", "title")


def article_append(spark: SparkSession, data_dir: str, cutoff: str = "2022-01-01", skip_known_urls: bool = False) -> DataFrame:
    """Hits landed from ``cutoff`` on appended to the table of earlier hits, duplicates kept."""
    arts = inputs.articles(spark, data_dir, keep_fetched_at=True)
    before = F.col("fetched_at") < utc_timestamp(cutoff)
    out = ar.append_articles(arts.where(before), arts.where(~before), skip_known_urls)
    return out.select("article_id", "ticker", "url", "date")


def score_headlines(spark: SparkSession, data_dir: str, make_scorer: Callable, batch_size: int = 32) -> DataFrame:
    """(pos, neg, neu) per scorable headline from ``make_scorer``'s model, in Arrow batches on the executors."""
    arts = ar.scorable_articles(inputs.articles(spark, data_dir))
    scored = st.score_headlines(arts.select("article_id", "ticker", "date", "title"), make_scorer, batch_size)
    return scored.select("article_id", "ticker", "date", "pos", "neg", "neu")


def store_daily_sentiment(spark: SparkSession, scored: DataFrame, table: str | None = None) -> DataFrame:
    """The daily sentiment table from scored articles; stored.

    With the name of a ``table`` the days replace its rows of the same ticker and date, and the others stay.
    """
    days = st.sentiment_table(st.daily_sentiment(scored), DEFAULTS.media)
    root = storage.run_root(spark, "sentiment", table) if table else storage.new_run_root(spark, "sentiment")
    stored = StoredTable(spark, root).merge(days.withColumn("year", F.year("date")), lambda old, new: upsert_replace(old, new, KEYS))
    return days if stored is None else stored.drop("year")


def score_new_articles(spark: SparkSession, articles: DataFrame, make_scorer, table: str) -> DataFrame:
    """Scores for every article with a title: ``article_id, ticker, date, pos, neg, neu, score_origin``.

    Title scores are kept in the stored ``table``; only titles that it lacks go to the model, each once.  ``score_origin`` is ``default``
    for blank titles, ``stored`` where the table had the title before this run, else ``new``.
    """
    store = StoredTable(spark, storage.run_root(spark, "title_scores", table), part="slice")
    articles = ar.scorable_articles(articles).select("article_id", "ticker", "date", "title")
    blank = ~F.col("title").rlike(r"(?U)\S")
    before = store.read()
    titles = articles.where(~blank).select("title").distinct()
    fresh = titles if before is None else titles.join(before, "title", "left_anti")
    scored = st.score_headlines(fresh, make_scorer).withColumn("slice", F.pmod(F.xxhash64("title"), F.lit(64)).cast("int"))
    after = store.merge(scored, lambda old, new: upsert_replace(old, new, ["title"]))
    known = (scored if after is None else after).select("title", "pos", "neg", "neu")
    earlier = known.select("title").limit(0) if before is None else before.select("title")
    out = articles.join(known, "title", "left").join(earlier.withColumn("earlier", F.lit(True)), "title", "left")
    values = [F.when(blank, F.lit(v)).otherwise(F.col(c)).alias(c) for c, v in zip(("pos", "neg", "neu"), st.NEUTRAL_SCORES, strict=True)]
    origin = F.when(blank, "default").when(F.col("earlier"), "stored").otherwise("new")
    return out.select("article_id", "ticker", "date", *values, origin.alias("score_origin"))


def store_media_features(spark: SparkSession, sentiment: DataFrame) -> DataFrame:
    """The 21 media features per ticker and news day, stored as the media family table."""
    path = storage.new_run_root(spark, "media_features") + "/media"
    return storage.persist_and_reload(spark, st.media_features(sentiment, DEFAULTS.media), path)


def attach_media(spark: SparkSession, data_dir: str, media: DataFrame) -> DataFrame:
    """Market and media features in a full outer join (news-only days create rows)."""
    return attach_media_rows(inputs.market(spark, data_dir), media, DEFAULTS.market.benchmark)


def assemble_features(spark: SparkSession, data_dir: str, media: DataFrame) -> DataFrame:
    """The wide matrix from the four families, each stored on its own first, then written."""
    root = storage.new_run_root(spark, "features")
    # The price and macro tables feed two families each; they are resolved from the landed
    # deliveries once and read back, instead of once per family.
    prices = storage.persist_and_reload(spark, inputs.prices(spark, data_dir), root + "/prices")
    macro_table = storage.persist_and_reload(spark, inputs.macro(spark, data_dir), root + "/macro_table")
    market = storage.persist_and_reload(spark, market_features(prices, DEFAULTS.market), root + "/market")
    macro = storage.persist_and_reload(spark, macro_features(macro_table), root + "/macro")
    regimes = storage.persist_and_reload(
        spark, detect_regimes(prices, macro_table, DEFAULTS.market.benchmark), root + "/regimes")
    media = storage.persist_and_reload(spark, media, root + "/media")
    wide = assemble_wide(market, media, macro, regimes, DEFAULTS.market.benchmark)
    return storage.persist_and_reload(spark, wide, root + "/wide")


def matrix_feature_names(matrix: DataFrame) -> list[str]:
    """The feature columns of a wide matrix: everything but the keys and the price marker."""
    return [c for c in matrix.columns if c not in ("ticker", "date", "has_price")]


def features_as_of(matrix: DataFrame, as_of: str = "2025-06-30") -> DataFrame:
    """Each ticker's latest priced row on or before ``as_of``, zero-filled, features in name order."""
    return as_of_rows(matrix, as_of, matrix_feature_names(matrix))


ALL_FEATURES = sorted(set(market_names(DEFAULTS.market)) | set(st.MEDIA_FEATURES) | set(MACRO_FEATURES))


# ---- DuckDB statements of the same results, over views of the landed tables ----------------

# The article table: every landed hit whose seen_at parses in one of the four accepted forms (UTC).
ARTICLES_SQL = r"""
WITH p AS (
  SELECT *, CASE
    WHEN regexp_full_match(seen_at, '\d{8}T\d{6}Z') THEN try_strptime(seen_at, '%Y%m%dT%H%M%SZ')
    WHEN regexp_full_match(seen_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(seen_at, '%Y-%m-%dT%H:%M:%SZ')
    WHEN regexp_full_match(seen_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(seen_at, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(seen_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(seen_at, '%Y-%m-%d')
  END AS ts
  FROM raw_articles
)
SELECT article_id, query_ticker AS ticker, ts AS datetime, CAST(ts AS DATE) AS date, title, url,
       source_domain AS source, language, source_country AS country, fetched_at
FROM p WHERE ts IS NOT NULL
"""

INGEST_ARTICLES_SQL = f"""
SELECT article_id, ticker, datetime, date, title, url, source, language, country FROM ({ARTICLES_SQL})
"""

DEDUPE_ARTICLES_SQL = f"""
SELECT article_id, ticker, url, datetime, date, title, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, url ORDER BY fetched_at, article_id) AS rn FROM ({ARTICLES_SQL})
) WHERE rn = 1
"""

SCORABLE_ARTICLES_SQL = f"SELECT article_id, ticker, date, title FROM ({ARTICLES_SQL}) WHERE title IS NOT NULL"

# Stored rows plus the later batch, duplicates kept: every parsed row once.
ARTICLE_APPEND_SQL = f"SELECT article_id, ticker, url, date FROM ({ARTICLES_SQL})"

# Alias tagging: case-folded text with white-space runs collapsed; a match needs a non-letter,
# non-digit character or an end of text on both sides of the alias phrase.
TAG_ARTICLES_SQL = rf"""
WITH a AS (
  SELECT article_id, regexp_replace(replace(lower(title), 'ß', 'ss'), '[\s\p{{Z}}]+', ' ', 'g') AS text
  FROM ({ARTICLES_SQL}) WHERE title IS NOT NULL
), al AS (
  SELECT DISTINCT ticker, alias, trim(regexp_replace(replace(lower(alias), 'ß', 'ss'), '[\s\p{{Z}}]+', ' ', 'g')) AS norm
  FROM (SELECT ticker, unnest(aliases) AS alias FROM universe WHERE aliases IS NOT NULL)
  WHERE alias IS NOT NULL AND trim(alias) <> ''
), hits AS (
  SELECT a.article_id, al.ticker, al.alias FROM a JOIN al
    ON contains(a.text, al.norm) AND regexp_matches(a.text, '(^|[^\p{{L}}\p{{N}}])' || regexp_escape(al.norm) || '($|[^\p{{L}}\p{{N}}])')
)
SELECT article_id, ticker, arg_min(alias, (-length(alias), alias)) AS matched_alias
FROM hits GROUP BY article_id, ticker
"""
