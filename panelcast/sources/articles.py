"""News search hits -> the article table.

Publication times arrive in four textual forms, all UTC:
``YYYYMMDDTHHMMSSZ``, ``YYYY-MM-DDTHH:MM:SSZ``, ``YYYY-MM-DD HH:MM:SS`` and
``YYYY-MM-DD`` (midnight).  Each is parsed with an explicit zone, so the
instant never depends on the session time zone; the market date is the UTC
calendar date.  Rows whose time cannot be parsed are quarantined.

The article table is append-only: a rerun of a search lands the same hit
again under a new ``article_id``, and both copies are kept unless the
optional de-duplication on ``(ticker, url)`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARTICLE_COLUMNS = [
    "article_id", "ticker", "datetime", "date", "title", "url", "source", "language", "country", "extra_fields",
]

# The accepted publication-time forms: (full-text pattern, parse pattern applied after a UTC suffix is ensured).
_SEEN_AT_FORMS = [
    (r"^\d{8}T\d{6}Z$", "yyyyMMdd'T'HHmmssX"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ssX"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ssX"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd HH:mm:ssX"),
]


def seen_at_instant(c: str | Column = "seen_at") -> Column:
    """The UTC instant of a publication-time text, NULL when it matches none of the accepted forms."""
    s = F.col(c) if isinstance(c, str) else c
    out = None
    for regex, pattern in _SEEN_AT_FORMS:
        text = s
        if not regex.endswith("Z$"):
            text = F.concat(s, F.lit(" 00:00:00Z")) if regex == r"^\d{4}-\d{2}-\d{2}$" else F.concat(s, F.lit("Z"))
        parsed = F.try_to_timestamp(text, F.lit(pattern))
        out = F.when(s.rlike(regex), parsed) if out is None else out.when(s.rlike(regex), parsed)
    return out


def seen_at_date(c: str | Column = "seen_at") -> Column:
    """The UTC calendar date written in a publication-time text (NULL when unparseable)."""
    s = F.col(c) if isinstance(c, str) else c
    compact = F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd")
    dashed = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    return F.when(seen_at_instant(s).isNull(), F.lit(None).cast("date")).when(
        s.rlike(r"^\d{8}T"), compact
    ).otherwise(dashed)


def parse_articles(raw: DataFrame) -> DataFrame:
    """Landed hits with ``datetime`` and ``date`` parsed, plus ``fetched_at``; unparseable rows have NULL time."""
    return raw.select(
        "article_id",
        F.col("query_ticker").alias("ticker"),
        seen_at_instant("seen_at").alias("datetime"),
        seen_at_date("seen_at").alias("date"),
        "title",
        "url",
        F.col("source_domain").alias("source"),
        "language",
        F.col("source_country").alias("country"),
        F.coalesce(F.col("extra"), F.create_map().cast("map<string,string>")).alias("extra_fields"),
        "fetched_at",
    )


def quarantined_articles(raw: DataFrame) -> DataFrame:
    return raw.where(seen_at_instant("seen_at").isNull())


def ingest_articles(raw: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """The article table: one row per landed hit with a parseable publication time."""
    parsed = parse_articles(raw).where(F.col("datetime").isNotNull())
    cols = ARTICLE_COLUMNS + (["fetched_at"] if keep_fetched_at else [])
    return parsed.select(*cols)


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One row per (ticker, url): the earliest landing, ties broken by the smallest ``article_id``.

    ``articles`` must carry ``fetched_at``.  ``min_by`` over the ordering key
    ``(fetched_at, article_id)`` is combined map-side, so a heavily covered
    ticker never sends all its hits to one task.
    """
    rest = [c for c in articles.columns if c not in ("ticker", "url")]
    first = F.min_by(F.struct(*rest), F.struct("fetched_at", "article_id")).alias("m")
    out = articles.groupBy("ticker", "url").agg(first)
    return out.select(
        F.col("m.article_id").alias("article_id"), "ticker", "url",
        *[F.col("m." + c).alias(c) for c in rest if c != "article_id"],
    )


def append_articles(stored: DataFrame, batch: DataFrame, skip_known_urls: bool = False) -> DataFrame:
    """Stored rows plus the batch; optionally skip batch rows whose (ticker, url) is already stored."""
    if skip_known_urls:
        batch = batch.join(stored.select("ticker", "url").distinct(), ["ticker", "url"], "left_anti")
    return stored.unionByName(batch)


def scorable_articles(articles: DataFrame, ticker: str | None = None) -> DataFrame:
    """Articles eligible for sentiment scoring: a non-null title (blank titles are kept)."""
    out = articles.where(F.col("title").isNotNull())
    if ticker is not None:
        out = out.where(F.col("ticker") == F.lit(ticker))
    return out
