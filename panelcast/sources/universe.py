"""The ticker universe: symbols with their search aliases, and user watchlist requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oracle of universe_merge for DuckDB over ``universe`` and ``watchlist_requests``.
UNIVERSE_MERGE_SQL = """
WITH req AS (
  SELECT DISTINCT upper(regexp_replace(requested_ticker, '^\\s+|\\s+$', '', 'g')) AS ticker
  FROM watchlist_requests
)
SELECT ticker, aliases, false AS added FROM universe
UNION ALL
SELECT ticker, [ticker] AS aliases, true AS added FROM req
WHERE ticker <> '' AND ticker NOT IN (SELECT ticker FROM universe)
"""


def normalise_symbol(c: str = "requested_ticker"):
    """Surrounding white space (spaces, tabs, newlines) removed and upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def universe_merge(universe: DataFrame, requests: DataFrame) -> DataFrame:
    """Every universe row plus each requested ticker it lacks, with the symbol as its sole alias.

    Running it again on its own output adds nothing.
    """
    known = universe.select("ticker", "aliases", F.lit(False).alias("added"))
    wanted = (
        requests.select(normalise_symbol().alias("ticker"))
        .where(F.col("ticker") != "")
        .distinct()
        .join(universe.select("ticker"), "ticker", "left_anti")
    )
    new = wanted.select("ticker", F.array(F.col("ticker")).alias("aliases"), F.lit(True).alias("added"))
    return known.unionByName(new)
