"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.storage import persist_and_reload


def _hook(pairs: DataFrame) -> DataFrame:
    """Link each node and all its listed neighbours to the smallest of them."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    joined = pairs.join(least, "u")
    return joined.select(F.explode(F.array(F.struct(F.col("v").alias("a"), "m"), F.struct(F.col("u").alias("a"), "m"))).alias("e"))


def _distinct_links(hooked: DataFrame) -> DataFrame:
    return hooked.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame, root: str) -> DataFrame:
    """``node, component``: for every node of ``links`` (columns ``a, b``) the smallest node reachable from it.

    Large-star and small-star steps alternate until every node hangs directly on its component's smallest node,
    which takes a number of rounds that grows with the logarithm of the component size.  Each round combines
    map-side and writes its links under ``root``.  Nodes without links, and an empty table, give no rows.
    """
    spark = links.sparkSession
    links = links.select("a", "b").where("a != b")
    seen, turn = None, 0
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        links = persist_and_reload(spark, _distinct_links(_hook(large)), f"{root}/links_{turn}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, turn = state, turn + 1
