"""Placement of rows into weighted shards by a hierarchical hash tree.

A layout is a tree of regions, racks and shards with a weight for every shard.
A key descends the tree: at each level every child makes a hash draw of the key
that is scaled by the child's weight, and the smallest draw wins.  A child's draw
depends on nothing but the key, the child and its weight, so a changed weight
moves keys only into or out of the subtree that holds it.  A shard added as a
region of its own takes keys from everywhere and moves none between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Layout = list[list[list[float]]]

#: Rows of a shard are numbered in this many slices side by side, so no shard has to fit in one task.
SLICES = 1024


def even_layout(regions: int = 3, racks: int = 2, shards: int = 4) -> Layout:
    """Equal weights: ``regions * racks * shards`` shards."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_new_shard(layout: Layout, weight: float = 1.0) -> Layout:
    """The layout with one more shard, numbered last, in a region of its own."""
    return [*layout, [[weight]]]


def _literal(values: list) -> Column:
    return F.array(*[_literal(v) if isinstance(v, list) else F.lit(v) for v in values])


def _draw(key: Column, level: str, parents: list[Column], weights: Column) -> Column:
    """The index of the child whose weighted draw is smallest."""
    def draw(weight: Column, child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), *parents, child), 11) + F.lit(1)) / F.lit(2.0**53 + 1)
        return F.struct((-F.log(unit) / weight).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(weights, draw))["child"]


def assign_shards(df: DataFrame, key_col: str, layout: Layout, shard_col: str = "shard") -> DataFrame:
    """``df`` with the shard number of each row, which only the key and the layout decide.

    Equal keys share a shard and so do NULL keys.  Weights must be positive.
    """
    region_weights = [sum(sum(rack) for rack in region) for region in layout]
    rack_weights = [[sum(rack) for rack in region] for region in layout]
    first, firsts = 0, []
    for region in layout:
        firsts.append([])
        for rack in region:
            firsts[-1].append(first)
            first += len(rack)
    at = lambda table, *path: at(table[path[0]], *path[1:]) if path else table
    key = F.col(key_col)
    placed = df.withColumn("__region", _draw(key, "region", [], _literal(region_weights)))
    region = F.col("__region")
    placed = placed.withColumn("__rack", _draw(key, "rack", [region], at(_literal(rack_weights), region)))
    rack = F.col("__rack")
    leaf = _draw(key, "shard", [region, rack], at(_literal(layout), region, rack))
    return placed.withColumn(shard_col, (at(_literal(firsts), region, rack) + leaf).cast("int")).drop("__region", "__rack")


def number_rows(df: DataFrame, shard_col: str, order_col: str, slot_col: str = "slot") -> DataFrame:
    """``df`` with a gapless row number from 0 within each shard.

    A shard's rows are dealt to slices by a hash of ``order_col`` and numbered
    inside each slice; the counts of the slices before it are then added.
    """
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(order_col), F.lit(SLICES)))
    counts = sliced.groupBy(shard_col, "__slice").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard_col).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard_col, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(shard_col, "__slice").orderBy(order_col)
    numbered = sliced.withColumn("__row", F.row_number().over(within)).join(offsets, [shard_col, "__slice"])
    return numbered.withColumn(slot_col, F.col("__before") + F.col("__row") - 1).drop("__slice", "__row", "__before")


def write_shards(df: DataFrame, path: str, shard_col: str = "shard", files_per_shard: int = 8) -> None:
    """Write one folder per shard; each shard is dealt over several files so that no task writes a whole one."""
    spread = F.pmod(F.xxhash64(*[c for c, kind in df.dtypes if not kind.startswith("map")]), F.lit(files_per_shard))
    df.repartition(shard_col, spread).write.partitionBy(shard_col).parquet(path)
