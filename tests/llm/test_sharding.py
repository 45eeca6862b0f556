"""Placement in shards: shares by weight, what moves when the layout changes, and gapless numbers."""

from collections import Counter

from pyspark.sql import functions as F

from panelcast.llm.sharding import assign_shards, even_layout, number_rows, with_new_shard, write_shards
from panelcast.sources.storage import new_run_root


def placed(spark, layout, rows=20_000):
    return {r.id: r.shard for r in assign_shards(spark.range(rows), "id", layout).collect()}


def test_shares_follow_weights(spark):
    counts = Counter(placed(spark, [[[1.0, 3.0]], [[2.0], [2.0]]]).values())
    assert [round(counts[s] / 20_000 * 8) for s in range(4)] == [1, 3, 2, 2]


def test_a_new_shard_only_takes(spark):
    old, new = placed(spark, even_layout()), placed(spark, with_new_shard(even_layout()))
    moved = {i for i in old if old[i] != new[i]}
    assert {new[i] for i in moved} == {24} and 600 < len(moved) < 1000
    assert set(old.values()) == set(range(24))


def test_a_changed_weight_moves_keys_of_its_subtree_only(spark):
    before, after = placed(spark, [[[1.0, 1.0]], [[1.0, 1.0], [1.0, 1.0]]]), placed(spark, [[[1.0, 2.0]], [[1.0, 1.0], [1.0, 1.0]]])
    assert all(after[i] in (0, 1) for i in before if before[i] != after[i])


def test_numbers_are_gapless_with_repeated_and_missing_keys(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.col("id") % 500).alias("key"), "id")
    numbered = number_rows(assign_shards(rows, "key", even_layout()), "shard", "key").collect()
    by_shard = {}
    for r in numbered:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert len(numbered) == 3000 and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert len({r.shard for r in numbered if r.key is None}) == 1
    assert number_rows(assign_shards(rows.limit(0), "key", even_layout()), "shard", "key").count() == 0


def test_written_shards_hold_all_rows(spark):
    path = new_run_root(spark, "test_shards") + "/shards"
    write_shards(assign_shards(spark.range(500), "id", even_layout()), path)
    assert {r.id: r.shard for r in spark.read.parquet(path).collect()} == placed(spark, even_layout(), 500)
