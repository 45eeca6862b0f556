"""Chat formatting: drop logged snapshots that a longer conversation continues, then render the rest.

Chat services often log a conversation anew after each turn.  A rolling hash over
the turns so far identifies every prefix of a conversation; one whose last hash is
a proper prefix of another is a snapshot, and an anti-join removes it.

Long conversations are handled in stretches of turn numbers: hashes are rolled
within a stretch and combined with those of the stretches before it, and each
stretch is rendered as a row of its own, so no conversation has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.storage import new_run_root, persist_and_reload

STRETCH_TURNS = 256
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def _hashed_turns(chats: DataFrame) -> DataFrame:
    """Each distinct turn with two independent hashes of its number, role and text."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashes = [F.xxhash64(F.lit(seed), "turn", *said).alias(name) for seed, name in ((1, "h"), (2, "g"))]
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(-1)).alias("part")
    return chats.where("conv_id is not null").select("conv_id", stretch, "turn", *hashes).distinct()


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """The ``conv_id`` of every conversation that no other one continues; of identical ones, the smallest.

    Conversations are rows of ``conv_id, turn, role, text`` in turn order.
    """
    spark = chats.sparkSession
    turns = persist_and_reload(spark, _hashed_turns(chats), new_run_root(spark, "chats") + "/turns")
    rolled = lambda c, window: F.coalesce(F.bit_xor(c).over(window), F.lit(0).cast("long"))
    parts = turns.groupBy("conv_id", "part").agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"), F.count("*").alias("n"))
    whole = parts.groupBy("conv_id").agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"), F.sum("n").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "conv_id", "part", rolled("h", earlier).alias("h0"), rolled("g", earlier).alias("g0"),
        F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("part"))).alias("from_last"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "h").rowsBetween(Window.unboundedPreceding, 0)
    left = F.lead(F.lit(1)).over(Window.partitionBy("conv_id", "part").orderBy("turn", "h"))
    prefixes = turns.select("conv_id", "part", rolled("h", so_far).alias("h1"), rolled("g", so_far).alias("g1"), left.alias("left"))
    prefixes = prefixes.join(before, ["conv_id", "part"]).where("left is not null or from_last > 1")
    prefixes = prefixes.select(F.col("h1").bitwiseXOR(F.col("h0")).alias("h"), F.col("g1").bitwiseXOR(F.col("g0")).alias("g")).distinct()
    return whole.groupBy("h", "g").agg(F.min("conv_id").alias("conv_id")).join(prefixes, ["h", "g"], "left_anti").select("conv_id")


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(turns), lambda t: t["said"]), "")


def format_chats(chats: DataFrame) -> DataFrame:
    """Render every maximal conversation: ``conv_id, part, n_turns, text``.

    ``text`` holds the turns in order, each with its role between chat markers.  A conversation has one row for every
    256 turn numbers that it uses; ``part`` orders them.  Exactly repeated turns count once; different turns with the same
    number are all kept.  A NULL turn number comes first, a NULL role or text is written as empty, and rows without a
    ``conv_id`` belong to no conversation and are left out.  Other columns are ignored.
    """
    chats = chats.select("conv_id", "turn", "role", "text")
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = chats.join(maximal_conversations(chats), "conv_id", "left_semi").select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(-1)).alias("part"),
        F.struct("turn", F.xxhash64(F.lit(1), "turn", *said).alias("h"), F.format_string(TURN_FORMAT, *said).alias("said")).alias("t"),
    )
    parts = turns.groupBy("conv_id", "part").agg(F.collect_set("t").alias("turns"))
    return parts.select("conv_id", "part", F.size("turns").alias("n_turns"), _rendered(F.col("turns")).alias("text"))
