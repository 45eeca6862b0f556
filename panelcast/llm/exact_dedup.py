"""Exact de-duplication by distributed radix partitioning on the texts' own bytes.

Documents are split by successive bytes, most significant first.  Each level
reads the next run of bytes of every group that is still open, counts the
rows per (group, bytes) and gives every surviving combination its own group.
A group is settled when it holds one row, or when its texts have ended: its
rows have then agreed on every byte, so they are equal without any digest.

The runs grow by a constant factor, so a text of any length is settled after a
handful of levels, and only rows that still share all bytes so far are carried
on.  Counts combine map-side and the groups are joined back with a merge join: their
number has no bound to broadcast them by, and Spark can split its partitions, so a
group that holds a large share of all rows never meets in one task.  Every level is a written table in the shared work folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.storage import new_run_root, persist_and_reload

BLANKS = b" \t\n\x0b\x0c\r"
FIRST_RUN = 32
RUN_GROWTH = 32


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: its id, the text's code points, and the text without blanks as bytes with its SHA-256."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            texts = [(t or "").encode() for t in part.column(1).to_pylist()]
            bare = [t.translate(None, BLANKS) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(bare, pa.binary()), pa.array([sha256(t).hexdigest() for t in bare])],
                names=["id", "n_chars", "rest", "text_sha256"],
            )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after every space, tab, line feed,
    vertical tab, form feed and carriage return is deleted; NULL counts as the
    empty text, and empty texts are equal to each other.  Of equal texts the row
    with the most code points stays, then the smallest id (a NULL id comes last),
    then any one of rows that agree in both.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "exact_dedup")
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_chars", T.IntegerType()),
        T.StructField("rest", T.BinaryType()), T.StructField("text_sha256", T.StringType()),
    ])
    slim = docs.select(F.col(id_col), F.col(text_col), F.coalesce(F.length(text_col), F.lit(0)))
    rows = slim.toDF("id", "text", "n_chars").mapInArrow(_squeeze, schema).withColumn("group", F.lit(0).cast("long"))
    levels, run = [], FIRST_RUN
    while True:
        level = len(levels)
        rows = rows.withColumn("run", F.substring("rest", 1, run))
        shared = rows.groupBy("group", "run").agg(F.count("*").alias("size")).where("size > 1")
        shared = shared.select("group", "run", "size", F.monotonically_increasing_id().alias("next"))
        shared = persist_and_reload(spark, shared, f"{root}/groups_{level}")
        split = rows.join(shared.hint("merge"), ["group", "run"], "left")
        is_open = F.col("next").isNotNull() & (F.octet_length("run") == run)
        split = split.select(
            "id", "n_chars", "text_sha256", F.col("next").alias("group"), F.coalesce("size", F.lit(1).cast("long")).alias("size"),
            is_open.alias("open"), F.when(is_open, F.substring("rest", run + 1, 2**31 - 1)).alias("rest"),
            (F.monotonically_increasing_id() if level == 0 else F.col("row")).alias("row"),
        )
        split = persist_and_reload(spark, split, f"{root}/level_{level}")
        levels.append(split.where("not open").drop("open", "rest").withColumn("level", F.lit(level)))
        rows = split.where("open").drop("open", "size")
        if rows.isEmpty():
            break
        run *= RUN_GROWTH
    return _choose(reduce(DataFrame.unionByName, levels), f"{root}/best").select(
        F.col("id").alias(id_col), F.col("keep_id"), F.col("size").alias("group_size"), F.col("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the one row of each group of equal texts that :func:`exact_duplicates` keeps, all columns as they were.

    Rows that share an id are told apart by their texts.  A row without an id stays if its text has no copy, or only
    copies without an id, of which one stays.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__id"), "text_sha256")
    bare = F.regexp_replace(F.coalesce(text_col, F.lit("")), "[\\x20\\x09-\\x0D]+", "")
    rows = docs.withColumn("__sha", F.sha2(bare.cast("binary"), 256))
    rows = rows.join(kept, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__sha") == F.col("text_sha256")), "left_semi")
    same = Window.partitionBy("__sha").orderBy(F.desc(F.length(text_col)))
    return rows.withColumn("__nth", F.row_number().over(same)).where("__nth = 1").select(*docs.columns)


def _choose(settled: DataFrame, path: str) -> DataFrame:
    """Name the row that stays in each settled group.

    The choice is written to ``path`` first: Spark splits a group that holds many rows only where both sides of the join are plain shuffles.
    """
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), "id", "row")
    groups = settled.where("size > 1")
    best = groups.groupBy("level", "group").agg(F.min(order).alias("best"))
    best = persist_and_reload(settled.sparkSession, best, path)
    named = groups.join(best.hint("merge"), ["level", "group"]).select(
        "id", F.col("best.id").alias("keep_id"), "size", (F.col("best.row") == F.col("row")).alias("kept"), "text_sha256"
    )
    alone = settled.where("size = 1").select("id", F.col("id").alias("keep_id"), "size", F.lit(True).alias("kept"), "text_sha256")
    return named.unionByName(alone)
