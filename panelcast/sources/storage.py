"""Where stored tables live, and how they are written and read back.

Stored tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same place Spark keeps RDD checkpoints), so
every executor can read what another wrote and a lost executor never takes a
table with it.  Writing a table and reading it back is also how long plans
cut their lineage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared work folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the RDD checkpoint folder set on the context; with neither
    set there is no folder every executor can reach, so the job stops.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: stored tables need a folder shared by all executors")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/panelcast/{name}/{uuid.uuid4().hex}"


def run_root(spark: SparkSession, name: str, run_id: str) -> str:
    """A stable folder for a named run, so a restarted run finds its earlier stages."""
    return f"{shared_root(spark)}/panelcast/{name}/{run_id}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.format("text").load(path + "/_SUCCESS")
    except AnalysisException:
        return False
    return True


def stage(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed table is already there, then read the table.

    A run restarted after a stop finds the stages it already committed and
    skips them; a stage that stopped half-way has no ``_SUCCESS`` marker and
    is rewritten from scratch (overwrite mode replaces the partial files).
    """
    if not table_exists(spark, path):
        write_table(df, path, partition_by)
    return read_table(spark, path)


def persist_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the table read back, which cuts the plan's lineage."""
    write_table(df, path, partition_by)
    return read_table(spark, path)
