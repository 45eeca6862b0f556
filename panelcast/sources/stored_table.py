"""Keyed tables that later runs merge into.

A table is a folder of data parts and a log of versions.  A merge reads and rewrites only the partitions that the
incoming rows touch, then adds one small version file that names the folder of every partition.  Readers follow the
newest version, so they see a merge whole or not at all, and never scan old deliveries.  A version also names the batch
that it merged: the same batch merged again, as after a restart, changes nothing.

One run writes to a table at a time.  Folders of older versions stay, so the table can be read as of any of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources import storage

Merge = Callable[[DataFrame, DataFrame], DataFrame]
_VERSION = "version long, batch string, part string, folder string"


class StoredTable:
    """A table under ``root`` whose rows are divided by the column ``part`` (a few hundred values at most)."""

    def __init__(self, spark: SparkSession, root: str, part: str = "year") -> None:
        self.spark, self.root, self.part = spark, root.rstrip("/"), part

    def _log(self) -> list:
        """Every version's folders: one row per version and partition."""
        try:
            return self.spark.read.schema(_VERSION).parquet(f"{self.root}/versions/*").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def versions(self) -> list[int]:
        return sorted({r["version"] for r in self._log()})

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table's rows, now or as of an earlier version; None before the first merge."""
        log = self._log()
        at = version or max((r["version"] for r in log), default=0)
        folders = [r["folder"] for r in log if r["version"] == at]
        return self._read(folders) if folders else None

    def merge(self, incoming: DataFrame, rule: Merge, batch: str | None = None) -> DataFrame | None:
        """Merge ``incoming`` by ``rule(stored, incoming)`` and return the table.

        ``rule`` must settle each key within its partition.  ``incoming`` is written first, so it is computed once.
        Without rows the table stays as it is.
        """
        log = self._log()
        if batch is not None and batch in {r["batch"] for r in log}:
            return self.read()
        run = uuid.uuid4().hex
        landed = storage.persist_and_reload(self.spark, incoming, f"{self.root}/landed/{run}")
        touched = [r[0] for r in landed.select(F.col(self.part).cast("string")).distinct().collect()]
        newest = max((r["version"] for r in log), default=0)
        folders = {r["part"]: r["folder"] for r in log if r["version"] == newest}
        if not touched:
            return self.read()
        old = [folders[p] for p in touched if p in folders]
        stored = self._read(old) if old else landed.limit(0)
        merged = rule(stored, landed).select(*landed.columns)
        by_part = merged.withColumn("__part", F.coalesce(F.col(self.part).cast("string"), F.lit("none")))
        storage.write_table(by_part.hint("rebalance", F.col("__part")), f"{self.root}/data/{run}", ["__part"])
        folders |= {p: f"{self.root}/data/{run}/__part={'none' if p is None else p}" for p in touched}
        rows = [(newest + 1, batch, p, folder) for p, folder in folders.items()]
        storage.write_table(self.spark.createDataFrame(rows, _VERSION).coalesce(1), f"{self.root}/versions/{newest + 1}")
        return self.read()
