"""Feature selection: ANOVA F, binned mutual information, importances and their union.

Every pass over the rows covers all features at once and is combined in each
task before it is shuffled, so no row is made per feature; only per-feature
statistics (bounded by the feature catalogue) are reshaped and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.decisions import top_importances


def _rank(df: DataFrame, score: str, k: int | None) -> DataFrame:
    w = Window.orderBy(F.col(score).desc_nulls_last(), "feature")
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def anova_scores(rows: DataFrame, names: list[str]) -> DataFrame:
    """One-way ANOVA F of each feature against the label classes; constant features give NULL."""
    # One wide aggregate by class computes every feature's count, mean and variance in a single pass
    # (no row per feature and input row); only its few rows are reshaped to one row per feature.
    aggs = []
    for n in names:
        x = F.col(n).cast("double")
        aggs += [F.count(x).alias(f"{n}__n"), F.avg(x).alias(f"{n}__m"), F.var_samp(x).alias(f"{n}__v")]
    by_class = rows.groupBy(F.col("label").cast("int").alias("label")).agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"{n}__n").alias("n_class"), F.col(f"{n}__m").alias("m"),
                 F.col(f"{n}__v").alias("v"))
        for n in names
    ])
    per_class = by_class.select("label", F.explode(cells).alias("c")).select(
        "c.feature", "label", "c.n_class", "c.m", "c.v"
    ).where(F.col("n_class") > 0)
    # Per-class statistics are bounded by features x classes, so the grand mean is a window over them.
    wf = Window.partitionBy("feature")
    total = F.sum("n_class").over(wf)
    j = per_class.select("*", total.alias("n_total"), (F.sum(F.col("n_class") * F.col("m")).over(wf) / total).alias("gm"))
    stats = j.groupBy("feature").agg(
        F.sum(F.col("n_class") * (F.col("m") - F.col("gm")) ** 2).alias("ssb"),
        F.sum(F.coalesce((F.col("n_class") - 1) * F.col("v"), F.lit(0.0))).alias("ssw"),
        F.count(F.lit(1)).alias("k"),
        F.first("n_total").alias("n_total"),
    )
    f = F.try_divide(F.col("ssb") / (F.col("k") - 1), F.col("ssw") / (F.col("n_total") - F.col("k")))
    return stats.select("feature", F.when(F.col("ssw") > 0, f).alias("f_score"))


def select_by_anova(rows: DataFrame, names: list[str], k: int = 10) -> DataFrame:
    return _rank(anova_scores(rows, names), "f_score", min(k, len(names)))


def _joint_counts(names: list[str], edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's rows per feature, label and bin, added up over its batches; ``label`` is the first column."""
    width = max(len(e) for e in edges) + 1
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        for n, ends in enumerate(edges):
            values = batch.column(n + 1).to_numpy(zero_copy_only=False)
            known = ~np.isnan(values)
            bins = np.searchsorted(ends, values[known], side="right")
            for label in np.unique(labels[known]):
                found = counts.setdefault(int(label), np.zeros((len(names), width), np.int64))
                found[n] += np.bincount(bins[labels[known] == label], minlength=width)
    for label, found in counts.items():
        feature, place = np.nonzero(found)
        columns = [pa.array(np.array(names, object)[feature], pa.string()), pa.array(np.full(len(place), label), pa.int32()), pa.array(place, pa.int32()), pa.array(found[feature, place])]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "label", "bin", "n"])


def mutual_info_scores(rows: DataFrame, names: list[str], bins: int = 10, rel_error: float = 1e-4) -> DataFrame:
    """Mutual information in nats between each feature's equal-frequency bin and the label.

    Bin edges are approximate deciles per feature (``percentile_approx``);
    a value's bin is the number of distinct edges at or below it.  Rows without a label don't count.
    """
    values = [F.nanvl(F.col(n).cast("double"), F.lit(None)).alias(n) for n in names]
    rows = rows.where(F.col("label").isNotNull()).select(F.col("label").cast("int").alias("label"), *values)
    # One pass finds the edges of all features (a few numbers each), a second one the joint counts.
    probs = [i / bins for i in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(n, probs, int(round(1.0 / rel_error))).alias(n) for n in names]).first()
    edges = [np.unique(np.array(found[n] or [], float)) for n in names]
    parts = rows.mapInArrow(lambda batches: _joint_counts(names, edges, batches), "feature string, label int, bin int, n long")
    joint = parts.groupBy("feature", "bin", "label").agg(F.sum("n").alias("n_joint"))
    wf = Window.partitionBy("feature")
    j = joint.select(
        "*",
        F.sum("n_joint").over(wf).alias("n_total"),
        F.sum("n_joint").over(Window.partitionBy("feature", "bin")).alias("n_bin"),
        F.sum("n_joint").over(Window.partitionBy("feature", "label")).alias("n_label"),
    )
    nj, nt = F.col("n_joint"), F.col("n_total")
    term = (nj / nt) * F.log((nj * nt) / (F.col("n_bin") * F.col("n_label")))
    return j.groupBy("feature").agg(F.sum(term).alias("mi"))


def select_by_mutual_info(rows: DataFrame, names: list[str], k: int = 10) -> DataFrame:
    return _rank(mutual_info_scores(rows, names), "mi", min(k, len(names)))


def select_by_importance(importances: DataFrame, k: int | None = 10, threshold: float = 0.01) -> DataFrame:
    """Top k by importance, or all at or above ``threshold`` when k is None; all kept when none exist."""
    return top_importances(importances, k, threshold).select("feature", "importance", "rank")


def combined_selection(by_importance: DataFrame, by_anova: DataFrame) -> DataFrame:
    """Distinct union of two selections, with flags telling which selection holds each name."""
    a = by_importance.select("feature", F.lit(True).alias("by_importance"))
    b = by_anova.select("feature", F.lit(True).alias("by_anova"))
    out = a.join(b, "feature", "full")
    return out.select(
        "feature",
        F.coalesce("by_importance", F.lit(False)).alias("by_importance"),
        F.coalesce("by_anova", F.lit(False)).alias("by_anova"),
    )
