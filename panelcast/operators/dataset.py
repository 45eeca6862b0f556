"""Training rows, walk-forward folds and as-of lookups.

Only scalars reach the driver here: the first and last label date (to lay
out fold bounds, bounded by years) and per-column non-null counts (bounded
by the feature catalogue).  Rows are tagged with their fold and split by
joining the tiny fold table, which holds a few rows per year of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import FoldConfig
from panelcast.functions import latest_per_key

KEYS = ["ticker", "date"]
SPLITS = ("train", "validation", "test")


def join_labels(features: DataFrame, labels: DataFrame, start: str | None, end: str | None,
                target: str = "forward", horizon: int = 63, same_rows: bool = False) -> DataFrame:
    """Features inner-joined with labels in an inclusive date range, with the target as ``label``.

    ``target="forward"`` uses ``label_horizon_{horizon}d``; ``"barrier"`` is 1
    when the barrier label is 1, 0 for another label and missing without one.  Rows with no target are dropped.  With ``same_rows``
    the label columns sit on the feature rows already (one DataFrame
    computed in one pass), so no join is planned.
    """
    if target == "barrier":
        target_col = (F.col("triple_barrier_label") == 1).cast("int").alias("label")
    else:
        target_col = F.col(f"label_horizon_{horizon}d").cast("int").alias("label")
    if same_rows:
        names = [c for c in features.columns if c not in KEYS]
        rows = labels.select(*KEYS, *names, target_col).where(F.col("label").isNotNull())
    else:
        lab = labels.select(*KEYS, target_col)
        rows = features.join(lab, KEYS, "inner").where(F.col("label").isNotNull())
    if start is not None:
        rows = rows.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        rows = rows.where(F.col("date") <= F.to_date(F.lit(end)))
    return rows


def populated_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The names of columns with at least one non-null value, from one aggregate pass."""
    if not names:
        return []
    counts = df.agg(*[F.count(F.col(n)).alias(n) for n in names]).first()
    return [n for n in names if counts[n] > 0]


def impute(rows: DataFrame, feature_names: list[str]) -> DataFrame:
    """Drop all-null feature columns, zero-fill the rest across the panel; names sorted."""
    keep = sorted(populated_columns(rows, feature_names))
    return rows.select(*KEYS, "label", *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) if n not in ("days_since_peak", "ma_cross_signal") else F.coalesce(F.col(n), F.lit(0)).alias(n) for n in keep])


def training_set(features: DataFrame, labels: DataFrame, feature_names: list[str], start: str | None = "2012-01-01",
                 end: str | None = "2026-12-31", target: str = "forward") -> DataFrame:
    return impute(join_labels(features, labels, start, end, target), feature_names)


def _add_years(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


def fold_bounds(first: dt.date, last: dt.date, cfg: FoldConfig = FoldConfig()) -> list[dict]:
    """Consecutive (train, validation, test) spans in calendar years while the test end fits."""
    out = []
    s = first
    while s < last:
        train_end = _add_years(s, cfg.train_years)
        val_end = _add_years(s, cfg.train_years + cfg.validation_years)
        test_end = _add_years(s, cfg.train_years + cfg.validation_years + cfg.test_years)
        if test_end > last:
            break
        window = f"{s.isoformat()}_{test_end.isoformat()}"
        spans = {"train": (s, train_end), "validation": (train_end, val_end), "test": (val_end, test_end)}
        for split in SPLITS:
            out.append({"window": window, "split": split, "start_date": s, "test_end": test_end,
                        "span_start": spans[split][0], "span_end": spans[split][1]})
        s = _add_years(s, cfg.step_years)
    return out


def fold_table(spark: SparkSession, rows: DataFrame, cfg: FoldConfig = FoldConfig()) -> DataFrame:
    """The fold layout from the label dates of ``rows`` (one small row per fold and split)."""
    lo, hi = rows.agg(F.min("date"), F.max("date")).first()
    schema = "window string, split string, start_date date, test_end date, span_start date, span_end date"
    if lo is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(fold_bounds(lo, hi, cfg), schema)


def in_span(split: Column, start: Column, end: Column, purge: bool = False) -> Column:
    """Whether a row's date lies in the inclusive span of a split.

    With ``purge`` a boundary day belongs to the later split only, and training and validation rows must also have
    their ``label_end``, the last price date that the label uses, before the next split starts.
    """
    inside = F.col("date").between(start, end)
    if purge:
        inside &= (split == "test") | ((F.col("date") < end) & (F.col("label_end") < end))
    return inside


def tag_folds(rows: DataFrame, folds: DataFrame, purge: bool = False) -> DataFrame:
    """Rows tagged with every (window, split) whose span holds them.

    Without ``purge`` a boundary day falls in two splits.  The fold table holds a few rows per
    year of history, so it is broadcast and the range test runs map-side.
    """
    return rows.join(F.broadcast(folds), in_span(F.col("split"), F.col("span_start"), F.col("span_end"), purge), "inner")


def walk_forward_folds(spark: SparkSession, rows: DataFrame, cfg: FoldConfig = FoldConfig()) -> DataFrame:
    """One row per (window, split) with its span and row count; folds with an empty split are skipped."""
    folds = fold_table(spark, rows, cfg)
    counts = tag_folds(rows.select("date"), folds).groupBy("window", "split").agg(F.count(F.lit(1)).alias("n_samples"))
    out = folds.join(counts, ["window", "split"], "left").fillna(0, ["n_samples"])
    full = out.groupBy("window").agg(F.min("n_samples").alias("m")).where(F.col("m") > 0).select("window")
    return out.join(full, "window", "left_semi").select(
        "window", "split", "start_date", "test_end", "span_start", "span_end", F.col("n_samples").cast("long")
    )


def common_features(tagged: DataFrame, feature_names: list[str]) -> DataFrame:
    """(window, feature) for features with a non-null value in each of the fold's three splits."""
    counts = tagged.groupBy("window", "split").agg(*[F.count(F.col(n)).alias(n) for n in feature_names])
    stacked = counts.select(
        "window", "split",
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("n")) for n in feature_names])).alias("s"),
    ).select("window", "split", "s.feature", "s.n")
    present = stacked.where(F.col("n") > 0).groupBy("window", "feature").agg(F.countDistinct("split").alias("k"))
    return present.where(F.col("k") == len(SPLITS)).select("window", "feature")


def fold_matrices(spark: SparkSession, rows: DataFrame, feature_names: list[str], cfg: FoldConfig = FoldConfig()):
    """Per fold and split, the rows in its span with the fold's common features zero-filled.

    Returns ``(matrix, kept)``: ``matrix`` has ``window, split, ticker, date,
    label, n_features, features`` (an array in sorted feature-name order) and
    ``kept`` maps each window to its sorted feature names.
    """
    folds = walk_forward_folds(spark, rows, cfg).select("window", "split", "span_start", "span_end")
    tagged = tag_folds(rows, folds)
    common = common_features(tagged, feature_names)
    kept: dict[str, list[str]] = {}
    for r in common.collect():
        kept.setdefault(r["window"], []).append(r["feature"])
    kept = {k: sorted(v) for k, v in kept.items()}
    windows = [w for w in sorted(kept)]
    if not windows:
        empty = tagged.select("window", "split", "ticker", "date", "label").limit(0)
        return empty.withColumn("n_features", F.lit(0)).withColumn("features", F.array().cast("array<double>")), kept
    vec = None
    for w in windows:
        arr = F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in kept[w]])
        vec = F.when(F.col("window") == w, arr) if vec is None else vec.when(F.col("window") == w, arr)
    mat = tagged.where(F.col("window").isin(windows)).select(
        "window", "split", "ticker", "date", F.col("label").cast("int").alias("label"), vec.alias("features")
    )
    return mat.withColumn("n_features", F.size("features").cast("int")), kept


def latest_price(prices: DataFrame, as_of: str) -> DataFrame:
    """Each ticker's latest price date on or before ``as_of`` and its adjusted close (NULL when 0)."""
    rows = prices.where(F.col("date") <= F.to_date(F.lit(as_of)))
    out = latest_per_key(rows, ["ticker"], "date", ["adj_close"])
    return out.select("ticker", F.col("date").alias("price_date"),
                      F.when(F.col("adj_close") != 0, F.col("adj_close")).alias("current_price"))


def features_as_of(matrix: DataFrame, as_of: str, feature_names: list[str]) -> DataFrame:
    """Each ticker's latest row with a price on or before ``as_of``, zero-filled, columns in name order."""
    names = sorted(feature_names)
    rows = matrix.where((F.col("has_price") == 1) & (F.col("date") <= F.to_date(F.lit(as_of))))
    out = latest_per_key(rows, ["ticker"], "date", names)
    return out.select("ticker", "date", *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in names])
