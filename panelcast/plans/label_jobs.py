"""Jobs that label each price day by what happened next, and store the label table.

The label table is keyed by ``(ticker, date)``.  Forward labels write it;
barrier labels patch their own columns into it and leave the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULTS
from panelcast.operators import labels as lb
from panelcast.operators.dataset import join_labels
from panelcast.plans import inputs
from panelcast.sources import storage
from panelcast.sources.merges import upsert_columns as patch_columns
from panelcast.sources.merges import upsert_replace
from panelcast.sources.prices import PRICES_SQL
from panelcast.sources.stored_table import StoredTable

KEYS = ["ticker", "date"]
BARRIER_COLUMNS = ["triple_barrier_label", "triple_barrier_outcome", "barrier_return", "days_to_exit"]


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward labels against the benchmark on the dates both trade (not stored)."""
    return lb.relative_forward_labels(inputs.prices(spark, data_dir), DEFAULTS.labels, DEFAULTS.market)


def barriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.barrier_labels(inputs.prices(spark, data_dir), DEFAULTS.labels, DEFAULTS.market.benchmark)


def make_forward_labels(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Whether each non-benchmark day's 63- and 84-row forward return beats the benchmark's; stored.

    With the name of a ``table`` the labels replace its rows of the same ticker and date, and the others stay.
    """
    root = storage.run_root(spark, "labels", table) if table else storage.new_run_root(spark, "labels")
    labels = forward_labels(spark, data_dir)
    stored = StoredTable(spark, root).merge(labels.withColumn("year", F.year("date")), lambda old, new: upsert_replace(old, new, KEYS))
    return labels if stored is None else stored.drop("year")


def make_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """First barrier hit in the next 63 rows, patched into the label table (other columns kept)."""
    root = storage.new_run_root(spark, "labels")
    stored = storage.persist_and_reload(spark, forward_labels(spark, data_dir), root + "/labels")
    bar = storage.persist_and_reload(spark, barriers(spark, data_dir), root + "/barriers")
    storage.write_table(patch_columns(stored, bar, KEYS, BARRIER_COLUMNS), root + "/labels_patched")
    return bar.select(*KEYS, *BARRIER_COLUMNS)


def relative_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = forward_labels(spark, data_dir)
    hs = DEFAULTS.labels.horizons
    return out.select(*KEYS, *[f"benchmark_return_{h}d" for h in hs], *[f"label_horizon_{h}d" for h in hs])


def forward_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute forward returns and whether each is positive, without a benchmark."""
    out = lb.forward_return_labels(inputs.prices(spark, data_dir), DEFAULTS.labels, DEFAULTS.market.benchmark)
    hs = DEFAULTS.labels.horizons
    return out.select(*KEYS, *[f"forward_return_{h}d" for h in hs], *[f"label_horizon_{h}d" for h in hs])


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barrier label and outcome patched into the forward label table."""
    patched = patch_columns(forward_labels(spark, data_dir), barriers(spark, data_dir), KEYS,
                            ["triple_barrier_label", "triple_barrier_outcome"])
    return patched.select(*KEYS, "label_horizon_63d", "forward_return_63d", "triple_barrier_label", "triple_barrier_outcome")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per forward label class, plus the count of non-null barrier labels (label NULL)."""
    rows = join_labels(inputs.market(spark, data_dir).select(*KEYS), forward_labels(spark, data_dir), "2012-01-01", "2026-12-31")
    return lb.label_distribution(rows, barriers(spark, data_dir)).select(F.col("label").cast("int"), F.col("rows").cast("long"))


# ---- DuckDB statements of the same results, over views of the landed tables ----------------

_PX = f"""
prices AS ({PRICES_SQL}),
px AS (SELECT ticker, date, high, low, adj_close AS p FROM prices WHERE ticker <> 'IDXW')"""


def _ahead(x: str, h: int) -> str:
    """(x h rows ahead - x) / x over the window ``w``; NULL without h following rows or for a zero x."""
    return f"CASE WHEN {x} <> 0 THEN (lead({x}, {h}) OVER w - {x}) / {x} END"


FORWARD_RETURN_LABELS_SQL = f"""
WITH {_PX},
f AS (SELECT ticker, date, {_ahead("p", 63)} AS forward_return_63d, {_ahead("p", 84)} AS forward_return_84d
      FROM px WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT *, CAST(forward_return_63d > 0 AS INTEGER) AS label_horizon_63d,
          CAST(forward_return_84d > 0 AS INTEGER) AS label_horizon_84d
FROM f
"""

FORWARD_LABELS_SQL = f"""
WITH {_PX},
bench AS (SELECT date, adj_close AS b FROM prices WHERE ticker = 'IDXW'),
j AS (SELECT px.ticker, px.date, px.p, bench.b FROM px JOIN bench USING (date)),
f AS (SELECT ticker, date, {_ahead("p", 63)} AS forward_return_63d, {_ahead("p", 84)} AS forward_return_84d,
             {_ahead("b", 63)} AS benchmark_return_63d, {_ahead("b", 84)} AS benchmark_return_84d
      FROM j WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT *, CAST(forward_return_63d > benchmark_return_63d AS INTEGER) AS label_horizon_63d,
          CAST(forward_return_84d > benchmark_return_84d AS INTEGER) AS label_horizon_84d
FROM f
"""

RELATIVE_RETURN_LABELS_SQL = f"""
SELECT ticker, date, benchmark_return_63d, benchmark_return_84d, label_horizon_63d, label_horizon_84d
FROM ({FORWARD_LABELS_SQL})
"""

BARRIER_LABELS_SQL = f"""
WITH {_PX},
n AS (SELECT ticker, date, p,
             list(high) OVER f AS hs, list(low) OVER f AS ls, list(date) OVER f AS ds,
             lead(p, 63) OVER w AS p_end, lead(date, 63) OVER w AS d_end
      FROM px WINDOW w AS (PARTITION BY ticker ORDER BY date),
                     f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 63 FOLLOWING)),
h AS (SELECT *, coalesce(list_position(list_transform(hs, lambda x: x >= p * 1.05), true), 0) AS i_up,
                coalesce(list_position(list_transform(ls, lambda x: x <= p * 0.97), true), 0) AS i_dn,
                len(hs) = 63 AS full_ FROM n),
o AS (SELECT *, i_up > 0 AND (i_dn = 0 OR i_up <= i_dn) AS profit, i_dn > 0 AS stop FROM h)
SELECT ticker, date,
  CASE WHEN full_ THEN CASE WHEN profit THEN 1 WHEN stop THEN -1 ELSE 0 END END AS triple_barrier_label,
  CASE WHEN full_ THEN CASE WHEN profit THEN 'profit' WHEN stop THEN 'stop' ELSE 'time' END END AS triple_barrier_outcome,
  CASE WHEN full_ THEN CASE WHEN profit THEN 0.05 WHEN stop THEN -0.03
                            ELSE CASE WHEN p <> 0 THEN (p_end - p) / p END END END AS barrier_return,
  CASE WHEN full_ THEN CAST(date_diff('day', date,
       CASE WHEN profit THEN ds[i_up] WHEN stop THEN ds[i_dn] ELSE d_end END) AS INTEGER) END AS days_to_exit
FROM o
"""

# Barrier label and outcome patched into the forward label table; keys only the barrier side has are inserted.
UPSERT_COLUMNS_SQL = f"""
SELECT coalesce(f.ticker, b.ticker) AS ticker, coalesce(f.date, b.date) AS date, f.label_horizon_63d, f.forward_return_63d,
       b.triple_barrier_label, b.triple_barrier_outcome
FROM ({FORWARD_LABELS_SQL}) f FULL OUTER JOIN ({BARRIER_LABELS_SQL}) b ON f.ticker = b.ticker AND f.date = b.date
"""
