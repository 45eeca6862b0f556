"""Compare a Spark result with a DuckDB statement over views of the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

LANDED = ["raw_bars", "raw_articles", "macro_quotes", "macro_series_map", "universe", "watchlist_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return list(a) == list(b)
    return a == b


def mismatches(spark_df, con, sql: str, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Rows or values that differ between the Spark result and the SQL, after sorting both by ``keys``."""
    expected = con.sql(sql).df()
    cols = list(expected.columns)
    got = spark_df.select(*cols).toPandas()
    problems = []
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    def rows(df):
        recs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
        idx = [cols.index(k) for k in keys]
        return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))
    for g, e in zip(rows(got), rows(expected)):
        for c, a, b in zip(cols, g, e):
            if not _close(a, b, rel, abs_):
                problems.append(f"{c}: spark={a!r} sql={b!r} at {dict(zip(keys, [g[cols.index(k)] for k in keys]))}")
                break
        if len(problems) > 10:
            break
    return problems
