"""Exported matrices come back as they were written."""

import datetime as dt

import pytest

from panelcast.plans.market_jobs import export_matrix
from panelcast.sources.storage import new_run_root


@pytest.mark.parametrize("name", ["matrix.parquet", "matrix.csv"])
def test_export_round_trip(spark, name):
    day = dt.date(2024, 2, 29)
    rows = [("A", day, 0.1 + 0.2, 3), ("A", day, 1e-17, None), ("B", None, None, -1), ("B", day, 5.0, 0)]
    df = spark.createDataFrame(rows, "ticker string, date date, x double, n int")
    path = f"{new_run_root(spark, 'test_export')}/{name}"
    assert set(map(tuple, export_matrix(spark, df, path).collect())) == set(rows)
    empty = export_matrix(spark, df.limit(0), path.replace("matrix", "empty"))
    assert empty.count() == 0
