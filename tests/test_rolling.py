"""Rolling statistics a column at a time equal those of Spark's windows to the last bit."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import roll, rolling, trailing


@pytest.mark.parametrize("rows_at_a_time", [rolling.ROWS, 20])
def test_statistics_equal_those_of_windows(spark, monkeypatch, rows_at_a_time):
    monkeypatch.setattr(rolling, "ROWS", rows_at_a_time)
    rng = random.Random(5)
    data = [(f"t{t}", n, rng.choice([None, 1.5, rng.random(), rng.random(), rng.random()])) for t, size in enumerate([1, 3, 90, 200, 7]) for n in range(size)]
    rows = spark.createDataFrame(data, "ticker string, day int, x double").repartition(3, "ticker")
    w, n = Window.partitionBy("ticker").orderBy("day"), 5
    place = F.row_number().over(w)
    expected = rows.select(
        "*", roll(F.sum, "x", n, w).alias("total"), roll(F.avg, "x", n, w).alias("mean"), roll(F.stddev_samp, "x", n, w).alias("deviation"),
        roll(F.min, "x", n, w).alias("least"), F.lag("x", n).over(w).alias("before"), F.max("x").over(trailing(w, n)).alias("peak"), place.alias("place"))
    first = F.max(F.struct("x", -F.col("place"))).over(trailing(w, n))
    expected = expected.withColumn("ago", F.when(F.col("peak").isNotNull(), F.col("place") + first.col2)).drop("place")

    def compute(table, starts):
        x = rolling.Series.of(table["x"], rolling.places(starts))
        peak, ago = x.peak(n)
        found = [x.total(n), x.mean(n), x.deviation(n), x.least(n), x.before(n), peak, rolling.Series(ago, peak.present, x.place)]
        return [f.arrow() for f in found]

    added = T._parse_datatype_string("total double, mean double, deviation double, least double, before double, peak double, ago double")
    got = rolling.add_by_group(rows, "ticker", "day", added, compute)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, expected.withColumn("ago", F.col("ago").cast("double")).collect())))
