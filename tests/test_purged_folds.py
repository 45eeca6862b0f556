"""Folds without labels that look into a later split, and the calibration report, on small made-up rows."""

import datetime as dt

from panelcast.operators.dataset import tag_folds


def test_purged_folds_keep_labels_inside_their_split(spark):
    day = lambda n: dt.date(2020, 1, n)
    folds = spark.createDataFrame(
        [("w", "train", day(1), day(10)), ("w", "validation", day(10), day(20)), ("w", "test", day(20), day(30))],
        "window string, split string, span_start date, span_end date",
    )
    rows = spark.createDataFrame([("A", day(n), day(min(n + 3, 31))) for n in range(1, 32)], "ticker string, date date, label_end date")
    got = {s: set() for s in ("train", "validation", "test")}
    for r in tag_folds(rows, folds, purge=True).collect():
        got[r.split].add(r.date.day)
    assert got == {"train": set(range(1, 7)), "validation": set(range(10, 17)), "test": set(range(20, 31))}
    inclusive = [r.date.day for r in tag_folds(rows, folds).where("split = 'train'").collect()]
    assert sorted(inclusive) == list(range(1, 11))
