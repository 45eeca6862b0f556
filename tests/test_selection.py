"""Feature selection on small made-up rows: ANOVA F against a direct computation, planted features ranked first."""

from __future__ import annotations

import bisect
import math
import random
from collections import Counter

from panelcast.operators import selection as sel


def _rows(spark):
    # Made-up rows: "signal" tracks the label, "noise" does not, "flat" is constant.
    data = []
    for i in range(60):
        label = i % 2
        data.append((label, label * 2.0 + (i % 5) * 0.1, float((i * 7) % 11), 3.0))
    return spark.createDataFrame(data, "label int, signal double, noise double, flat double"), data


def _anova(values, labels):
    groups = {}
    for v, y in zip(values, labels):
        groups.setdefault(y, []).append(v)
    n = len(values)
    k = len(groups)
    grand = sum(values) / n
    ssb = sum(len(g) * (sum(g) / len(g) - grand) ** 2 for g in groups.values())
    ssw = sum(sum((x - sum(g) / len(g)) ** 2 for x in g) for g in groups.values())
    return None if ssw == 0 else (ssb / (k - 1)) / (ssw / (n - k))


def test_anova_matches_direct_computation_and_ranks_the_signal_first(spark):
    df, data = _rows(spark)
    got = {r["feature"]: r for r in sel.select_by_anova(df, ["signal", "noise", "flat"], k=3).collect()}
    labels = [r[0] for r in data]
    for i, name in enumerate(["signal", "noise", "flat"], start=1):
        want = _anova([r[i] for r in data], labels)
        if want is None:
            assert got[name]["f_score"] is None
        else:
            assert math.isclose(got[name]["f_score"], want, rel_tol=1e-9)
    assert got["signal"]["rank"] == 1 and got["flat"]["rank"] == 3


def test_mutual_information_ranks_the_signal_first(spark):
    df, _ = _rows(spark)
    ranked = sel.select_by_mutual_info(df, ["signal", "noise", "flat"], k=2).orderBy("rank").collect()
    assert ranked[0]["feature"] == "signal" and len(ranked) == 2


def test_mutual_information_matches_direct_computation(spark):
    rng = random.Random(4)
    data = [(rng.choice([0, 1, 1, None]), rng.gauss(0, 1), rng.choice([None, float("nan"), 1.0, 2.0]), None) for _ in range(3000)]
    data = [(y, x + (y or 0), z, w) for y, x, z, w in data]
    rows = spark.createDataFrame(data, "label int, x double, z double, missing double").repartition(5)
    got = {r["feature"]: r["mi"] for r in sel.mutual_info_scores(rows, ["x", "z", "missing"]).collect()}
    assert got.keys() == {"x", "z"}
    for place, name in enumerate(["x", "z"], start=1):
        known = [(r[place], r[0]) for r in data if r[0] is not None and r[place] is not None and not math.isnan(r[place])]
        ordered = sorted(v for v, _ in known)
        edges = sorted({ordered[math.ceil(len(ordered) * k / 10) - 1] for k in range(1, 10)})
        cells = [(bisect.bisect_right(edges, v), y) for v, y in known]
        joint, by_bin, by_label, n = Counter(cells), Counter(b for b, _ in cells), Counter(y for _, y in cells), len(cells)
        want = sum(c / n * math.log(c * n / (by_bin[b] * by_label[y])) for (b, y), c in joint.items())
        assert abs(got[name] - want) < 0.002
