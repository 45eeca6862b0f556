"""Headline scoring runs a caller's batch model on the executors and keeps every article row."""

from __future__ import annotations

import datetime as dt

from panelcast.operators.sentiment import NEUTRAL_SCORES, score_headlines

SCHEMA = "article_id long, ticker string, date date, title string"


def test_scores_sit_beside_their_rows(spark):
    def length_scorer():
        def score(texts):
            return [(len(t) / 100.0, 0.1, 0.9 - len(t) / 100.0) for t in texts]

        return score

    # Made-up headlines; one empty and one blank title take the neutral scores.
    rows = [(1, "AAA", dt.date(2024, 1, 2), "Profit rises"), (2, "AAA", dt.date(2024, 1, 2), ""),
            (3, "BBB", dt.date(2024, 1, 3), "   "), (4, "BBB", dt.date(2024, 1, 3), "Sales fall sharply")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r["article_id"]: r for r in score_headlines(df, length_scorer, batch_size=1).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert (out[1]["pos"], out[1]["ticker"], out[1]["date"]) == (len("Profit rises") / 100.0, "AAA", dt.date(2024, 1, 2))
    assert (out[2]["pos"], out[2]["neg"], out[2]["neu"]) == NEUTRAL_SCORES
    assert (out[3]["pos"], out[3]["neg"], out[3]["neu"]) == NEUTRAL_SCORES


def test_a_failing_model_gives_neutral_scores(spark):
    def failing_scorer():
        def score(texts):
            raise RuntimeError("model unavailable")

        return score

    df = spark.createDataFrame([(1, "AAA", dt.date(2024, 1, 2), "Profit rises")], SCHEMA)
    r = score_headlines(df, failing_scorer).first()
    assert (r["pos"], r["neg"], r["neu"]) == NEUTRAL_SCORES
