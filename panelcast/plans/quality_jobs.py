"""Landing quality: how many delivered rows each landed table had to set aside, per landing day.

Bars whose ``bar_ts`` holds no valid date and news hits whose ``seen_at``
matches none of the accepted forms never reach the price or article table.
A vendor feed that breaks shows up here as a jump in the set-aside share
before it silently thins the panel.  Each table is one grouped pass over its
landed rows, combined map-side; the result holds one row per table and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans import inputs
from panelcast.plans.news_jobs import ARTICLES_SQL
from panelcast.sources.articles import seen_at_instant
from panelcast.sources.prices import bar_date


def _landing_counts(raw: DataFrame, table: str, bad) -> DataFrame:
    out = raw.groupBy(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz"))).alias("landed_on")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count(F.when(bad, F.lit(1))).alias("rows_set_aside"),
    )
    return out.select(F.lit(table).alias("table_name"), "landed_on", "rows_landed", "rows_set_aside")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed table and landing day (UTC): rows landed, rows set aside, and the set-aside share."""
    bars = _landing_counts(inputs.landed(spark, data_dir, "raw_bars"), "raw_bars", bar_date("bar_ts").isNull())
    arts = _landing_counts(inputs.landed(spark, data_dir, "raw_articles"), "raw_articles", seen_at_instant("seen_at").isNull())
    out = bars.unionByName(arts)
    return out.select(
        "table_name", "landed_on", F.col("rows_landed").cast("long"), F.col("rows_set_aside").cast("long"),
        (F.col("rows_set_aside") / F.col("rows_landed")).alias("set_aside_share"),
    )


# ---- DuckDB statement of the same result, over views of the landed tables ------------------

QUARANTINE_REPORT_SQL = rf"""
WITH b AS (
  SELECT 'raw_bars' AS table_name, CAST(fetched_at AS DATE) AS landed_on,
         CASE WHEN regexp_full_match(substr(bar_ts, 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}')
                   AND try_cast(substr(bar_ts, 1, 10) AS DATE) IS NOT NULL THEN 0 ELSE 1 END AS bad
  FROM raw_bars
), a AS (
  SELECT 'raw_articles' AS table_name, CAST(r.fetched_at AS DATE) AS landed_on,
         CASE WHEN p.article_id IS NULL THEN 1 ELSE 0 END AS bad
  FROM raw_articles r LEFT JOIN ({ARTICLES_SQL}) p USING (article_id)
), u AS (SELECT * FROM b UNION ALL SELECT * FROM a)
SELECT table_name, landed_on, count(*) AS rows_landed, sum(bad) AS rows_set_aside,
       sum(bad) / count(*) AS set_aside_share
FROM u GROUP BY table_name, landed_on
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market feature and calendar year: mean, sample deviation and share of NULL values.

    A vendor change (a new price adjustment, a volume unit) shifts a feature's
    level between years; seeing it here keeps training and scoring rows
    comparable.  The panel is aggregated once by year, every feature in the
    same pass and combined map-side, and only the small per-year result is
    turned into one row per feature.
    """
    from panelcast.config import DEFAULTS
    from panelcast.operators.market import feature_names

    names = feature_names(DEFAULTS.market)
    feats = inputs.market(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for n in names:
        x = F.col(n).cast("double")
        aggs += [F.avg(x).alias(f"{n}__mean"), F.stddev_samp(x).alias(f"{n}__std"), F.count(x).alias(f"{n}__n")]
    by_year = feats.groupBy(F.year("date").alias("year")).agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"{n}__mean").alias("mean"), F.col(f"{n}__std").alias("std"),
                 F.col(f"{n}__n").alias("n"))
        for n in names
    ])
    long = by_year.select("year", "rows", F.explode(cells).alias("c"))
    return long.select(
        F.col("c.feature").alias("feature"), F.col("year").cast("int").alias("year"),
        F.col("c.mean").alias("mean"), F.col("c.std").alias("std"),
        (F.lit(1.0) - F.col("c.n") / F.col("rows")).alias("null_share"),
    )


def _drift_sql() -> str:
    from panelcast.config import DEFAULTS
    from panelcast.operators.market import feature_names
    from panelcast.plans.market_jobs import MARKET_FEATURES_SQL

    cells = ", ".join(
        f"{{'feature': '{n}', 'mean': avg(CAST({n} AS DOUBLE)), 'std': stddev_samp(CAST({n} AS DOUBLE)), 'n': count({n})}}"
        for n in feature_names(DEFAULTS.market)
    )
    return f"""
WITH f AS ({MARKET_FEATURES_SQL}),
y AS (SELECT year(date) AS year, count(*) AS rows, [{cells}] AS cells FROM f GROUP BY year(date))
SELECT c.feature AS feature, CAST(year AS INTEGER) AS year, c.mean AS mean, c.std AS std, 1.0 - c.n / rows AS null_share
FROM (SELECT year, rows, unnest(cells) AS c FROM y)
"""


FEATURE_DRIFT_SQL = _drift_sql()
