"""Jobs that build training rows, lay out folds, select features, train, calibrate, tune and score.

Training rows are market features joined with forward labels; the enhanced
jobs add the macro and regime families and can train on barrier labels.
Fitted models and fold metrics are written to the shared folder.
"""

from __future__ import annotations

import json
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULTS
from panelcast.operators import model as md
from panelcast.operators import selection as sel
from panelcast.operators.assemble import REGIME_COLUMNS, attach_by_date
from panelcast.operators.dataset import impute, join_labels, walk_forward_folds as fold_layout
from panelcast.operators.dataset import common_features as common_names
from panelcast.operators.dataset import tag_folds
from panelcast.operators.decisions import top_importances
from panelcast.operators.macro_features import MACRO_FEATURES
from panelcast.operators.market import feature_names, market_features
from panelcast.operators.metrics import fold_metrics
from panelcast.operators.outlook import outlook
from panelcast.operators.outlook import outlook_history as outlook_by_month
from panelcast.operators.outlook import outlook_scorecard as scorecard
from panelcast.operators.tuning import tune
from panelcast.operators.walk_forward import WalkForwardResult, fold_rows, kept_features, models_before_tests, split_rows, walk_forward
from panelcast.plans import inputs, label_jobs
from panelcast.plans.label_jobs import BARRIER_LABELS_SQL, FORWARD_LABELS_SQL
from panelcast.plans.market_jobs import LIQUIDITY_SQL, MARKET_FEATURES_SQL, MOMENTUM_SQL, TREND_SQL
from panelcast.sources import storage
from panelcast.sources.model_store import load_model, save_model
from panelcast.sources.reports import read_importances, read_outlooks, write_importances, write_metrics, write_outlooks

log = logging.getLogger(__name__)

KEYS = ["ticker", "date"]
MARKET = feature_names(DEFAULTS.market)
TRAIN_START, TRAIN_END = "2012-01-01", "2026-12-31"


def labelled_rows(spark: SparkSession, data_dir: str, target: str = "forward", features: DataFrame | None = None,
                  start: str | None = TRAIN_START, end: str | None = TRAIN_END) -> DataFrame:
    """Features inner-joined with the label table over an inclusive range, rows without a target dropped."""
    if features is None and target == "forward":
        # Features and forward labels come out of one window pass over the panel.
        both = market_features(inputs.prices(spark, data_dir), DEFAULTS.market, labels=DEFAULTS.labels)
        feats = both.select(*KEYS, *MARKET)
        return join_labels(feats, both, start, end, target, same_rows=True)
    feats = features if features is not None else inputs.market(spark, data_dir)
    labels = label_jobs.forward_labels(spark, data_dir)
    if target == "barrier":
        labels = label_jobs.barriers(spark, data_dir)
    return join_labels(feats, labels, start, end, target)


def rows_with_label_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with ``label_end``, the date of the last price that the forward label uses."""
    both = market_features(inputs.prices(spark, data_dir), DEFAULTS.market, labels=DEFAULTS.labels)
    both = both.withColumnRenamed("label_end_63d", "label_end")
    return join_labels(both.select(*KEYS, *MARKET, "label_end"), both, TRAIN_START, TRAIN_END, same_rows=True)


def training_set(spark: SparkSession, data_dir: str, target: str = "forward") -> DataFrame:
    """Training rows with all-null features dropped and gaps zero-filled across the panel, names sorted.

    Which columns survive depends on the data, so the rows are read twice:
    once to count non-null values per feature, once for the output.  They
    are written to the shared folder first, so the windowed feature plan
    runs once and both passes are plain scans.
    """
    path = storage.new_run_root(spark, "training_set") + "/labelled"
    return impute(storage.persist_and_reload(spark, labelled_rows(spark, data_dir, target), path), MARKET)


def feature_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(spark, data_dir)


def stored_training_set(spark: SparkSession, data_dir: str, target: str = "forward") -> DataFrame:
    """The training rows written once to the shared folder and read back.

    Model fits pass over their input many times; reading a written table
    keeps them from recomputing the windowed feature plan on every pass.
    """
    path = storage.new_run_root(spark, "training_set") + "/imputed"
    return storage.persist_and_reload(spark, training_set(spark, data_dir, target), path)


def feature_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in ("ticker", "date", "label")]


def stored_labelled_rows(spark: SparkSession, data_dir: str, target: str = "forward") -> DataFrame:
    """Labelled rows (before zero filling) written to the shared folder and read back.

    The fold jobs read them several times (label date bounds, split counts,
    output), so the windowed feature plan runs once.
    """
    path = storage.new_run_root(spark, "labelled_rows") + "/rows"
    return storage.persist_and_reload(spark, labelled_rows(spark, data_dir, target), path)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test spans per fold, in calendar years from the label dates, with row counts."""
    return fold_layout(spark, stored_labelled_rows(spark, data_dir).select(*KEYS), DEFAULTS.folds)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_labelled_rows(spark, data_dir)
    folds = fold_layout(spark, rows.select(*KEYS), DEFAULTS.folds)
    return tag_folds(rows, folds.select("window", "split", "span_start", "span_end"))


def common_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window, feature) for features with a value in each of the fold's three splits."""
    return common_names(_tagged(spark, data_dir), MARKET)


def purged_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of every fold and split whose labels end before the next split starts, each with that ``label_end``."""
    rows = storage.persist_and_reload(spark, rows_with_label_end(spark, data_dir), storage.new_run_root(spark, "labelled_rows") + "/rows")
    folds = fold_layout(spark, rows.select(*KEYS), DEFAULTS.folds).select("window", "split", "span_start", "span_end")
    return tag_folds(rows, folds, purge=True).select("window", "split", *KEYS, "label", "label_end")


def fold_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and split the rows in its span, with the count of features kept for the fold."""
    tagged = _tagged(spark, data_dir)
    counts = common_names(tagged, MARKET).groupBy("window").agg(F.count(F.lit(1)).cast("int").alias("n_features"))
    return tagged.join(F.broadcast(counts), "window").select("window", "split", "ticker", "date", F.col("label").cast("int"), "n_features")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled boosted-tree classifier over all training rows; the rows with its probability."""
    rows = stored_training_set(spark, data_dir)
    names = feature_columns(rows)
    model = md.train_classifier(rows, names, DEFAULTS.model)
    return md.positive_probability(model, rows).select(*KEYS, "label", "probability")


def calibrate(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    rows = stored_training_set(spark, data_dir)
    names = feature_columns(rows)
    model = md.calibrated_classifier(rows, names, DEFAULTS.model, method)
    return model.raw_and_calibrated(rows.select(*KEYS, "label", *names)).select(*KEYS, "label", "raw", "calibrated")


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate(spark, data_dir, "isotonic")


def calibrate_platt(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate(spark, data_dir, "platt")


def select_by_anova(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rows = training_set(spark, data_dir)
    return sel.select_by_anova(rows, feature_columns(rows), k)


def select_by_mutual_info(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rows = training_set(spark, data_dir)
    return sel.select_by_mutual_info(rows, feature_columns(rows), k)


def run_walk_forward(spark: SparkSession, rows: DataFrame, names: list[str], model_dir: str, fit=None,
                     parallelism: int = 4, purge: bool = False) -> WalkForwardResult:
    """Walk-forward training; the last fold's model and the fold metrics are saved under ``model_dir``.

    The metrics are written last, so a folder that has them holds a finished training: it is loaded and nothing is fitted.
    """
    if storage.table_exists(spark, model_dir + "/metrics"):
        model, meta = load_model(spark, model_dir + "/model")
        metrics = storage.read_table(spark, model_dir + "/metrics")
        return WalkForwardResult(metrics, None, None, {}, None, model, {}, json.loads(meta["options"]))
    result = walk_forward(spark, rows, names, model_dir, replace(DEFAULTS.folds, purge=purge), DEFAULTS.model, parallelism=parallelism, fit=fit)
    if result.last_model is None:
        return result
    save_model(spark, result.last_model, model_dir + "/model", result.metrics, result.options)
    write_metrics(result.metrics, model_dir + "/metrics.json")
    result.metrics = storage.persist_and_reload(spark, result.metrics, model_dir + "/metrics")
    return result


def train_walk_forward(spark: SparkSession, data_dir: str, model_dir: str | None = None, purge: bool = False) -> DataFrame:
    """Per-fold fit, isotonic calibration and validation/test metrics over market features and forward labels.

    With ``purge`` no label of a training or validation row looks into the prices of a later split.
    """
    rows = rows_with_label_end(spark, data_dir) if purge else stored_labelled_rows(spark, data_dir)
    model_dir = model_dir or storage.new_run_root(spark, "model")
    return run_walk_forward(spark, rows, MARKET, model_dir, purge=purge).metrics


def tune_hyperparameters(spark: SparkSession, data_dir: str, n_trials: int = 50, seed: int = 42) -> DataFrame:
    """Seeded random search over the boosted-tree space; one row per trial with its mean 3-fold AUC."""
    rows = stored_training_set(spark, data_dir)
    _, table = tune(spark, rows, feature_columns(rows), n_trials, seed, DEFAULTS.model)
    return table


def enhanced_features(spark: SparkSession, data_dir: str, media: DataFrame | None = None) -> DataFrame:
    """Market features with (optionally) media, then macro and regime columns on the exact date."""
    from panelcast.operators.assemble import assemble_features

    market = inputs.market(spark, data_dir)
    macro = inputs.macro_feature_table(spark, data_dir)
    regimes = inputs.regimes(spark, data_dir)
    if media is not None:
        return assemble_features(market, media, macro, regimes, DEFAULTS.market.benchmark).drop("has_price")
    reg = regimes.select("date", *[F.col(c).alias("regime_" + c) if c == "high_vol_regime" else F.col(c) for c in REGIME_COLUMNS])
    out = attach_by_date(market, macro, MACRO_FEATURES)
    out = attach_by_date(out, reg, [c if c != "high_vol_regime" else "regime_high_vol_regime" for c in REGIME_COLUMNS])
    out = out.withColumn("high_vol_regime", F.coalesce(F.col("regime_high_vol_regime"), F.col("high_vol_regime")))
    return out.drop("regime_high_vol_regime")


def enhanced_fit(select_top: int | None = 50, n_trials: int = 30, selection_trees: int = 50, seed: int = 42):
    """The per-fold fit of the enhanced recipe: optional top-k selection by a small model, optional tuning."""

    def fit(train: DataFrame, names: list[str]):
        chosen = list(names)
        if select_top is not None and len(names) > select_top:
            probe = md.train_classifier(train, names, DEFAULTS.model, max_iter=selection_trees)
            ranked = sorted(md.tree_importances(probe), key=lambda t: (-t[1], t[0]))
            chosen = sorted(n for n, _ in ranked[:select_top])
        overrides = {}
        if n_trials > 0:
            try:
                overrides, _ = tune(train.sparkSession, train, chosen, n_trials, seed, DEFAULTS.model)
            except Exception:
                log.exception("tuning failed; using the configured settings")
                overrides = {}
        return md.calibrated_classifier(train, chosen, DEFAULTS.model, **overrides)

    return fit


def train_walk_forward_enhanced(spark: SparkSession, data_dir: str, use_triple_barrier: bool = True,
                                use_feature_selection: bool = True, tune_trials: int = 30,
                                media: DataFrame | None = None, model_dir: str | None = None) -> DataFrame:
    """Walk-forward over market, macro and regime features (and media when given), with the enhanced fit.

    Barrier labels are used when asked for and present; with no barrier
    label at all training falls back to forward labels.
    """
    feats = enhanced_features(spark, data_dir, media)
    target = "barrier" if use_triple_barrier else "forward"
    if target == "barrier" and label_jobs.barriers(spark, data_dir).where(F.col("triple_barrier_label").isNotNull()).limit(1).count() == 0:
        log.warning("no barrier labels; training on forward labels")
        target = "forward"
    rows = labelled_rows(spark, data_dir, target, feats)
    names = [c for c in feats.columns if c not in KEYS]
    fit = enhanced_fit(50 if use_feature_selection else None, tune_trials)
    model_dir = model_dir or storage.new_run_root(spark, "model_enhanced")
    return run_walk_forward(spark, rows, names, model_dir, fit=fit, parallelism=4).metrics


def importances_table(spark: SparkSession, model: md.CalibratedModel) -> DataFrame:
    return spark.createDataFrame(md.tree_importances(model), "feature string, importance double")


def last_fold_model(spark: SparkSession, rows: DataFrame, names: list[str]):
    """The model the walk-forward keeps: the calibrated fit on the last fold's train split only."""
    data = fold_rows(spark, rows, DEFAULTS.folds)
    kept = kept_features(data, names)
    if not kept:
        raise RuntimeError("no walk-forward fold fits the label dates")
    last = sorted(kept)[-1]
    train = split_rows(data, last, "train", kept[last])
    return md.calibrated_classifier(train, kept[last], DEFAULTS.model), kept[last]


def generate_outlooks(spark: SparkSession, data_dir: str, as_of: str | None = None, output_path: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Per non-benchmark ticker: probability, action, size, price and volatility from its latest priced row.

    The model is the last walk-forward fold's calibrated model: loaded from
    ``model_path`` when given, else fitted on that fold's train split.  The
    outlook is written as JSON.
    """
    prices = inputs.prices(spark, data_dir)
    if as_of is not None:  # features look back only, so later prices need not be read
        prices = prices.where(F.col("date") <= F.to_date(F.lit(as_of)))
    feats = market_features(prices, DEFAULTS.market)
    if model_path is not None:
        model, meta = load_model(spark, model_path)
        names = meta["features"]
    else:
        model, names = last_fold_model(spark, labelled_rows(spark, data_dir), MARKET)
    if as_of is None:
        as_of = prices.agg(F.max("date")).first()[0].isoformat()
    out = outlook(feats, prices, model.predict, names, as_of, importances_table(spark, model), DEFAULTS.decisions)
    path = output_path or storage.new_run_root(spark, "outlook") + "/outlook.json"
    write_outlooks(out, path)
    return read_outlooks(spark, path)


def _past_outlooks(spark: SparkSession, data_dir: str, model_dir: str | None) -> DataFrame:
    data = fold_rows(spark, rows_with_label_end(spark, data_dir), DEFAULTS.folds)
    first, last = data.rows.agg(F.min("date"), F.max("date")).first()
    models = models_before_tests(spark, data, kept_features(data, MARKET), model_dir or storage.new_run_root(spark, "outlook_history"), DEFAULTS.model)
    prices = inputs.prices(spark, data_dir)
    starts = {window: start for (window, split), (start, _) in data.spans.items() if split == "test"}
    return outlook_by_month(market_features(prices, DEFAULTS.market), prices, models, starts, first, last, DEFAULTS.decisions)


def outlook_history(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The outlook as of every month end over the label span, from models that knew no price of their test span.

    It shows what the action and size rules would have said at the time.  A restart with the same ``model_dir`` keeps the folds fitted before.
    """
    return _past_outlooks(spark, data_dir, model_dir).drop("feature_date")


def outlook_scorecard(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Realised returns and wins of the outlooks of ``outlook_history`` per fold window and recommended action."""
    return scorecard(_past_outlooks(spark, data_dir, model_dir), label_jobs.forward_labels(spark, data_dir))


def feature_importances(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How much each feature counts in the last fold's model: stored beside the model, read back and ranked."""
    if model_path is None:
        model_path = storage.new_run_root(spark, "importances") + "/model"
        model, _ = last_fold_model(spark, labelled_rows(spark, data_dir), MARKET)
        save_model(spark, model, model_path)
    else:
        model, _ = load_model(spark, model_path)
    stored = f"{model_path}/importances.csv"
    write_importances(importances_table(spark, model), stored)
    return top_importances(read_importances(spark, stored), len(model.names))


def model_store(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the pooled classifier with its features, time and metrics; reload it and score with both."""
    rows = stored_training_set(spark, data_dir)
    names = feature_columns(rows)
    model = md.train_classifier(rows, names, DEFAULTS.model)
    scored = md.positive_probability(model, rows)
    metrics = fold_metrics(scored.withColumn("window", F.lit("all")).withColumn("split", F.lit("train")))
    path = model_dir or storage.new_run_root(spark, "model_store") + "/model"
    saved = save_model(spark, model, path, metrics, {"calibration": None, "target": "forward"})
    reloaded, meta = load_model(spark, path)
    if meta["features"] != saved["features"] or meta["metrics"] != saved["metrics"]:
        raise RuntimeError("model metadata changed on reload")
    both = md.positive_probability(reloaded, scored.withColumnRenamed("probability", "__p"), "probability_reloaded")
    return both.select(*KEYS, F.col("__p").alias("probability"), "probability_reloaded")


# ---- DuckDB statements of the same results, over views of the landed tables ----------------


# Every non-benchmark price row has a market feature row, so training rows are the labelled rows in range.
_LABELLED_SQL = f"""
SELECT ticker, date, label_horizon_63d AS label FROM ({FORWARD_LABELS_SQL})
WHERE label_horizon_63d IS NOT NULL AND date BETWEEN DATE '{TRAIN_START}' AND DATE '{TRAIN_END}'
"""

TRAINING_SET_SQL = f"""
SELECT l.ticker, l.date, l.label, coalesce(m.return_20d, 0) AS return_20d, coalesce(t.ma_200d, 0) AS ma_200d
FROM ({_LABELLED_SQL}) l JOIN ({MOMENTUM_SQL}) m USING (ticker, date) JOIN ({TREND_SQL}) t USING (ticker, date)
"""

FEATURE_IMPUTE_SQL = f"""
SELECT l.ticker, l.date, l.label, coalesce(q.volume_ratio_63d, 0) AS volume_ratio_63d
FROM ({_LABELLED_SQL}) l JOIN ({LIQUIDITY_SQL}) q USING (ticker, date)
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT label, count(*) AS rows FROM ({_LABELLED_SQL}) GROUP BY label
UNION ALL
SELECT NULL AS label, count(triple_barrier_label) AS rows FROM ({BARRIER_LABELS_SQL})
"""

# Fold starts step a year at a time from the first label date while the test span ends by the last one;
# both ends of a span are inclusive; folds with an empty split are left out.
WALK_FORWARD_FOLDS_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM l),
s AS (SELECT CAST(lo + to_years(CAST(k AS INTEGER)) AS DATE) AS start_date, hi FROM b, range(0, 200) t(k)),
f AS (SELECT start_date, CAST(start_date + INTERVAL 6 YEAR AS DATE) AS train_end,
             CAST(start_date + INTERVAL 7 YEAR AS DATE) AS val_end, CAST(start_date + INTERVAL 8 YEAR AS DATE) AS test_end, hi
      FROM s),
sp AS (
  SELECT start_date, test_end, 'train' AS split, start_date AS span_start, train_end AS span_end FROM f WHERE test_end <= hi
  UNION ALL SELECT start_date, test_end, 'validation', train_end, val_end FROM f WHERE test_end <= hi
  UNION ALL SELECT start_date, test_end, 'test', val_end, test_end FROM f WHERE test_end <= hi
),
c AS (SELECT sp.*, (SELECT count(*) FROM l WHERE l.date BETWEEN sp.span_start AND sp.span_end) AS n_samples FROM sp)
SELECT strftime(start_date, '%Y-%m-%d') || '_' || strftime(test_end, '%Y-%m-%d') AS "window", split, start_date, test_end,
       span_start, span_end, n_samples
FROM c WHERE start_date IN (SELECT start_date FROM c GROUP BY start_date HAVING min(n_samples) > 0)
"""

# Labelled rows with their features (before zero filling), tagged with every split span holding their date.
_TAGGED_SQL = f"""
SELECT f."window", f.split, r.* FROM (
  SELECT l.ticker, l.date, l.label, m.* EXCLUDE (ticker, date)
  FROM ({_LABELLED_SQL}) l JOIN ({MARKET_FEATURES_SQL}) m USING (ticker, date)
) r JOIN ({WALK_FORWARD_FOLDS_SQL}) f ON r.date BETWEEN f.span_start AND f.span_end
"""

COMMON_FEATURES_SQL = f"""
WITH c AS (SELECT "window", split, {", ".join(f"count({n}) AS {n}" for n in MARKET)} FROM ({_TAGGED_SQL}) GROUP BY ALL),
u AS (UNPIVOT c ON {", ".join(MARKET)} INTO NAME feature VALUE n)
SELECT "window", feature FROM u WHERE n > 0 GROUP BY "window", feature HAVING count(DISTINCT split) = 3
"""

FOLD_MATRICES_SQL = f"""
SELECT t."window", t.split, t.ticker, t.date, t.label, CAST(k.n_features AS INTEGER) AS n_features
FROM ({_TAGGED_SQL}) t JOIN (SELECT "window", count(*) AS n_features FROM ({COMMON_FEATURES_SQL}) GROUP BY "window") k
  USING ("window")
"""

# Training rows with every market feature zero-filled (a feature NULL everywhere becomes a constant 0,
# which scores like a dropped column: last).
_IMPUTED_SQL = f"""
SELECT l.ticker, l.date, l.label, {", ".join(f"coalesce(CAST(m.{n} AS DOUBLE), 0) AS {n}" for n in MARKET)}
FROM ({_LABELLED_SQL}) l JOIN ({MARKET_FEATURES_SQL}) m USING (ticker, date)
"""

# One-way ANOVA F per feature against the label classes; constant features give NULL and rank last.
SELECT_BY_ANOVA_SQL = f"""
WITH u AS (UNPIVOT ({_IMPUTED_SQL}) ON {", ".join(MARKET)} INTO NAME feature VALUE v),
c AS (SELECT feature, label, count(v) AS n, avg(v) AS m, var_samp(v) AS s2 FROM u GROUP BY feature, label),
g AS (SELECT *, sum(n) OVER (PARTITION BY feature) AS nt, sum(n * m) OVER (PARTITION BY feature) / sum(n) OVER (PARTITION BY feature) AS gm FROM c),
f AS (SELECT feature, sum(n * (m - gm) * (m - gm)) AS ssb, sum(coalesce((n - 1) * s2, 0)) AS ssw, count(*) AS k, max(nt) AS nt
      FROM g GROUP BY feature),
s AS (SELECT feature, CASE WHEN ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nt - k)) END AS f_score FROM f)
SELECT feature, f_score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) AS rank FROM s
) WHERE rank <= 10
"""
