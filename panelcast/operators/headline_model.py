"""A headline sentiment model learnt from price reactions.

Words of a title are hashed to features of a multinomial logistic regression.
Scripts without spaces between words give one feature per character.  The
fitted model is an ordinary Spark ML pipeline: save it with ``model.save`` and
load it with ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.sentiment import NEUTRAL_SCORES
from panelcast.sources import storage

CLASSES = ("negative", "neutral", "positive")
SCORES = ("neg", "neu", "pos")
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
WORDS = rf"[{_UNSPACED}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+"
#: Every class keeps a third of this probability, so that no outcome is impossible.
DOUBT = 1e-6
PENALTIES = (0.0001, 0.001, 0.01, 0.1)


def reaction_class(reaction: Column, threshold: float = 0.01) -> Column:
    """The place in ``CLASSES``: positive above the threshold, negative below minus it, else neutral."""
    return F.when(reaction > threshold, 2.0).when(reaction < -threshold, 0.0).otherwise(1.0)


def _word_features() -> PipelineModel:
    words = RegexTokenizer(inputCol="title", outputCol="__words", pattern=WORDS, gaps=False)
    return PipelineModel([words, HashingTF(inputCol="__words", outputCol="__features", numFeatures=1 << 16, binary=True)])


def _fit(rows: DataFrame, penalty: float) -> LogisticRegressionModel:
    classes = LogisticRegression(
        featuresCol="__features", labelCol="__class", predictionCol="__predicted", rawPredictionCol="__raw", probabilityCol="__chances",
        family="multinomial", regParam=penalty, standardization=False, maxIter=50)
    # Naming the classes lets the model have all three where the rows lack one.
    label = F.col("label").alias("__class", metadata={"ml_attr": {"type": "nominal", "name": "__class", "vals": list(CLASSES)}})
    return classes.fit(rows.select("__features", label))


def _is_blank() -> Column:
    return ~F.coalesce(F.col("title").rlike(r"(?U)\S"), F.lit(False))


def _scores(blank: Column) -> dict[str, Column]:
    chances = vector_to_array("__chances")
    default = dict(zip(("pos", "neg", "neu"), NEUTRAL_SCORES, strict=True))
    return {name: F.when(blank, F.lit(default[name])).otherwise(chances[n] * (1 - DOUBT) + DOUBT / 3) for n, name in enumerate(SCORES)}


def headline_sentiment(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """``articles`` with ``pos``, ``neg`` and ``neu``, which sum to 1; blank and missing titles get the neutral scores."""
    scored = model.transform(articles.withColumn("__title", F.col("title")).withColumn("title", F.coalesce("title", F.lit(""))))
    found = _scores(_is_blank())
    kept = [F.col("__title").alias("title") if c == "title" else F.col(c) for c in articles.columns if c not in SCORES]
    return scored.select(*kept, *[found[c].alias(c) for c in ("pos", "neg", "neu")])


def _log_loss() -> Column:
    return F.avg(-F.log(F.element_at(F.array(*SCORES), (F.col("label") + 1).cast("int"))))


def train_headline_model(rows: DataFrame) -> PipelineModel:
    """The model for ``title`` and ``label`` (a place in ``CLASSES``); without rows it raises ValueError.

    The penalty on word weights is the one with the least log loss on a fifth of the titles, chosen by hash, that the
    trial fits don't see.  Titles are cut into words once, for all fits.
    """
    if rows.isEmpty():
        raise ValueError("there is no headline to learn from")
    spark, words = rows.sparkSession, _word_features()
    aside = F.pmod(F.xxhash64("title"), F.lit(5)) == 0
    rows = words.transform(rows.select("title", "label")).select("label", "__features", aside.alias("aside"), _is_blank().alias("blank"))
    rows = storage.persist_and_reload(spark, rows, storage.new_run_root(spark, "headline_words"))
    learnt, checked = rows.where("not aside"), rows.where("aside")
    penalty = PENALTIES[-1]
    if not (learnt.isEmpty() or checked.isEmpty()):
        found = [F.col("label"), *[c.alias(name) for name, c in _scores(F.col("blank")).items()]]
        losses = {penalty: _fit(learnt, penalty).transform(checked).select(*found).agg(_log_loss()).first()[0] for penalty in PENALTIES}
        penalty = min(losses, key=losses.get)
    return PipelineModel([*words.stages, _fit(rows, penalty)])


def headline_report(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per ``split`` of ``rows``: headlines in all and per class, accuracy and log loss."""
    likeliest = F.array_position(F.array(*SCORES), F.greatest(*SCORES)) - 1
    counts = [F.count_if(F.col("label") == n).alias(f"n_{name}") for n, name in reversed(list(enumerate(CLASSES)))]
    order = ["split", "n_headlines", "n_positive", "n_negative", "n_neutral", "accuracy", "log_loss"]
    right = F.avg((likeliest == F.col("label")).cast("double"))
    return headline_sentiment(model, rows).groupBy("split").agg(F.count("*").alias("n_headlines"), *counts, right.alias("accuracy"), _log_loss().alias("log_loss")).select(*order)
