"""URL filter: allow and block rules first, then a linear model on hashed character n-grams.

Everything runs as DataFrame expressions and Spark ML transformers.  The model is
a logistic regression on hashed character n-grams of the host and the path,
fitted from a small labelled URL table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.labelled_urls import ALLOWED, BLOCKED

GRAM_SIZES = (2, 3, 4)
#: What ``choose_threshold`` gives for the packaged table of labelled URLs.
THRESHOLD = 0.5


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(df: DataFrame, url_col: str = "url") -> DataFrame:
    """``df`` with ``host`` (ASCII letters lower-cased) and ``path``; both are empty for NULL or without ``://``.

    The host runs from the first ``://`` to the next slash, question mark or hash, the path from there to the
    next question mark or hash.  User names and ports stay part of the host.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return df.withColumns({"host": F.translate(part(1), ascii_uppercase, ascii_lowercase), "path": part(2)})


def _ruling(rules: list[UrlRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; NULL if none does."""
    host, path = F.col("host"), F.col("path")
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _grams(df: DataFrame) -> DataFrame:
    """``df`` with ``grams``: the distinct n-grams of the bounded host and path, marked by where they stand; numbers are all alike."""
    def of(part: str, mark: str, size: int) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(part, "[0-9]+", "0"), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))

    grams = [of(part, mark, n) for part, mark in (("host", "h"), ("path", "p")) for n in GRAM_SIZES]
    return df.withColumn("grams", F.array_distinct(F.concat(*grams)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The packaged table of labelled URLs: ``url``, ``label`` (1 blocked, 0 allowed)."""
    row = "('https://{}', {}D)".format
    values = ", ".join([*[row(u, 1) for u in BLOCKED], *[row(u, 0) for u in ALLOWED]])
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(url, label)")


def train_url_model(labelled: DataFrame, features: int = 1 << 16, reg: float = 0.0005) -> PipelineModel:
    """Fit the filter from rows of ``url`` and ``label``; needs both labels and a table small enough to label by hand."""
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="gram_vector")
    rows = hashing.transform(_grams(split_url(labelled.select("url", "label"))).coalesce(1))
    model = LogisticRegression(featuresCol="gram_vector", labelCol="label", regParam=reg, standardization=False, maxIter=60)
    return PipelineModel([hashing, model.fit(rows)])


def _block_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``host, path`` and the model's ``block_score``; 0 where there is neither host nor path."""
    score = F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(vector_to_array("probability")[1])
    return model.transform(_grams(rows)).withColumn("block_score", score)


def choose_threshold(labelled: DataFrame, folds: int = 5) -> float:
    """The score from which blocking is right most often on labelled URLs that the scoring model has not seen.

    Each URL is scored by a model fitted without its fold.  Of equally good thresholds the one nearest to one half is taken.
    """
    rows = labelled.select("url", "label", F.pmod(F.xxhash64("url"), F.lit(folds)).alias("fold"))
    scored = [_block_score(train_url_model(rows.where(F.col("fold") != k)), split_url(rows.where(F.col("fold") == k))) for k in range(folds)]
    cuts = sorted(range(5, 100, 5), key=lambda cut: abs(cut - 50))
    right = [F.count_if((F.col("block_score") >= cut / 100) == (F.col("label") == 1)) for cut in cuts]
    counts = reduce(DataFrame.unionByName, [s.select("block_score", "label") for s in scored]).agg(*right).first()
    return cuts[counts.index(max(counts))] / 100


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: PipelineModel, url_col: str = "url", threshold: float = THRESHOLD) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``block_score`` of each row's URL.

    The verdict is that of the longest fitting rule, and else the model's: ``block`` at a score of ``threshold`` or more.
    A URL that is NULL or has no ``://`` fits no rule and is allowed with score 0.
    Columns of ``pages`` with those names are replaced.
    """
    judged = ["host", "path", "rule", "verdict", "block_score"]
    rows = split_url(pages.withColumnRenamed(url_col, "__url").drop(*judged), "__url")
    scored = _block_score(model, rows.withColumn("__ruling", _ruling(rules))).withColumn("rule", F.col("__ruling.rule"))
    by_model = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    scored = scored.withColumn("verdict", F.coalesce("__ruling.verdict", by_model)).withColumnRenamed("__url", url_col)
    return scored.select(*[c for c in pages.columns if c not in judged], *judged)
