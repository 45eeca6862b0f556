"""URL parts and rules on hand-made addresses, and accuracy of the model on labelled URLs left out of training."""

import pytest
from pyspark.sql import functions as F

from panelcast.llm.url_filter import THRESHOLD, UrlRule, choose_threshold, judge_urls, labelled_urls, train_url_model

RULES = [UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/")]


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(labelled_urls(spark))


def test_parts_and_longest_rule(spark, model):
    cases = {
        "HTTP://WWW.Example.NET/en/x?y=/de/#z": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "https://a.example.com/de/1": ("a.example.com", "/de/1", "example.com/de/", "block"),
        "https://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "x://h?u=http://other.net/": ("h", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, model).collect()}
    assert got == cases


def test_urls_left_out_of_training(spark):
    labelled = labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(3)))
    right = 0
    for fold in range(3):
        model = train_url_model(labelled.where(F.col("fold") != fold))
        judged = judge_urls(labelled.where(F.col("fold") == fold), [], model)
        right += judged.where((F.col("verdict") == "block") == (F.col("label") == 1)).count()
    assert right / labelled.count() >= 0.8


def test_threshold_is_chosen_on_labelled_urls(spark):
    assert choose_threshold(labelled_urls(spark)) == THRESHOLD
