"""The trained operators: url rules and model, quality and language on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from coffer.llm import language_id, quality, url_filter

RULES = {"org/": "allow", "bad.org/x": "block", "com/ads/": "block"}


def test_urls_are_split_and_the_longest_rule_wins(spark):
    rows = [
        ("https://WWW.Bad.org/x/y?q=/z#t", "www.bad.org", "/x/y", "bad.org/x", "block"),
        ("https://notbad.org/x", "notbad.org", "/x", "org/", "allow"),
        ("x://a.com?u=/ads/", "a.com", "", None, None),
        ("http://a.com/ads/1", "a.com", "/ads/", "com/ads/", "block"),
        ("http://a.org", "a.org", "", None, None),
        ("no scheme/org/", "", "", None, None),
        (None, "", "", None, None),
        ("http://a.com/b://c.org/", "a.com", "/b://c.org/", None, None),
    ]
    pages = spark.createDataFrame([(i, r[0], "clash") for i, r in enumerate(rows)], "page_id long, url string, verdict string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages, RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(rows):
        assert found[i]["host"] == host and found[i]["path"].startswith(path) and found[i]["rule"] == rule
        assert found[i]["verdict"] == verdict if verdict else found[i]["verdict"] in ("allow", "block")


def test_url_model_learns_from_labelled_urls(spark):
    draw = random.Random(2)
    name = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    urls = [(f"{name()}.example.com", f"/{kind}/{name()}", float(kind == "casino")) for kind in ("casino", "news") * 60]
    labelled = spark.createDataFrame(urls, "host string, path string, blocked double")
    model = url_filter.train_url_model(labelled)
    judged = model.transform(url_filter._with_features(labelled.withColumn("host", F.lit("new.example.net"))))
    assert judged.filter("prediction != blocked").count() == 0
    assert url_filter.train_url_model(labelled.limit(0)) is None


def test_urls_without_labelled_ones_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.filter_urls(pages, RULES).collect()] == ["allow", "allow"]


def _texts(words, n, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choice(words) for _ in range(draw.randint(20, 200))) for _ in range(n)]


def test_quality_scores_separate_unseen_texts(spark):
    good, bad = _texts("river stone walks under green light often".split(), 150, 1), _texts("WIN!! $$$ click>> FREE## now%% cash&&".split(), 150, 2)
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 150).alias("good"))
    model = quality.train_quality_model(docs.filter("doc_id % 5 != 0"), labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs.filter("doc_id % 5 = 0"), model).collect()}
    assert all((score >= 0.5) == (i < 150) for i, score in scores.items())
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "river " * 200_000, "x")], "doc_id long, text string, score string")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())


def test_quality_without_labels_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = quality.train_quality_model(docs, docs.select("doc_id", F.lit(None).cast("boolean").alias("good")))
    assert model is None
    assert quality.score_quality(docs, model).first()["score"] == 0.5


def test_languages_of_two_families(spark):
    words = {"en": "the of and with from this", "de": "der und nicht ein mit auf", "fr": "le est pour dans une que", "es": "el los para una con por"}
    rows = [(10 * i + k, text, lang) for k, (lang, w) in enumerate(words.items()) for i, text in enumerate(_texts(w.split(), 40, k))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.filter("doc_id % 40 >= 10"))
    assert model.pairs == [("de", "en"), ("es", "fr")]
    judged = language_id.identify_languages(docs.filter("doc_id % 40 < 10"), model)
    assert judged.filter("lang_pred != lang or score < 0.5").count() == 0
    odd = spark.createDataFrame([(1, None, "en"), (2, "12 !?", "en"), (3, "", None)], "doc_id long, text string, lang_pred string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert language_id.train_language_model(docs.limit(0)) is None
