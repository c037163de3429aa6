"""URL filter: policy rules first, then a logistic regression on character n-grams.

A hand-kept policy (rule text such as ``org/`` or ``example.org/en/1`` mapped
to ``allow`` or ``block``) decides the urls it covers. All others are judged
by a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled urls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, functions as F

from coffer.llm.common import lower_ascii

NGRAM_SIZES = (3, 5)
N_FEATURES = 1 << 16


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the url's host or a parent domain and whose path begins the url's; else null.

    Rules of equal length are tried in alphabetical order.
    """
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        tests.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def _ngrams(text: Column, size: int, prefix: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(prefix), F.substring(text, i, F.lit(size))))


def _with_features(urls: DataFrame) -> DataFrame:
    """Adds ``features``: hashed counts of the n-grams of ``host`` and ``path``, told apart by a prefix."""
    framed = {"h": F.concat(F.lit("^"), F.col("host"), F.lit("$")), "p": F.concat(F.lit("^"), F.col("path"))}
    grams = F.concat(*[_ngrams(text, n, part) for part, text in framed.items() for n in NGRAM_SIZES])
    return HashingTF(numFeatures=N_FEATURES, inputCol="ngrams", outputCol="features").transform(
        urls.withColumn("ngrams", grams)).drop("ngrams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit on ``labelled`` (host, path, blocked 0.0 or 1.0), a small table. None if it has no rows."""
    rows = _with_features(labelled.select("host", "path", F.col("blocked").alias("label"))).coalesce(1).cache()
    try:
        if rows.isEmpty():
            return None
        return LogisticRegression(maxIter=40, regParam=0.001).fit(rows)
    finally:
        rows.unpersist()


def filter_urls(pages: DataFrame, rules: Mapping[str, str], max_labelled: int = 5_000) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    The urls that the policy covers serve as the labelled table: up to
    ``max_labelled`` of them, taken in the order of a hash of the url. A null
    url, or one without ``://``, has an empty host and path and is judged by
    the model like any other. Repeated rows are judged alike, other columns
    are left out, and without any labelled url the verdict is ``allow``.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    labelled = (urls.filter(F.col("rule").isNotNull())
                .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled)
                .withColumn("blocked", blocked.cast("double")))
    model = train_url_model(labelled)
    judged = (model.transform(_with_features(urls)) if model else urls.withColumn("prediction", F.lit(0.0)))
    by_rule = F.when(F.col("rule").isNotNull(), blocked)
    return judged.select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce(by_rule, F.col("prediction") == 1.0), "block").otherwise("allow").alias("verdict"))
