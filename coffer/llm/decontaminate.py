"""Find benchmark passages in documents by winnowing.

Texts become words; every run of ``window`` words of a benchmark item that
also occurs in a document is contamination. Comparing all runs would be
costly, so each text keeps only the smallest ``GRAM``-word hash of every
window. Two texts that share a whole window share its smallest hash, so a
join on these fingerprints finds every place that can be hit; only there are
whole windows compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from coffer.llm.common import lower_ascii, stored

GRAM = 5
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII digits, letters and any non-ASCII characters, with A-Z lower-cased. Null has no words."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def _window(start: Column, size: int, winnowed: bool) -> Column:
    """length, run, print of the ``size`` words from ``start``: their hash and the smallest hash of their grams.

    Texts too short for grams have their whole hash as print. Null if the text ends before.
    """
    run = F.xxhash64(*[F.get("hashes", start + i) for i in range(size)])
    grams = [F.xxhash64(*[F.get("hashes", start + i + j) for j in range(GRAM)]) for i in range(size - GRAM + 1)]
    found = F.struct(F.lit(size).alias("length"), run.alias("run"), (F.least(*grams) if winnowed else run).alias("print"))
    return F.when(start + size <= F.col("n_words"), found)


def _word_places(df: DataFrame) -> DataFrame:
    """One row per word, with its place in ``start``; a text without words has one row and a null place.

    Arrays of neighbouring words are hashed after this step, in compiled code.
    """
    return df.withColumn("start", F.explode_outer(F.when(F.col("n_words") > 0, F.sequence(F.lit(0), F.col("n_words") - 1))))


def _with_hashes(texts: DataFrame) -> DataFrame:
    return (texts.withColumn("words", words(F.col("text")))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("n_words", F.size("words")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids (sorted as text), contaminated.

    A document word is hit if it lies inside any occurrence of a window:
    ``window`` consecutive words of a benchmark item, or a whole item if it
    has fewer words. Null or wordless texts on either side match nothing, and
    items that repeat a text are all listed. A document that is repeated in
    full gives one row. Other columns are left out.
    """
    if window <= GRAM:
        raise ValueError(f"window must be over {GRAM} words")
    items = _with_hashes(benchmark.select("item_id", "text")).filter("n_words > 0").select(
        F.col("item_id").cast("string").alias("item_id"), "hashes", "n_words", F.least("n_words", F.lit(window)).alias("length"))
    items = stored(items, "benchmark-words")
    # Lengths of items that are shorter than a window: fewer than ``window`` numbers.
    short = sorted(r["length"] for r in items.filter(F.col("length") < window).select("length").distinct().collect())
    windows = F.explode(F.array(*[_window(F.col("start"), n, n == window) for n in [*short, window]])).alias("found")
    passages = (_word_places(items).select("item_id", F.col("length").alias("own_length"), windows)
                .filter("found.length = own_length").select("item_id", "found.*").distinct())
    prints = passages.select("print").distinct().withColumn("known", F.lit(True))

    # One pass over the texts leaves a row for every known fingerprint and one for every document.
    first = F.coalesce("start", F.lit(0)) == 0
    places = _word_places(_with_hashes(docs.select("doc_id", "text")))
    candidates = stored(
        places.select("doc_id", "n_words", "start", windows).filter(F.col("found").isNotNull() | first)
        .select("doc_id", "n_words", "start", "found.*")
        .join(prints, "print", "left").filter(F.col("known") | first)
        .select("doc_id", "n_words", "start", "length", "run"), "fingerprint-hits")
    hits = (candidates.join(passages, ["length", "run"])
            .groupBy("doc_id").agg(
                F.collect_set(F.struct("start", "length")).alias("spans"),
                F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))))
    hits = hits.select(F.col("doc_id").alias("hit_id"), covered.alias("n_hit"), "item_ids")
    return candidates.groupBy("doc_id").agg(F.max("n_words").alias("n_words")).join(hits, F.col("doc_id") == F.col("hit_id"), "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))

