"""Delete repeated runs of lines with a suffix array over line ids.

Lines are numbered by their hash, so a document is a sequence of line ids and
every line starts a suffix. Prefix doubling ranks the suffixes: ranks by one
line become ranks by two, by four and so on, each step sorting pairs of
earlier ranks; pairs that overlap give the lengths between. Suffixes whose
prefix occurs once drop out at every step. Doubling ends at ``min_lines``
lines, when suffixes of equal rank form the intervals of the suffix array
whose longest common prefix is at least that long. Finer order inside an
interval would not change what is deleted: a repeated run of any greater
length is the union of such prefixes, and merging them gives the maximal runs.

Shorter runs are mostly chance, such as a heading or a closing brace, unless
they hold a whole passage. So the ranks by fewer lines count too, for prefixes
of ``min_words`` words or more.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, functions as F, Window

from coffer.llm.common import stored

#: Thai to Lao, Burmese, Khmer, kana and Chinese characters: written without spaces, so each counts as a word.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
WORD = rf"[^\s{UNSPACED}]+|[{UNSPACED}]"


def n_words(text: Column) -> Column:
    """Number of words. Most texts have no character from Thai on and can be counted by a faster pattern."""
    return (F.when(text.rlike(r"[\u0e00-\u9fff]"), F.regexp_count(text, F.lit(WORD)))
            .otherwise(F.regexp_count(text, F.lit(r"\S+"))))


def _ahead(column: str, lines: int) -> Column:
    """The value of ``column`` so many lines further on in the document, or null."""
    return F.first(column).over(Window.partitionBy("doc_id").orderBy("line").rangeBetween(lines, lines))


def numbered_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """doc_id, line (0, 1, ...), rank, enough for each line of ``docs``.

    ``rank`` is a number per distinct line; ``enough`` is how many lines a run
    that starts here needs to have ``min_words`` words, ``min_lines`` at most.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).select(
        "doc_id", "line", F.xxhash64("content").alias("rank"), n_words(F.col("content")).alias("words"))
    totals = accumulate(F.coalesce(_ahead("words", n), F.lit(0)) for n in range(min_lines - 1))
    enough = F.coalesce(*[F.when(total >= min_words, n) for n, total in enumerate(totals, 1)], F.lit(min_lines))
    return lines.select("doc_id", "line", "rank", enough.alias("enough"))


def suffix_ranks(lines: DataFrame, min_lines: int) -> DataFrame:
    """doc_id, line, n_lines, rank of the suffixes of ``lines`` by their first ``n_lines`` lines, from ``enough`` to ``min_lines``.

    Equal prefixes of one length have equal ranks. Most prefixes that occur
    once are left out.
    """
    def long_enough(ranks: DataFrame, n_lines: int) -> DataFrame:
        return ranks.filter(F.col("enough") <= n_lines).select("doc_id", "line", F.lit(n_lines).alias("n_lines"), "rank")

    found, span = long_enough(lines, 1), 1
    for n_lines in range(2, min_lines + 1):
        pairs = lines.withColumn("next_rank", _ahead("rank", n_lines - span)).filter("next_rank is not null")
        # Numbering the sorted pairs in order keeps the ranks a sort order of the suffixes.
        repeated = (pairs.groupBy("rank", "next_rank").agg(F.count("*").alias("n")).filter("n > 1")
                    .orderBy("rank", "next_rank")
                    .select("rank", "next_rank", F.monotonically_increasing_id().alias("pair_rank")))
        repeated = stored(repeated, "suffix-ranks")
        ranks = pairs.join(repeated, ["rank", "next_rank"]).select("doc_id", "line", "enough", F.col("pair_rank").alias("rank"))
        found = found.union(long_enough(ranks, n_lines))
        if n_lines == 2 * span:
            lines, span = ranks, n_lines
    return found


def repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """doc_id, first_line, end_line (exclusive) of every maximal run of lines whose copy starts earlier.

    Earlier means a smaller doc_id, or the same document and a smaller line number.
    """
    place = F.struct("doc_id", "line")
    lines = stored(numbered_lines(docs, min_lines, min_words), "numbered-lines")
    ranks = stored(suffix_ranks(lines, min_lines), "line-suffixes")
    intervals = ranks.groupBy("n_lines", "rank").agg(F.min(place).alias("original"), F.count("*").alias("n")).filter("n > 1")
    later = (ranks.join(intervals, ["n_lines", "rank"]).filter(place > F.col("original"))
             .groupBy("doc_id", "line").agg((F.col("line") + F.max("n_lines")).alias("end_line")))
    before = Window.partitionBy("doc_id").orderBy("line")
    reached = F.max("end_line").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("starts_run", F.coalesce(F.col("line") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("starts_run").over(before))
            .groupBy("doc_id", "run").agg(F.min("line").alias("first_line"), F.max("end_line").alias("end_line"))
            .drop("run"))


def dedup_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, ...) without later copies of runs of at least ``min_lines`` lines or ``min_words`` words.

    ``text`` keeps the other lines; ``n_lines`` and ``n_removed`` count lines
    before and removed, replacing columns of those names. The first copy in
    the order of doc_id and line stays. A null text stays null and has no
    lines; a text that loses every line becomes empty. Rows repeated in full
    count as one document and are treated alike.
    """
    runs = (repeated_runs(docs, min_lines, min_words).groupBy(F.col("doc_id").alias("_run_doc"))
            .agg(F.collect_list(F.struct("first_line", "end_line")).alias("_runs")))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda r: (i >= r["first_line"]) & (i < r["end_line"])))
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["end_line"] - r["first_line"])
    joined = docs.drop("n_lines", "n_removed").join(runs, F.col("doc_id") == F.col("_run_doc"), "left")
    return joined.select(
        *[F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text"
          else docs[c] for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(removed, F.lit(0)).alias("n_removed"))
