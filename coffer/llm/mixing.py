"""Mix sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean
is the repetition rate of its source: the source's target share of the corpus
over its present share. The number comes from inverting the distribution at a
uniform value hashed from the document, so a rerun gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

from coffer.llm.common import stored


def natural_weights(docs: DataFrame, exponent: float) -> DataFrame:
    """Target weight per source: its number of characters to the power ``exponent`` (below 1 lifts small sources)."""
    return docs.groupBy("source").agg(
        F.pow(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """source, rate: mean copies per document, so that characters per source follow ``weights`` and the total stays.

    Weights (source, weight) need not add up to one. A source without text
    keeps one copy on average; a source without weight is left out of the mix.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    wanted = weights.groupBy(F.col("source").alias("wanted_source")).agg(F.sum("weight").alias("weight"))
    both = stored(sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted_source")))
                  .select("source", "chars", "weight"), "source-sizes")
    total = both.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    scale = F.try_divide(F.lit(total["chars"]).cast("double"), F.lit(total["weight"]).cast("double"))
    return both.select("source", F.coalesce(F.try_divide(F.col("weight") * scale, F.col("chars")),
                                            F.lit(1.0)).alias("rate"))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """source, cumulative: P(copies <= k) for k = 0, 1, ... until the rest is below 1e-12 or so.

    Terms are summed as logarithms, which holds for any rate.
    """
    last = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 20).cast("int")
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest(F.col("k"), F.lit(1)))).over(upto)
    # A rate of zero has all its weight on zero copies.
    term = F.when(F.col("rate") > 0, F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial)).otherwise(
        (F.col("k") == 0).cast("double"))
    summed = terms.withColumn("term", term).withColumn("upto", F.sum("term").over(upto))
    return summed.groupBy("source").agg(F.sort_array(F.collect_list("upto")).alias("cumulative"))


def uniform(seed: int, *keys: Column) -> Column:
    """A value in [0, 1) hashed from ``keys``, with 52 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 17) -> DataFrame:
    """Columns of ``docs`` (doc_id, text, source, ...) plus ``copy`` (1, 2, ...), in random order over the whole output.

    Null is a source like any other. Repeated rows draw the same number of
    copies. A column ``copy`` that ``docs`` already has is replaced. An empty
    table gives an empty result.
    """
    docs = docs.drop("copy")
    tables = poisson_tables(repetition_rates(docs, weights)).select(
        F.col("source").alias("_mix_source"), F.col("cumulative").alias("_mix_cumulative"))
    draw = uniform(seed, F.col("doc_id"))
    copies = F.size(F.filter("_mix_cumulative", lambda upto: upto <= F.col("_mix_draw")))
    drawn = (docs.withColumn("_mix_draw", draw)
             .join(tables, F.col("source").eqNullSafe(F.col("_mix_source")))
             .withColumn("_mix_copies", copies)
             .filter(F.col("_mix_copies") > 0)
             .select(*[docs[c] for c in docs.columns],
                     F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("copy")))
    # Hashing to partitions and sorting each by the same random key is a shuffle of all rows.
    return (drawn.withColumn("_mix_key", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
            .repartition("_mix_key").sortWithinPartitions("_mix_key").drop("_mix_key"))
