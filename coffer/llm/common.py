"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from coffer.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so a lost executor never makes earlier
    steps run again, and Spark knows the true size when it plans joins.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does that on its own when a text is pure ASCII, and is faster."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: splits documents into stable folds. A null id gives 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor, F.lit(0))


def sample_per_group(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """Up to ``limit`` of the ``rows`` (doc_id and ``group``) of each group in the order of a hash of their id, numbered by ``place``.

    Each of many parts of a group is cut to the limit first, so that no task
    ever sorts a whole group.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    part = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("part")), F.lit(256))
    survivors = (rows.select("doc_id", group, part.alias("_part"))
                 .withColumn("place", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)))
                 .filter(F.col("place") <= limit))
    return (survivors.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .filter(F.col("place") <= limit).drop("_part"))
