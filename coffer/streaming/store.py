"""Month-partitioned state and result tables for the streaming and refresh jobs.

Nothing here deletes or overwrites files. Fact tables are append-only: a
fact is appended only when its key is not stored yet. Result tables are
versioned: each batch or run writes the months it recomputed into a new
version folder, ``<table>/v=<seq>_<id>/month=<m>/``, then appends one row
per month to ``<table>/_manifest``. The current table is, for every month,
the latest version listed in the manifest. A version whose write did not
finish is never listed, so it is simply ignored. Versions are numbered by the
manifest itself, so whatever is written last is also what readers see, also
after a stopped run or a replayed batch. Each table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

MONTH = "month"
VERSION = "v"
#: What Spark reports for a missing folder, and for one without any rows.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_STORED:
            raise
        return None


def months_of(facts: DataFrame) -> list:
    """Distinct months of a batch of facts (a handful of dates, collected to plan partition reads)."""
    return sorted(r[MONTH] for r in facts.select(MONTH).distinct().collect())


def _write_by_month(df: DataFrame, path: str) -> None:
    """Append rows to a month-partitioned folder in as few files as their size allows.

    Otherwise every task would write a file for each month that it has rows of.
    """
    df.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(path)


def append_unseen(spark: SparkSession, facts: DataFrame, path: str, keys: Sequence[str]) -> list:
    """Append the facts whose key the table at ``path`` does not hold yet, and return the months of all ``facts``.

    Facts carry a ``month`` column; only the months of the new facts are read
    from the stored table. Null keys equal each other.
    """
    facts = facts.dropDuplicates(list(keys) + [MONTH]).persist()
    months = months_of(facts)
    stored = read_months(spark, path, months)
    unseen = facts
    if stored is not None:
        known = stored.select(*[F.col(k).alias(f"known_{k}") for k in [*keys, MONTH]])
        unseen = facts.join(known, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in [*keys, MONTH]], "left_anti")
    _write_by_month(unseen, path)
    facts.unpersist()
    return months


def read_months(spark: SparkSession, path: str, months: list) -> DataFrame | None:
    """Rows of the given months of a month-partitioned fact table (partition-pruned)."""
    stored = read_table(spark, path)
    if stored is None:
        return None
    return stored.where(F.col(MONTH).isin(months))


def _manifest(spark: SparkSession, path: str) -> DataFrame | None:
    return read_table(spark, f"{path}/_manifest")


def next_seq(spark: SparkSession, path: str) -> int:
    """One more than the highest version number written to the table so far."""
    manifest = _manifest(spark, path)
    if manifest is None:
        return 0
    top = manifest.agg(F.max("seq")).first()[0]
    return 0 if top is None else top + 1


def write_version(spark: SparkSession, result: DataFrame, path: str, emptied: Sequence = ()) -> None:
    """Write ``result`` (with a ``month`` column) as a new version holding just its months.

    ``emptied`` names months that lose their stored rows unless ``result`` has some for them.
    """
    result = result.persist()
    months = months_of(result)
    seq = next_seq(spark, path)
    version = f"{seq:012d}_{uuid.uuid4().hex[:8]}"
    if months:
        _write_by_month(result, f"{path}/{VERSION}={version}")
    result.unpersist()
    rows = [(seq, version, m) for m in months] + [(seq, None, m) for m in sorted(set(emptied) - set(months))]
    if rows:
        (spark.createDataFrame(rows, f"seq bigint, version string, {MONTH} date").coalesce(1)
         .write.mode("append").parquet(f"{path}/_manifest"))


def write_changes(spark: SparkSession, result: DataFrame, path: str) -> None:
    """Make ``result`` (with a ``month`` column) the current table by writing only the months that differ from it."""
    result = result.persist()
    current = read_current(spark, path)
    if current is None:
        write_version(spark, result, path)
    else:
        current = current.select(*result.columns)
        months = months_of(result.exceptAll(current).unionByName(current.exceptAll(result)))
        write_version(spark, result.where(F.col(MONTH).isin(months)), path, emptied=months)
    result.unpersist()


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a versioned table: each month from its latest listed version. None if it has no rows."""
    manifest = _manifest(spark, path)
    if manifest is None:
        return None
    latest = (manifest.groupBy(MONTH).agg(F.max_by("version", "seq").alias("version"))
              .where(F.col("version").isNotNull()).collect())
    paths = [f"{path}/{VERSION}={r['version']}/{MONTH}={r[MONTH].isoformat()}" for r in latest]
    return spark.read.option("basePath", path).parquet(*paths).drop(VERSION) if paths else None
