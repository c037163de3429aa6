"""Saved replies of remote query services.

A reply is a JSON object holding either ``result.rows`` (an array of
records) or an ``error``. Replies saved as files (JSON lines or Parquet) are
read with a declared schema and flattened into one row per record; error
replies give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def reply_schema(row_schema: T.StructType) -> T.StructType:
    """Schema of a saved reply whose rows follow ``row_schema``."""
    return T.StructType([
        T.StructField("result", T.StructType([T.StructField("rows", T.ArrayType(row_schema))])),
        T.StructField("error", T.StructType([T.StructField("message", T.StringType())])),
    ])


def result_rows(replies: DataFrame) -> DataFrame:
    """One row per record of every non-error reply, with the record's fields as columns."""
    return replies.where(F.col("result").isNotNull()).select(F.inline(F.col("result.rows")))


def read_result_rows(spark: SparkSession, path: str, row_schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read saved replies under ``path`` and flatten their result rows."""
    return result_rows(spark.read.schema(reply_schema(row_schema)).format(fmt).load(path))


def parse_reply_text(replies: DataFrame, text_col: str, row_schema: T.StructType) -> DataFrame:
    """Flatten replies held as JSON text in a string column."""
    parsed = replies.select(F.from_json(F.col(text_col), reply_schema(row_schema)).alias("_r"))
    return result_rows(parsed.select("_r.*"))
