"""The corpus operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import hashlib
import os
import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from coffer.llm import (chat_format, code_search, decontaminate, fill_in_middle, language_id, line_dedup, mixing, packing,
                        quality, simhash_dedup, substring_dedup, url_filter, whitening)
from coffer.llm.common import id_remainder, stored

#: Which hosts and sections are known to be wanted or not.
URL_POLICY = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
NEIGHBOURS = 10
QUERY_EVERY = 50
QUALITY_THRESHOLD = 0.3
#: Below 1, so that small sources are repeated more than large ones.
SOURCE_EXPONENT = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Embedding entries become whole numbers of this fraction, moved up to be positive.
EMBEDDING_STEPS, EMBEDDING_OFFSET = 1024, 100_000
COMPONENTS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def hex64(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest in sign code to every fiftieth one."""
    codes = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code_search.sign_code(F.col("embedding")).alias("code"))
    return code_search.nearest_codes(codes, codes.filter(F.col("id") % QUERY_EVERY == 0), NEIGHBOURS)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_POLICY)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digest of every document after all strings of 400 bytes that occur twice are gone."""
    return substring_dedup.dedup_substrings(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", hex64(F.col("fingerprint")))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of which items."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
    for batch in batches:
        rows = []
        for conv in batch.itertuples(index=False):
            turns = chat_format.read_turns(conv.formatted)
            loss = "".join(chat_format.read_loss_texts(conv.formatted, conv.token_starts, conv.token_ends, conv.loss_mask))
            rows.append((conv.conv_id, len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)),
                         len(loss), sha(loss), len(conv.formatted), len(conv.input_ids)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens"])


def digest_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the formatted text and its loss mask.

    The tokenizer defaults to the byte-level one in the folder that
    TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or _default_tokenizer()
    return chat_format.format_conversations(turns, tokenizer_file).mapInPandas(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long")


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled mixture of all documents in which small sources weigh more than they do in the corpus."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.natural_weights(docs, SOURCE_EXPONENT))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the fifth of all ids that is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = _table(spark, data_dir, "labels").filter(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter of all ids that is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language_id.train_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fill_in_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and digests of every document after half of them are rearranged to have their middle last."""
    return fill_in_middle.digest_documents(fill_in_middle.rearrange_documents(_table(spark, data_dir, "documents")))


def _little_endian_crc(ids: pa.Array) -> pa.Array:
    values, edges = ids.flatten().to_numpy().astype("<u4", copy=False), np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())


def pack_training_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its token ids."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file or _default_tokenizer(),
                                    END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", F.size("ids").cast("long").alias("length"),
                         F.arrow_udf(_little_endian_crc, "long")("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vector_id, vector (whole numbers) of the embeddings that have all their entries; a shorter one lacks some."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    length = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    steps = F.transform(entries, lambda e: F.floor(e * EMBEDDING_STEPS) + EMBEDDING_OFFSET)
    return (embeddings.filter(F.col("embedding").isNotNull() & (F.size("embedding") == length) & finite)
            .select(F.col("vec_id").alias("vector_id"), steps.alias("vector")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the leading principal components of all, in units of their deviation."""
    vectors = stored(whole_vectors(_table(spark, data_dir, "embeddings")), "whole-vectors")
    model = whitening.fit_whitening(vectors, COMPONENTS)
    if model is None:
        model = whitening.Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vector_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("vector_id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))
