"""Remove every long string that also occurs elsewhere in the corpus.

A window is a run of ``length`` bytes; each window that starts at two places
or more goes, at all of them. Comparing all windows of a corpus would mean a
row per byte, so windows are first gathered by their anchor, the smallest
hash of all ``GRAM``-byte strings inside. Equal windows have equal anchors.
Neighbouring windows mostly share one and form a segment, and segments are
what is shuffled. Segments with an anchor of their own are unique. Segments
of equal content repeat as a whole. Only where one anchor has several
contents, around the edges of repeated passages, are single windows compared.
Groups of such segments have their suffixes sorted by external induction;
windows that repeat are neighbours there and share ``length`` bytes. Anchors so
common that no single task should hold them have the hashes of their windows
counted by a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from coffer.llm.common import stored
from coffer.llm.rolling_hash import rolling_hashes
from coffer.llm.suffix_sort import sorted_suffixes

GRAM = 128
#: Windows handled at once, which bounds the memory for very long texts.
SLAB = 1 << 18
#: Windows of a segment at most, so that long stretches of one character are sorted in pieces.
LONGEST = 4096
#: Anchors with up to this many segments are compared inside a task, a few thousand segments at a time.
CROWD = 200
SEGMENTS_PER_GROUP = 4000
#: Hashes of repeated windows that are handed to a segment at once.
HASHES_PER_LIST = 10_000


def _slabs(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(text) - length + 1, SLAB):
        yield at, np.frombuffer(text, np.uint8, min(SLAB + length - 1, len(text) - at), at)


def text_segments(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """anchor, content, start, windows, recurs for each segment; ``recurs`` if its anchor occurs in it twice."""
    spread = length - GRAM + 1
    for at, data in _slabs(text, length):
        grams, = rolling_hashes(data, (GRAM,))
        smallest, covered = grams, 1
        while covered < spread:
            step = min(covered, spread - covered)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            covered += step
        edges = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, [len(smallest)]))
        anchors, edges, whole = smallest[edges[:-1]], edges.tolist(), memoryview(text)
        for anchor, signed, first, end in zip(anchors, anchors.view(np.int64).tolist(), edges, edges[1:]):
            for a in range(first, end, LONGEST):
                b = min(a + LONGEST, end)
                content = xxhash.xxh3_64_intdigest(whole[at + a:at + b + length - 1])
                recurs = np.count_nonzero(grams[a:b + spread - 1] == anchor) > 1
                yield signed, content - (1 << 63), at + a, b - a, recurs


def segments(docs: DataFrame, length: int) -> DataFrame:
    """All segments of ``docs`` (doc_id, text)."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame([(doc_id, *segment) for doc_id, text in zip(part["doc_id"], part["text"])
                                    for segment in text_segments(text, length)],
                                   columns=["doc_id", "anchor", "content", "start", "windows", "recurs"])

    long_enough = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.octet_length("text") >= length)
    return long_enough.mapInPandas(cut, "doc_id long, anchor long, content long, start int, windows int, recurs boolean")


def _cut_segments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` (doc_id, start, windows, ...) with ``bytes``, the text that its windows cover."""
    parts = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*[c for c in wanted.columns if c != "doc_id"])).alias("parts"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(parts.hint("shuffle_hash"), "doc_id")
    return (texts.select("doc_id", "text", F.explode("parts").alias("part")).select(
        "doc_id", "part.*", F.substring("text", F.col("part.start") + 1, F.col("part.windows") + length - 1).alias("bytes")))


def _window_hashes(group: pd.DataFrame, length: int) -> np.ndarray:
    return np.concatenate([rolling_hashes(np.frombuffer(b, np.uint8), (length,))[0] for b in group["bytes"]])


def _marked_runs(group: pd.DataFrame, marked: np.ndarray) -> pd.DataFrame:
    """doc_id, start, windows of each run of marked windows within one segment of a group."""
    windows = group["windows"].to_numpy()
    segment, first = np.repeat(np.arange(len(group)), windows), np.cumsum(windows) - windows
    edges = np.flatnonzero(np.concatenate(([True], (marked[1:] != marked[:-1]) | (segment[1:] != segment[:-1]), [True])))
    starts, sizes = edges[:-1][marked[edges[:-1]]], np.diff(edges)[marked[edges[:-1]]]
    of = segment[starts]
    return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[of], "start": group["start"].to_numpy()[of] + starts - first[of],
                         "windows": sizes})


def _compare_in_task(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of windows that occur twice or more in a group of segments, from the sorted suffixes of their texts."""
    windows, sizes = group["windows"].to_numpy(), group["bytes"].map(len).to_numpy() + 1
    repeated = np.zeros(sizes.sum() + 1, bool)
    last = np.zeros(1, np.int32)
    for at, shared in sorted_suffixes(list(group["bytes"]), length):
        same = shared >= length
        repeated[at[same]] = True
        repeated[np.append(last, at[:-1])[same]] = True
        last = at[-1:]
    # Only the first positions of each text start a window.
    of_windows = np.arange(windows.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows)
    return _marked_runs(group, repeated[of_windows] | np.repeat(group["copies"].to_numpy() > 1, windows))


def _compare_by_shuffle(crowded: DataFrame, length: int) -> DataFrame:
    """The same for anchors of any number of segments: hashes are counted by a shuffle, and each segment gets those that repeat."""
    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                found = pd.DataFrame({"anchor": np.repeat(part["anchor"].to_numpy(), part["windows"]), "copies": np.repeat(part["copies"].to_numpy(), part["windows"]),
                                      "hash": _window_hashes(part, length).view(np.int64)})
                yield found.groupby(["anchor", "hash"], as_index=False, sort=False)["copies"].sum()[["anchor", "copies", "hash"]]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.iloc[at:at + 1]
                yield _marked_runs(row, np.isin(_window_hashes(row, length).view(np.int64), row["repeated"].iloc[0]))

    hashes = stored(crowded.select("anchor", "windows", "copies", "bytes")
                    .mapInPandas(hash_windows, "anchor long, copies int, hash long")
                    .groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).filter("n > 1").drop("n"), "repeated-windows")
    lists = (hashes.join(hashes.groupBy("anchor").count(), "anchor")
             .groupBy("anchor", F.pmod("hash", F.ceil(F.col("count") / HASHES_PER_LIST)).alias("list"))
             .agg(F.collect_list("hash").alias("repeated")).drop("list"))
    return crowded.join(lists, "anchor").mapInPandas(mark, "doc_id long, start int, windows int")


def _compare_windows(docs: DataFrame, unsure: DataFrame, length: int) -> DataFrame:
    """doc_id, start, windows: the windows of ``unsure`` that occur twice or more.

    ``unsure`` has anchor, n (segments with it), doc_id, start, windows and
    copies, up to 2.
    """
    cut = stored(_cut_segments(docs, unsure, length), "unsure-segments")
    few = cut.filter(F.col("n") <= CROWD)
    n_groups = few.count() // SEGMENTS_PER_GROUP + 1
    in_task = few.groupBy(F.pmod("anchor", F.lit(n_groups))).applyInPandas(
        lambda group: _compare_in_task(group, length), "doc_id long, start int, windows int")
    return in_task.union(_compare_by_shuffle(cut.filter(F.col("n") > CROWD), length))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, start, windows: runs of neighbouring windows that also occur elsewhere; runs may touch or overlap."""
    found = stored(segments(docs, length), "segments")
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ"), F.max("recurs").alias("recur")
    ).filter("n > 1 or recur").select("anchor", "n", (F.col("differ") | F.col("recur")).alias("unsure"))
    found = stored(found.join(anchors, "anchor").drop("recurs"), "repeated-anchors")
    contents = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("one"), F.first("unsure").alias("unsure"), F.first("n").alias("n"))
    contents = stored(contents, "segment-contents")
    whole = found.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "start", "windows")
    # One copy of each content stands for all of them.
    unsure = contents.filter("unsure").select("anchor", "n", "one.*", F.least("copies", F.lit(2)).cast("int").alias("copies"))
    return whole.union(_compare_windows(docs, unsure, length))


def _cut(texts: pd.Series, runs: pd.Series, length: int) -> pd.DataFrame:
    rows = []
    for text, spans in zip(texts, runs):
        text = text or b""
        if spans is None or not len(spans):
            rows.append((text, 0, 0))
            continue
        depth = np.zeros(len(text) + 1, np.int32)
        np.add.at(depth, [s["start"] for s in spans], 1)
        np.add.at(depth, [s["start"] + s["windows"] + length - 1 for s in spans], -1)
        removed = np.cumsum(depth[:-1]) > 0
        n_spans = int(removed[0]) + np.count_nonzero(removed[1:] & ~removed[:-1])
        rows.append((np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), n_spans))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def dedup_substrings(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, kept (bytes), n_bytes, n_removed, n_spans for every row of ``docs`` (doc_id, text).

    Each UTF-8 byte that lies in a string of ``length`` bytes which starts
    anywhere else too, in the same or another document, is removed; ``kept``
    joins the rest and may cut a character in two. ``n_spans`` counts the
    removed runs. Null counts as empty. A repeated row is a copy, so both
    lose their long strings; rows with one doc_id must have one text. Other
    columns are left out.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM} bytes")
    runs = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("runs"))
    cut = F.pandas_udf(lambda texts, runs: _cut(texts, runs, length), "kept binary, n_removed long, n_spans long")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(runs.hint("shuffle_hash"), "doc_id", "left")
    return texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        cut("text", "runs").alias("cut")).select("doc_id", "n_bytes", "cut.*")
