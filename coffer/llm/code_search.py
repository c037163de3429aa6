"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments. Codes are hashed by the value of each
segment, and a query looks up segment values at distance 0, then 1, 2 and so
on. After segments have been searched to radii r_1, ..., r_m, every code
nearer than the sum of r_i + 1 has been seen; the search stops as soon as the
k-th best verified distance is below that.

Codes are spread over blocks of bounded size, queries over groups of bounded
size. Each task searches one block for one group, and the best of all blocks
are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, Window

from coffer.llm.common import stored

BITS = 64
BLOCK_CODES = 1 << 14
GROUP_QUERIES = 1 << 12


def sign_code(vector: Column) -> Column:
    """Bit i of the code is set if component i (of up to 64) is over zero. A null vector has no code."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _flips(width: int, distance: int) -> np.ndarray:
    return np.array([sum(1 << b for b in c) for c in combinations(range(width), distance)], np.int64)


def search_block(codes: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place, the places of its nearest distinct codes and their distances.

    All codes at the k-th best distance are given, so that ties can be settled later.
    """
    # About one code for each value of a segment keeps the lists short.
    width = int(np.clip(np.log2(max(len(codes), 2)), 4, 16))
    segments = [(at, min(width, BITS - at)) for at in range(0, BITS, width)]
    part = lambda values, at, size: (values >> np.uint64(at)).astype(np.int64) & ((1 << size) - 1)
    tables = []
    for at, size in segments:
        values = part(codes, at, size)
        tables.append((np.argsort(values, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << size))))))
    for place, query in enumerate(queries):
        seen = np.zeros(len(codes), bool)
        found, distances, covered, radius = np.empty(0, np.int64), np.empty(0, np.int64), 0, 0
        own = [int(part(query, at, size)) for at, size in segments]
        while len(found) < len(codes):
            for (order, offsets), (_, size), value in zip(tables, segments, own):
                if radius <= size:
                    values = value ^ _flips(size, radius)
                    lists = [order[offsets[v]:offsets[v + 1]] for v in values[offsets[values + 1] > offsets[values]]]
                    near = np.concatenate(lists) if lists else np.empty(0, np.int64)
                    near = near[~seen[near]]
                    seen[near] = True
                    found = np.concatenate((found, near))
                    distances = np.concatenate((distances, np.bitwise_count(codes[near] ^ query)))
                covered += 1
                if len(found) >= k and np.partition(distances, k - 1)[k - 1] < covered:
                    break
            else:
                radius += 1
                continue
            break
        best = distances <= (np.partition(distances, k - 1)[k - 1] if len(found) > k else BITS)
        yield place, found[best], distances[best]


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, neighbour_id, distance, rank: the ``k`` rows nearest to each query in Hamming distance.

    ``rows`` and ``queries`` have id and code (a 64-bit long). Ties go to the
    smaller id; a row with the query's own id is not its neighbour. Rows
    without a code are neither found nor searched for, and with fewer than
    k others all of them are given. Rows repeated in full count once.
    """
    rows = rows.select("id", "code").filter("code is not null").distinct()
    queries = queries.select("id", "code").filter("code is not null").distinct()
    # Of the rows that share a code only the k + 1 smallest ids can be among the nearest, one being the query itself.
    by_code = Window.partitionBy("code").orderBy("id")
    members = stored(rows.withColumn("place", F.row_number().over(by_code)).filter(F.col("place") <= k + 1)
                     .select("id", "code"), "code-members")
    distinct = members.select("code").distinct()
    wanted = stored(queries.select("code").distinct(), "query-codes")
    n_blocks = distinct.count() // BLOCK_CODES + 1
    n_groups = wanted.count() // GROUP_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")
    blocks = distinct.select("code", spread(n_blocks).alias("block"), every(n_groups).alias("group"))
    groups = wanted.select("code", spread(n_groups).alias("group"), every(n_blocks).alias("block"))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        codes, asked = block["code"].to_numpy("int64").view("uint64"), group["code"].to_numpy("int64").view("uint64")
        parts = [pd.DataFrame({"query": asked[q].view("int64"), "code": codes[found].view("int64"), "distance": distances})
                 for q, found, distances in (search_block(codes, asked, k + 1) if len(codes) else ())]
        return pd.concat(parts) if parts else pd.DataFrame({"query": [], "code": [], "distance": []})

    near = (blocks.groupBy("block", "group").cogroup(groups.groupBy("block", "group"))
            .applyInPandas(search, "query long, code long, distance int"))
    nearest = Window.partitionBy("query").orderBy("distance", "neighbour_id")
    best = (near.join(members.withColumnRenamed("id", "neighbour_id"), "code")
            .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1))
    ranked = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best, "query")
            .filter("query_id != neighbour_id").withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k).select("query_id", "neighbour_id", "distance", "rank"))
