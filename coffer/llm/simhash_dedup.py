"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's shingles. To find fingerprints that differ in few bits, the bits
are grouped into parts, correlated bits together. If part i is searched up to
t_i differing bits and the sum of all t_i + 1 exceeds the allowed distance,
no pair is missed. The thresholds need not be equal: dynamic programming
takes those with the fewest candidates, as estimated from how often each
value of a part occurs. Candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from coffer.llm.common import stored
from coffer.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Buckets up to this many candidates are compared pair by pair, larger ones by shared neighbours.
PAIRWISE_BUCKET = 64


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; 0 if it has no words.

    Words are split at ASCII white space after lower-casing A-Z; a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    ends = ends[-n:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # bounded memory for very long texts
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                              for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint (long) of every row of ``docs`` (doc_id, text)."""
    def hash_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    of_text = F.pandas_udf(hash_batch, "long")
    return docs.select("doc_id", of_text(F.col("text").cast("binary")).alias("fingerprint"))


def _count_common_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    together = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = np.unpackbits(batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        together += (bits.T.astype(np.float64) @ bits.astype(np.float64)).astype(np.int64)
    rows, columns = np.indices(together.shape)
    yield pd.DataFrame({"a": rows.ravel(), "b": columns.ravel(), "n": together.ravel()})


def group_bits(prints: DataFrame, n_parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of nearly equal size, each grown from the bits most correlated with it."""
    counts = prints.mapInPandas(_count_common_bits, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    together = np.zeros((BITS, BITS))
    for row in counts.collect():  # 64 x 64 numbers
        together[row["a"], row["b"]] = row["n"]
    total, ones = max(prints.count(), 1), np.diag(together)
    spread = np.sqrt(np.maximum(ones * (total - ones), 1e-9))
    correlation = np.abs((together * total - np.outer(ones, ones)) / np.outer(spread, spread))
    np.fill_diagonal(correlation, 0)
    free, parts = set(range(BITS)), []
    for left in range(n_parts, 0, -1):
        size = len(free) // left
        part = [max(free, key=lambda b: (correlation[b, list(free)].sum(), -b))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: (correlation[b, part].sum(), -b)))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def allocate_thresholds(costs: list[list[float]], max_bits: int) -> list[int]:
    """Threshold per part, -1 to leave it out, with the least total cost that still misses no pair.

    ``costs[i][t]`` estimates the candidates of part i searched up to t bits.
    """
    best = {0: (0.0, [])}  # sum of (threshold + 1) so far -> cost, thresholds
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for covered, (spent, chosen) in best.items():
            for t in range(-1, max_bits - covered + 1):
                option = (spent + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if covered + t + 1 not in step or option < step[covered + t + 1]:
                    step[covered + t + 1] = option
        best = step
    return best[max_bits + 1][1]


def _candidate_costs(prints: DataFrame, parts: list[list[int]], max_bits: int) -> list[list[float]]:
    """Estimated candidates per part and threshold, from the frequency of every part value."""
    keyed = prints.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_mask(p))) for p in parts]))
                          .alias("part", "value"))
    sizes = keyed.groupBy("part", "value").count()
    pairs = {r["part"]: (r["pairs"], r["n"]) for r in sizes.groupBy("part").agg(
        F.sum(F.col("count") * F.least(F.col("count") - 1, F.lit(BITS + 1))).alias("pairs"), F.sum("count").alias("n")).collect()}
    costs = []
    for i, part in enumerate(parts):
        same, n = pairs.get(i, (0, 0))
        # Each searched value costs a probe and meets about as many fingerprints as the own value does.
        searched = [len(_flips(part, t)) for t in range(max_bits + 1)]
        costs.append([float((same + n) * s) for s in searched])
    return costs


def _flips(bits: list[int], threshold: int) -> list[int]:
    """Masks that change up to ``threshold`` of the given bits."""
    return [_mask(list(c)) for k in range(threshold + 1) for c in combinations(bits, k)]


def _probes(part: int, bits: list[int], threshold: int) -> Column:
    """Searched values of one part: its own value first, then all within the threshold."""
    own = F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)))
    masks = F.array(*[F.lit(m) for m in _flips(bits, threshold)])
    return F.transform(masks, lambda m: F.struct(
        F.lit(part).alias("part"), own.bitwiseXOR(m).alias("value"), (m == 0).alias("own")))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all of the distinct ``fingerprint`` values differing in up to ``max_bits`` bits (0 to 2).

    Every linked pair is within the distance. In large buckets, two
    fingerprints within two bits are linked through a value one bit away from
    both: such a value has at most 65 fingerprints around it, so no bucket is
    ever compared pair by pair, however many near copies it holds.
    """
    parts = group_bits(prints, max_bits + 1)
    thresholds = allocate_thresholds(_candidate_costs(prints, parts, max_bits), max_bits)
    searched = F.flatten(F.array(*[_probes(i, p, t) for i, (p, t) in enumerate(zip(parts, thresholds)) if t >= 0]))
    keyed = prints.select("fingerprint", F.explode(searched).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("part", "value").count().filter("count > 1")
    keyed = stored(keyed.join(sizes, ["part", "value"]), "simhash-buckets")

    small = keyed.filter(F.col("count") <= PAIRWISE_BUCKET)
    found = small.filter("own").select("part", "value", F.col("fingerprint").alias("a")).join(
        small.select("part", "value", F.col("fingerprint").alias("b"), "own"), ["part", "value"])
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = found.filter((F.col("a") < F.col("b")) | ~F.col("own")).filter(
        (F.col("a") != F.col("b")) & (differing <= max_bits)).select("a", "b")

    crowded = keyed.filter(F.col("count") > PAIRWISE_BUCKET).select("fingerprint").distinct()
    around = F.array(*[F.lit(m) for m in _flips(list(range(BITS)), min(max_bits, 1))])
    shared = (crowded.select("fingerprint", F.explode(F.transform(around, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("near"))
              .groupBy("near").agg(F.sort_array(F.collect_set("fingerprint")).alias("all")).filter(F.size("all") > 1))
    if max_bits == 1:  # only a fingerprint itself is within one bit of all the others around it
        shared = shared.filter(F.array_contains("all", F.col("near"))).select(
            F.col("near").alias("a"), F.explode("all").alias("b"))
    else:
        shared = shared.select(F.col("all")[0].alias("a"), F.explode("all").alias("b"))
    return pairs.union(shared.filter("a != b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (long), component_id for every row of ``docs`` (doc_id, text).

    Fingerprints that differ in up to ``max_bits`` bits (0, 1 or 2) are
    linked; component_id is the smallest doc_id reachable over links. Null,
    empty and wordless texts have fingerprint 0 and link like any other.
    Repeated rows each give a row. Other columns are left out.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    links = close_pairs(firsts.select("fingerprint"), max_bits)
    groups = connected_components(links)
    named = groups.join(firsts, groups["node"] == firsts["fingerprint"]).select("node", "component", "first_doc")
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    grouped = named.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    of_print = firsts.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_doc").alias("component_id"))
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
