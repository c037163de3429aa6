"""Quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is built from texts labelled good, the other from texts
labelled bad. A text like the good ones compresses better with the first. The
difference of the two sizes over their sum, calibrated by a logistic curve on
labelled texts that neither dictionary has seen, is the probability that the
text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

from coffer.llm.common import sample_per_group

BLOCK_BYTES = 4096
DICTIONARY_BYTES = 100_000
#: Dictionaries gather segments of this length, chosen by how often their strings of MATCH_BYTES occur.
SEGMENT_BYTES, MATCH_BYTES = 2000, 8
#: Added to the sum of both sizes, so that a few words cannot tip the score.
SMOOTHING_BYTES = 100
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _blocks(text: bytes) -> list[bytes]:
    return [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]


def size_difference(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """(bad size - good size) / (bad size + good size + smoothing) per text, 0 for an empty one.

    Whole texts are compressed in blocks, so that a long text does not
    outgrow the dictionary.
    """
    packers = []
    for content in (bad, good):
        words = zstandard.ZstdCompressionDict(content)
        words.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))
    differences = np.zeros(len(texts))
    for i, text in enumerate(texts):
        blocks = _blocks(text)
        bad_size, good_size = (sum(len(p.compress(b)) for b in blocks) for p in packers)
        if blocks:
            differences[i] = (bad_size - good_size) / (bad_size + good_size + SMOOTHING_BYTES)
    return differences


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int) -> pd.DataFrame:
    """text (bytes), good: up to ``per_class`` documents of each label in the order of a hash of their id.

    ``labels`` has doc_id and good (boolean). Only the chosen ids travel to
    the documents, and only the chosen texts come back, each as a whole.
    """
    chosen = sample_per_group(labels.filter("good is not null").dropDuplicates(["doc_id"]), "good", per_class)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
            .select("good", "place", F.col("text").cast("binary").alias("text"))
            .toPandas().sort_values(["good", "place"], ignore_index=True))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, lightly held back so that separable data stay finite."""
    design = np.column_stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    penalty = np.diag([1e-4, 1e-4])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - penalty @ weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + penalty
        weights = weights + np.clip(np.linalg.solve(curvature, gradient), -20, 20)
    return float(weights[0]), float(weights[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel | None:
    """Fit on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, good).

    Two thirds of the sample fill the dictionaries and one third sets the
    curve. None if a class has too few texts to learn from.
    """
    sample = sample_labelled(docs, labels, per_class)
    for_curve = sample.index % 3 == 0
    contents = []
    for good in (True, False):
        texts = list(sample.loc[~for_curve & (sample["good"] == good), "text"])
        if sum(map(len, texts)) < 1024 or not (sample["good"][for_curve] == good).any():
            return None
        contents.append(_dictionary(texts))
    rest = sample[for_curve]
    x = size_difference(list(rest["text"]), *contents)
    slope, offset = fit_logistic(x, rest["good"].to_numpy(float))
    return QualityModel(*contents, slope, offset)


def _dictionary(texts: list[bytes]) -> bytes:
    """Dictionary content learned from whole texts."""
    size = min(DICTIONARY_BYTES, sum(map(len, texts)) // 8)
    try:
        return zstandard.train_dictionary(size, texts, k=SEGMENT_BYTES, d=MATCH_BYTES, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        # Small samples cannot train a dictionary; their text itself, an equal share of each, then serves as one.
        return b"\n".join(text[:DICTIONARY_BYTES // len(texts)] for text in texts)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that ``text`` is good; an existing column of that name is replaced.

    Null and empty texts score what the curve gives for no difference, and
    every text scores 0.5 without a model. Repeated rows score alike.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    def score_batch(texts: pd.Series) -> pd.Series:
        x = size_difference([t or b"" for t in texts], model.good, model.bad)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500))))

    return docs.withColumn("score", F.pandas_udf(score_batch, "double")(F.col("text").cast("binary")))
