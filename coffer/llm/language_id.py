"""Language identification in two steps: the family, then the language within it.

Texts become counts of hashed byte trigrams. Linear classifiers first choose
the language family; inside it, one linear support vector machine per pair of
languages votes, so that each machine only has to separate two close relatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from coffer.llm.common import sample_per_group

N_FEATURES = 1 << 13
UNKNOWN = "und"

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}


def family_of(lang: str) -> str:
    return next((family for family, members in FAMILIES.items() if lang in members), lang)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one column per family, then one per pair of languages of the same family; a last row of offsets."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray


def features(text: str) -> np.ndarray:
    """Frequencies of hashed byte trigrams of the lower-cased whole text, as square roots scaled to length one."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "ignore"), np.uint8)
    counts = np.zeros(N_FEATURES)
    for at in range(0, len(data), 1 << 20):  # bounded memory for very long texts
        b = data[at:at + (1 << 20) + 2].astype(np.uint32)
        mixed = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount(mixed >> np.uint32(19), minlength=N_FEATURES)
    roots = np.sqrt(counts)
    return (roots / max(np.linalg.norm(roots), 1e-9)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Linear support vector machine (squared hinge loss) for labels -1 and 1, by accelerated gradient descent.

    Both classes weigh the same, however many examples each has.
    """
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    y, share = y.astype(x.dtype), share.astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    rate = x.dtype.type(1 / (4 + penalty))
    for step in range(1, steps + 1):
        short = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - rate * (penalty * ahead - 2 * ((share * y * short) @ x))
        ahead, w = moved + (step - 1) / (step + 2) * (moved - w), moved
    return w


def train_language_model(docs: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Fit on up to ``per_language`` documents (doc_id, text, lang) of each language, in the order of a hash of their id.

    Whole texts are counted where they lie; only the counts, of a fixed size
    per text, are collected. None if no document has text and language.
    """
    chosen = sample_per_group(docs.filter("lang is not null"), "lang", per_language)
    count = F.pandas_udf(lambda texts: texts.map(lambda text: features(text).tobytes()), "binary")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.col("text").rlike(r"\p{L}"))
              .select("lang", "place", count("text").alias("features"))
              .toPandas().sort_values(["lang", "place"], ignore_index=True))
    if sample.empty:
        return None
    x = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, N_FEATURES)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    langs = sample["lang"].to_numpy()
    groups = np.array([family_of(lang) for lang in langs])
    languages, families = sorted(set(langs)), sorted(set(groups))
    pairs = [(a, b) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
    columns = [fit_svm(x, np.where(groups == family, 1.0, -1.0)) for family in families]
    for a, b in pairs:
        rows = (langs == a) | (langs == b)
        columns.append(fit_svm(x[rows], np.where(langs[rows] == a, 1.0, -1.0)))
    return LanguageModel(languages, families, pairs, np.stack(columns, axis=1))


def identify(text: str, model: LanguageModel) -> tuple[str, float]:
    """Language of a text and a confidence from 0 to 1, the weaker of the two decisions."""
    margins = features(text) @ model.weights[:-1] + model.weights[-1]
    by_family = margins[:len(model.families)]
    family = model.families[int(np.argmax(by_family))]
    votes = {lang: (0, 0.0) for lang in model.languages if family_of(lang) == family}
    weakest = float(by_family.max()) if len(model.families) > 1 else np.inf
    for (a, b), margin in zip(model.pairs, margins[len(model.families):]):
        if a in votes:
            won = a if margin >= 0 else b
            votes[won] = (votes[won][0] + 1, votes[won][1] + abs(float(margin)))
    best = max(votes, key=lambda lang: (votes[lang], lang))
    if votes[best][0]:
        weakest = min(weakest, votes[best][1] / votes[best][0])
    return best, float(1 / (1 + np.exp(-3 * weakest)))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) judged from the whole ``text``; existing columns of those names are replaced.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Repeated rows are judged alike.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def identify_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t or "", model) for t in texts], columns=["lang", "score"])

    judge = F.pandas_udf(identify_batch, "lang string, score double")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = docs.withColumns({"_judged": judge("text"), "_has_letter": has_letter})
    return judged.withColumns({
        "lang_pred": F.when(F.col("_has_letter"), F.col("_judged.lang")).otherwise(UNKNOWN),
        "score": F.when(F.col("_has_letter"), F.col("_judged.score")).otherwise(0.0),
    }).drop("_judged", "_has_letter")
