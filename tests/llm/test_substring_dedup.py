"""Repeated strings against a search over all windows, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from coffer.llm import jobs, substring_dedup
from coffer.workspace import fresh_dir


def _expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for t in texts:
        removed = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                removed[i:i + length] = [True] * length
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        rows.append((bytes(b for b, r in zip(t, removed) if not r), len(t), sum(removed), spans))
    return rows


@pytest.mark.parametrize("crowd", [0, 5, 200])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    draw = random.Random(9)
    write = lambda n: "".join(draw.choice("ab é") for _ in range(n))
    passage, other = write(400), write(240)
    texts = [write(draw.randint(0, 400)) for _ in range(10)]
    texts += [write(draw.randint(0, 80)) + passage[draw.randint(0, 100):] + write(30) for _ in range(12)]
    texts += [other + passage, passage + other, other + write(1) + other, "a" * 700, "ab" * 250 + "c", None, "", texts[3], texts[3]]
    texts += [passage[:180] + "X" + passage[181:], write(60) + "b" * 161, write(3000) * 2]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    for length in (160,) if crowd == 5 else (200,):
        found = {r["doc_id"]: r for r in substring_dedup.dedup_substrings(docs, length).collect()}
        for i, expected in enumerate(_expected(texts, length)):
            r = found[i]
            assert (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) == expected, (i, length)


def test_repeated_passages_go_from_400_bytes_on(spark):
    draw = random.Random(5)
    write = lambda words, letters: " ".join("".join(draw.choices("abcdefgh", k=letters)) for _ in range(words))
    long, short = write(55, 8), write(55, 5)
    texts = [f"{write(40, 6)} {passage} {write(40, 6)}" for passage in (long, long, short, short, write(55, 8))] + [None, ""]
    folder = fresh_dir(spark, "repeated-passages")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = sorted(tuple(r) for r in jobs.remove_repeated_strings(spark, folder).collect())
    assert found == [(i, *sizes, hashlib.sha256(kept).hexdigest()) for i, (kept, *sizes) in enumerate(_expected(texts, 400))]
    assert [removed >= len(long) for _, _, removed, _, _ in found] == [True, True] + [False] * 5


def test_texts_longer_than_a_slab_keep_their_repeats(monkeypatch):
    text = bytes(random.Random(1).choices(range(256), k=5000))
    monkeypatch.setattr(substring_dedup, "GRAM", 32)
    monkeypatch.setattr(substring_dedup, "SLAB", 700)
    found = list(substring_dedup.text_segments(text, 60))
    assert sum(windows for _, _, _, windows, _ in found) == 5000 - 59
    monkeypatch.setattr(substring_dedup, "SLAB", 1 << 18)
    contents = {content for _, content, *_ in found}
    assert len(contents & {content for _, content, *_ in substring_dedup.text_segments(text, 60)}) > 0.9 * len(contents)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.dedup_substrings(docs).count() == 0
