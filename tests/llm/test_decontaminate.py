"""Benchmark passages found by winnowing against a word-by-word search, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from coffer.llm import decontaminate


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in runs:
                hit |= set(range(at, at + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit)


@pytest.mark.parametrize("short_items", [False, True])
def test_contamination_equals_word_by_word_search(spark, short_items):
    draw = random.Random(11)
    vocabulary = ["the", "of", "a", "\u00c9t\u00e9", "x9", "Zug"]
    write = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, write(draw.randint(10, 16))) for i in range(12)] + [(50, None), (51, " ,. "), (2, "other words here for a repeated item id now ok")]
    if short_items:
        items += [(20, "the of"), (21, "x9 x9 Zug a the"), (100, "ZUG")]
    texts = [write(draw.randint(0, 60)) for _ in range(30)]
    texts += [f"{write(5)} {items[i][1].upper()} {write(4)}" for i in range(6)] + [None, "", "...", items[3][1] * 3]
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in enumerate(texts)], "doc_id long, text string, words string, contaminated boolean")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_contamination(docs, benchmark).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) == _expected(text, items, 10), text


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two three")] * 2, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    rows = decontaminate.find_contamination(docs, none).collect()
    assert [(r["doc_id"], r["n_words"], r["contaminated"]) for r in rows] == [(1, 3, False)]
    assert decontaminate.find_contamination(docs.limit(0), none).count() == 0
