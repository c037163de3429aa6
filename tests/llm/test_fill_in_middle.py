"""Rearranged documents against a plain version on whole strings, and restored texts against the source."""

from __future__ import annotations

import hashlib
import random
import re

from coffer.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    """tokens, form, prefix, middle and output text of one document."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_documents():
    draw = random.Random(4)
    parts = ["a", "word", " ", "  ", "\n", "\t", "é", " ", "😀", "\u0085", "<", "P>"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "has <M> inside"), (None, "no id"), (1004, "x" * 100_000)]
    rows += [(1005 + i, "long text\n" * 20_000 + str(i)) for i in range(6)]
    return rows + [rows[7], rows[7], rows[-1], (rows[-1][0], "another text under the same id")]


def test_outputs_and_restored_texts(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, form string").repartition(5)
    pieces = fim.rearrange_documents(docs)
    expected = sorted(((doc_id, *plain_version(doc_id, text)) for doc_id, text in rows), key=repr)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, fim.join_pieces(pieces).collect()), key=repr) == expected

    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = sorted(((doc_id, *found[:4], sha(found[4]), sha(text or ""))
                      for doc_id, text in rows for found in [plain_version(doc_id, text)]), key=repr)
    assert sorted(map(tuple, fim.digest_documents(pieces).collect()), key=repr) == digests


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.digest_documents(fim.rearrange_documents(docs)).collect() == []
