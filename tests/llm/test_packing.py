"""Packed sequences: every token id once, no gaps, little padding, and placement as a plain search finds it."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from coffer.llm import packing


def plain_first_fit(sizes, capacity):
    """Sequence and offset of each piece by trying the sequences one after another."""
    free, places = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((s for s, room in enumerate(free) if room >= sizes[i]), len(free))
        if at == len(free):
            free.append(capacity)
        places[i] = (at, capacity - free[at])
        free[at] -= sizes[i]
    return [places[i] for i in range(len(sizes))]


@pytest.mark.parametrize("count", [1, 2, 7, 500])
def test_placement_equals_a_plain_search(count):
    draw = random.Random(count)
    sizes = [draw.choice([1, 3, draw.randint(1, 64), 64]) for _ in range(count)]
    sequences, offsets = packing.first_fit_decreasing(np.array(sizes), 64)
    assert list(zip(sequences.tolist(), offsets.tolist())) == plain_first_fit(sizes, 64)


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    """A small word tokenizer that the test makes up."""
    vocabulary = {word: i for i, word in enumerate(["?", "end", *(f"w{i}" for i in range(50))])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = tmp_path_factory.mktemp("tokenizer") / "words.json"
    tokenizer.save(str(path))
    return path


def test_every_id_lies_in_one_piece(spark, tokenizer_file):
    draw = random.Random(3)
    words = lambda n: " ".join(f"w{draw.randrange(60)}" for _ in range(n))
    rows = [(i, words(draw.randint(0, 80)), "clash") for i in range(400)]
    rows += [(1000, None, None), (1001, "", None), (1002, words(5000), None), (1003, words(63), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    packed = packing.pack_documents(docs, tokenizer_file, end_id=1, capacity=64, group_pieces=100).toPandas()

    encoder = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text, _ in rows:
        pieces = packed[packed["doc_id"] == doc_id].sort_values("start")
        ids = np.concatenate(pieces["ids"].to_list())
        assert ids.tolist() == encoder.encode(text or "").ids + [1]
        assert pieces["start"].tolist() == [0, *np.cumsum(pieces["ids"].map(len))[:-1]]
        assert set(pieces["doc_tokens"]) == {len(ids)}

    packed["length"] = packed["ids"].map(len)
    assert packed["sequence_id"].map(lambda s: s >> 32).nunique() > 3
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 64
    assert packed["length"].sum() >= 0.95 * 64 * packed["sequence_id"].nunique()


def test_remembered_words_give_the_ids_of_whole_texts(monkeypatch):
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {token: i for i, token in enumerate([*letters, "ab", "Ġab", "ĠĠ", "Ċ", "Ġa", ".."])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("Ġ", "ab"), ("Ġ", "Ġ"), ("Ġ", "a"), (".", ".")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|end|>"])
    monkeypatch.setattr(packing, "SLICE_CHARS", 50)
    monkeypatch.setattr(packing, "KNOWN_WORDS", 40)
    encoder = packing.TextEncoder(tokenizer.to_str())
    assert encoder.by_word
    draw = random.Random(8)
    parts = ["ab", "a", "b", " ", " ", "  ", "\n", "\t", "..", "'s", "7", "é", "\u00a0", "\u3000", "\x1c", "\x85", "²", "<|end|>", "x" * 70]
    for _ in range(500):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 60)))
        assert encoder(text).tolist() == tokenizer.encode(text).ids, repr(text)


def _byte_level(*merges):
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {token: i for i, token in enumerate([*letters, *map("".join, merges)])}
    tokenizer = Tokenizer(models.BPE(vocabulary, list(merges)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def test_words_are_merged_without_a_split_only_where_no_token_mixes_characters():
    merges = [("a", "b"), ("Ġ", "ab"), ("Ġ", "Ġ"), ("1", "2"), ("'", "s"), (".", "."), ("Ã", "©"), ("Ċ", "Ċ"), ("Ġ", "Ċ"), ("s", "a")]
    draw = random.Random(5)
    parts = ["ab", "a", "s", "12", "3", "'s", "'", ".", "-", "é", "ñ", "ж", "×", "\0", " ", " ", " ", "\n", "\n", "\t"]
    for mixed in ([], [("b", "1")], [("b", "Ġ")], [(".", "a")]):
        tokenizer = _byte_level(*merges, *mixed)
        encoder = packing.TextEncoder(tokenizer.to_str())
        assert (encoder.merger is None) == bool(mixed)
        for _ in range(1000):
            text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 40)))
            assert encoder(text).tolist() == tokenizer.encode(text).ids, repr(text)


def test_repeated_rows_and_no_rows(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "w1 w2")] * 3, "doc_id long, text string")
    packed = packing.pack_documents(docs, tokenizer_file, end_id=1, capacity=4).collect()
    assert len(packed) == 3 and len({(r["sequence_id"], r["offset"]) for r in packed}) == 3
    assert packing.pack_documents(docs.limit(0), tokenizer_file, end_id=1).collect() == []
