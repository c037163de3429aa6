"""Duplicate detection against brute-force versions on small made-up texts."""

from __future__ import annotations

import random

import xxhash

from coffer.llm import components, line_dedup, simhash_dedup

DOCS = "doc_id long, text string, source string, rank int, component_id string"


def _docs(spark, texts):
    """Documents with extra columns whose names clash with results and helpers."""
    return spark.createDataFrame([(i, t, "s", 1, "x") for i, t in enumerate(texts)], DOCS)


def _expected_lines(texts, min_lines, min_words=50):
    """Texts without lines inside any run of min_lines lines or min_words words that also starts earlier."""
    seen, kept = set(), []
    for text in texts:
        if text is None:
            kept.append(None)
            continue
        lines = text.split("\n")
        removed = set()
        for at in range(len(lines)):
            for end in range(at + 1, min(at + min_lines, len(lines)) + 1):
                run = tuple(lines[at:end])
                if run in seen and (len(run) == min_lines or len(" ".join(run).split()) >= min_words):
                    removed |= set(range(at, end))
                seen.add(run)
        kept.append("\n".join(x for i, x in enumerate(lines) if i not in removed))
    return kept


def test_line_dedup_equals_brute_force(spark):
    draw = random.Random(3)
    texts = ["\n".join(draw.choice("abc") for _ in range(draw.randint(1, 12))) for _ in range(40)]
    texts += [None, "", "a\na\na\na\na\na", texts[0], texts[0], "\n\n\n\n"]
    for min_lines in (1, 2, 3, 5):
        found = {r["doc_id"]: r for r in line_dedup.dedup_lines(_docs(spark, texts), min_lines).collect()}
        expected = _expected_lines(texts, min_lines)
        assert [found[i]["text"] for i in range(len(texts))] == expected
        assert found[0]["component_id"] == "x"


def test_line_dedup_takes_long_passages_of_few_lines(spark):
    draw = random.Random(4)
    lines = ["", "a", "b  b", "c c\tc c", "d d d d d d", "e e e e e e e e e"]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randint(1, 6))) for _ in range(40)]
    for min_lines, min_words in ((3, 6), (5, 12)):
        found = line_dedup.dedup_lines(_docs(spark, texts), min_lines, min_words).orderBy("doc_id").collect()
        assert [r["text"] for r in found] == _expected_lines(texts, min_lines, min_words)


def test_line_dedup_deletes_a_long_line_and_keeps_a_short_one_by_default(spark):
    passage, unspaced, short = " ".join(f"word{i}" for i in range(50)), "\u6587\u5b57" * 25, " ".join(["word"] * 49)
    texts = [f"{passage}\n{unspaced}\n1\n{short}", f"2\n{passage}\n3\n{short}\n4", passage, f"5\n{unspaced}"]
    found = line_dedup.dedup_lines(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], f"2\n3\n{short}\n4", "", "5"]
    assert [r["n_removed"] for r in found] == [0, 1, 1, 1]


def test_line_dedup_of_an_empty_table_and_of_repeated_rows(spark):
    docs = _docs(spark, ["a\nb\nc", "a\nb\nc"])
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0
    twice = docs.filter("doc_id = 0").union(docs.filter("doc_id = 0"))
    assert [r["text"] for r in line_dedup.dedup_lines(twice).collect()] == ["a\nb\nc"] * 2
    assert [r["text"] for r in line_dedup.dedup_lines(twice, min_words=2).collect()] == ["a\nb\nc"] * 2


def test_simhash_bits_are_majorities_of_shingle_hashes():
    text = "One  two\nTHREE four\tfive \u00c9t\u00e9"
    shingles = ["one two three", "two three four", "three four five", "four five \u00c9t\u00e9"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash_dedup.simhash(text.encode(), 3) % (1 << 64) == expected
    assert simhash_dedup.simhash(b"A b", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash_dedup.simhash(None, 3) == simhash_dedup.simhash(b" \n", 3) == 0


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


def _components(codes, max_bits):
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i] ^ codes[j]).count("1") <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_close_fingerprints_are_linked_like_by_brute_force(spark):
    """Includes a crowd of near copies, larger than the buckets that are compared pair by pair."""
    draw = random.Random(5)
    codes = [draw.getrandbits(64) for _ in range(60)]
    for centre in codes[:6]:
        for _ in range(8):
            codes.append(codes[-1] ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) * draw.randint(0, 1))
            codes.append(centre ^ (1 << draw.randrange(64)))
    codes += [codes[7] ^ (1 << a) ^ (1 << b) for a in range(0, 40, 2) for b in range(1, 20, 3)]
    codes = sorted(set(codes))
    prints = spark.createDataFrame([(_signed(c),) for c in codes], "fingerprint long")
    for max_bits in (0, 1, 2):
        links = simhash_dedup.close_pairs(prints, max_bits)
        joined = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
        found = [joined.get(_signed(c), _signed(c)) for c in codes]
        expected = _components(codes, max_bits)
        assert len({*zip(found, expected)}) == len(set(found)) == len(set(expected))


def test_near_duplicates_name_the_smallest_document(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), None, " ".join(words), "", "something else here", " ".join(words).upper()]
    found = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(6)] == [0, 1, 0, 1, 4, 0]
    assert simhash_dedup.near_duplicates(_docs(spark, ["a"]).limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_thresholds_cover_the_distance_at_least_cost():
    assert simhash_dedup.allocate_thresholds([[5, 50, 500], [5, 50, 500], [5, 50, 500]], 2) == [0, 0, 0]
    assert simhash_dedup.allocate_thresholds([[1, 2, 90], [900, 999, 999], [1, 50, 999]], 2) == [1, -1, 0]


def test_bit_groups_keep_correlated_bits_together(spark):
    draw = random.Random(1)
    codes = [draw.getrandbits(64) & ~0b11111 | 0b11111 * draw.getrandbits(1) for _ in range(500)]
    parts = simhash_dedup.group_bits(spark.createDataFrame([(_signed(c),) for c in codes], "fingerprint long"), 3)
    assert sorted(b for p in parts for b in p) == list(range(64))
    assert any({0, 1, 2, 3, 4} <= set(p) for p in parts)
