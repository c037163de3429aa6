"""Pack token sequences of documents into training sequences of a fixed size, with little padding.

Documents are encoded and cut at the sequence size. The pieces are dealt into
random groups of bounded size, and each group is packed on its own: largest
piece first, each into the first sequence with room for it. A tournament tree
over the free room finds that sequence in a logarithmic number of steps.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

#: Pieces that one group holds on average, at most.
GROUP_PIECES = 2048
#: Long texts are encoded in slices of about this size, which bounds the memory that their words take.
SLICE_CHARS = 1 << 20
#: Ids that a task gathers before it passes rows on.
HELD_IDS = 1 << 18
#: Words whose ids a Python worker remembers, and how long such a word may be.
KNOWN_WORDS, WORD_CHARS = 200_000, 64
#: How byte-level tokens write a space and a line break.
BYTE_LEVEL_SPACES = ("Ġ", "Ċ")
#: Settings with which a tokenizer's model treats a word differently when others stand beside it.
WHOLE_WORD_OPTIONS = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")

PIECES = "doc_id long, start long, doc_tokens long, ids array<int>"
PACKED = "doc_id long, start long, doc_tokens long, ids array<int>, sequence_id long, offset long"


class TextEncoder:
    """Token ids of whole texts; where words cannot affect each other, the ids of frequent ones are remembered.

    A byte-level tokenizer never joins white space to what stands before it.
    The ids of a text are then those of its words in a row, each with the white
    space before it, and looking a word up is much cheaper than encoding it
    again. Texts that hold one of the tokenizer's added tokens are encoded as a
    whole.

    Before it merges characters, the tokenizer splits a text into letters,
    digits and signs, which takes about as long. Where no token mixes these,
    the merges alone keep them apart, and new words in Latin letters are
    encoded without the split.
    """

    #: Unicode's white space; Python's own class has four control characters more.
    SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
    NEXT_WORD = re.compile(f" (?=[^{SPACE}])")
    SPACED = re.compile(f"[ \n][^{SPACE}]+")
    #: Without the apostrophe, as the split also parts endings like 's.
    LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-ɏ", "!-&(-/:-@[-`{-~"
    LATIN = re.compile(f"[ \n][{LETTERS}0-9{SIGNS}]+")

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {"": b""}
        settings = json.loads(tokenizer)
        splitter = settings["pre_tokenizer"] or {}
        self.by_word = (settings["normalizer"] is None and splitter.get("type") == "ByteLevel"
                        and splitter["use_regex"] and not splitter["add_prefix_space"])
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(BYTE_LEVEL_SPACES)]] = True
        self.added = [token["content"] for token in settings["added_tokens"]]
        self.merger = self._merger(settings["model"], set(vocabulary).difference(self.added)) if self.by_word else None

    def _merger(self, model: dict, vocabulary: set[str]) -> Tokenizer | None:
        """The tokenizer without its split, if that gives the same ids for all words of ``LATIN``."""
        unsplit = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = "".join(re.findall(f"[{self.LETTERS}]", "".join(map(chr, range(0x250)))))
        written = "".join(set(unsplit.pre_tokenize_str(letters)[0][0]))
        space = "".join(BYTE_LEVEL_SPACES)
        mixed = re.compile(f"(?![{space}]+$|[{space}]?(?:[{written}]+|[0-9]+|[{self.SIGNS}]+)$)[{space}{written}0-9{self.SIGNS}]+$")
        if model["type"] != "BPE" or any(model.get(option) for option in WHOLE_WORD_OPTIONS) or any(map(mixed.match, vocabulary)):
            return None
        merger = Tokenizer(self.tokenizer.model)
        merger.pre_tokenizer = unsplit
        return merger

    def _encode(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _encode_spaced(self, words: list[str], tokenizer: Tokenizer | None) -> Iterable[tuple[str, bytes]]:
        if not words:
            return ()
        # Together they make a text of their own, in which only the first token of a word starts with a space or line break.
        ids = self._encode("".join(words), tokenizer)
        edges = (np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * ids.itemsize).tolist()
        content = ids.tobytes()
        return zip(words, [content[a:b] for a, b in zip(edges, edges[1:])])

    def _new_words(self, words: list[str]) -> tuple[list[str], set[str]]:
        """The words to encode: those that need no split, and the others."""
        new = set(words).difference(self.known)
        latin = list(filter(self.LATIN.fullmatch, new)) if self.merger else []
        return latin, new.difference(latin)

    def _encode_words(self, text: str) -> bytes:
        words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        latin, others = self._new_words(words)
        if "\0" in text or any(w[-1].isspace() for w in others):  # white space of several characters, or at the end
            words = self.WORDS.findall(text)
            latin, others = self._new_words(words)
        found = dict(self._encode_spaced(latin, self.merger))
        spaced = list(filter(self.SPACED.fullmatch, others))
        found.update(self._encode_spaced(spaced, self.tokenizer))
        found.update((w, self._encode(w).tobytes()) for w in others.difference(spaced))
        self.known.update(found)
        content = b"".join(map(self.known.__getitem__, words))
        full = len(self.known) > KNOWN_WORDS  # frequent words come early and stay
        for word in found:
            if full or len(word) > WORD_CHARS or word[-1].isspace():
                del self.known[word]
        return content

    def __call__(self, text: str) -> np.ndarray:
        if not self.by_word or any(token in text for token in self.added):
            return self._encode(text)
        parts, at = [], 0
        while at < len(text):
            following = self.NEXT_WORD.search(text, at + SLICE_CHARS)
            end = following.start() if following else len(text)
            parts.append(self._encode_words(text[at:end]))
            at = end
        return np.frombuffer(b"".join(parts), np.int32)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of a Python worker, kept from task to task."""
    return TextEncoder(tokenizer)


def encode_pieces(docs: DataFrame, tokenizer_file: str | Path, end_id: int, capacity: int) -> DataFrame:
    """Token ids of the whole texts of ``docs`` (doc_id, text), each followed by ``end_id``, cut every ``capacity`` ids.

    One row per piece: doc_id, start (ids before it), doc_tokens (ids of the
    document) and ids. Null texts are empty and so give ``end_id`` alone.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for place, (doc_id, text) in enumerate(zip(*batch.columns), 1):
                ids = np.append(encoder(text.as_py() or ""), np.int32(end_id))
                rows += [(doc_id.as_py(), at, len(ids), ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                held += len(ids)
                if held > HELD_IDS or place == batch.num_rows:
                    owners, starts, totals, pieces = zip(*rows)
                    ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owners, pa.int64()), pa.array(starts, pa.int64()), pa.array(totals, pa.int64()),
                         pa.ListArray.from_arrays(ends, np.concatenate(pieces))], ["doc_id", "start", "doc_tokens", "ids"])
                    rows, held = [], 0

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


class RoomTree:
    """Tournament tree over sequences: every node knows the most free room below it."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Place ``size`` tokens in the first sequence with room; its number and the room it had before."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        before = room[node]
        room[node] = before - size
        place, node = node - self.leaves, node // 2
        while node:
            room[node] = max(room[2 * node], room[2 * node + 1])
            node //= 2
        return place, before


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset in it for every piece, largest pieces first, ties in the given order."""
    tree = RoomTree(len(sizes), capacity)
    sequences, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        sequences[i], room = tree.take(int(sizes[i]))
        offsets[i] = capacity - room
    return sequences, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str | Path, end_id: int, capacity: int = 2048,
                   group_pieces: int = GROUP_PIECES, seed: int = 0) -> DataFrame:
    """Pack all ``docs`` (doc_id long, text) into sequences of at most ``capacity`` token ids.

    One row per piece of a document: doc_id, start (ids of the document before
    it), doc_tokens (ids of the document, its end included), ids, sequence_id
    and offset (where it lies there). Every id is in exactly one piece, and the
    pieces of a sequence leave no gap. Only texts over ``capacity`` ids are cut.
    Null texts are empty, repeated rows are packed once each, an empty table
    gives no rows, and other columns are left out.
    """
    # Text bytes bound the ids from above, so groups stay below their size whatever the texts.
    most = docs.select((F.coalesce(F.octet_length("text"), F.lit(0)) / capacity + 1).alias("pieces")).agg(F.sum("pieces")).first()[0]
    groups = int((most or 0) // group_pieces) + 1
    keyed = encode_pieces(docs, tokenizer_file, end_id, capacity).withColumn(
        "group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids"), F.lit(groups)))

    def pack(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        group = pieces["group"][0].as_py()
        sequences, offsets = first_fit_decreasing(pc.list_value_length(pieces["ids"]).to_numpy(), capacity)
        return (pieces.drop_columns("group").append_column("sequence_id", pa.array((group << 32) + sequences))
                .append_column("offset", pa.array(offsets)))

    return keyed.groupBy("group").applyInArrow(pack, PACKED)
