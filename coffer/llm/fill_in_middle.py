"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places into prefix, middle and suffix. Most of the
rearranged ones start with the suffix (``<S>``suffix``<P>``prefix``<M>``middle),
the others with the prefix (``<P>``prefix``<S>``suffix``<M>``middle); the rest
stay plain.

Texts travel as pieces of a bounded number of tokens, keyed by document and
place in the output. Repartitioning by document and sorting within partitions
brings the pieces of a document together in order, so tasks read them as a
stream and hold one piece at a time, however long the document is. Sorted
again by their place in the source, the same pieces restore the document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the three sections in the output of each form.
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SOURCE_ORDER = (PREFIX, MIDDLE, SUFFIX)
PIECE_TOKENS = 8192
#: Text that a task gathers before it passes rows on.
HELD_CHARS = 1 << 22
#: What a row counts for beside its text.
ROW_CHARS = 100

#: ``row_key`` tells apart different texts under one id.
PIECE = "doc_id long, row_key long, n long, form string, prefix_chars long, middle_chars long, place long, text string"


def token_ends(text: str) -> np.ndarray:
    """Where each token ends: white space and the word after it, or white space at the end of the text."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(codes)) if len(codes) and space[-1] else ends


def draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four numbers below 2^32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return tuple(int(digest[at:at + 8], 16) for at in range(0, 32, 8))


def arrange(doc_id: int | None, text: str, seed: int, percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, list[str]]:
    """Tokens, form, characters of prefix and middle, and the output text in pieces."""
    ends = token_ends(text)
    n = len(ends)
    first, second, chance, order = draws(seed, doc_id)
    at = lambda token: int(ends[token - 1]) if token else 0
    slices = lambda a, b: [text[at(i):at(min(i + PIECE_TOKENS, b))] for i in range(a, b, PIECE_TOKENS)] or [""]
    if not text or any(mark in text for mark in SOURCE_ORDER) or chance % 100 >= percent:
        return n, "plain", None, None, slices(0, n)
    form = "spm" if order % 100 < spm_percent else "psm"
    a, b = sorted((first % (n + 1), second % (n + 1)))
    sections = {PREFIX: slices(0, a), MIDDLE: slices(a, b), SUFFIX: slices(b, n)}
    pieces = []
    for mark in LAYOUTS[form]:
        head, *rest = sections[mark]
        pieces += [mark + head, *rest]
    return n, form, at(a), at(b) - at(a), pieces


def rearrange_documents(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """The rearranged whole texts of ``docs`` (doc_id long, text) in pieces, in order within each document.

    Columns: doc_id, row_key, n (tokens), form (plain, psm or spm),
    prefix_chars and middle_chars (null if plain), place (0, 1, ...) and text.
    ``percent`` of the documents are rearranged, ``spm_percent`` of them with
    the suffix first. Null texts are empty; an empty text is plain, as is one
    that holds a mark. A repeated row repeats each of its pieces. Other columns
    are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc_id, row_key, text in zip(*batch.columns):
                doc_id, row_key, text = doc_id.as_py(), row_key.as_py(), text.as_py() or ""
                n, form, prefix, middle, pieces = arrange(doc_id, text, seed, percent, spm_percent)
                rows += [(doc_id, row_key, n, form, prefix, middle, place, piece) for place, piece in enumerate(pieces)]
                held += len(text) + ROW_CHARS
                if held > HELD_CHARS:
                    yield from _batches(rows, PIECE)
                    rows, held = [], 0
        yield from _batches(rows, PIECE)

    return _in_order(docs.select("doc_id", F.xxhash64("text").alias("row_key"), "text").mapInArrow(cut, PIECE)
                     .repartition("doc_id", "row_key"))


def _in_order(pieces: DataFrame) -> DataFrame:
    return pieces.sortWithinPartitions("doc_id", "row_key", "place")


_ARROW = {"long": pa.int64(), "string": pa.string()}


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(values, _ARROW[kind]) for values, kind in zip(zip(*rows), kinds)], list(names))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, str, int]]:
    """head (all but place and text), place, text and copies of each piece of a sorted stream, copies taken together."""
    last, copies = None, 0
    for batch in batches:
        for *head, place, text in zip(*(column.to_pylist() for column in batch.columns)):
            piece = (tuple(head), place, text)
            # A row's copies share id, key and places, so equal pieces follow each other.
            if last is not None and piece[:2] == last[:2]:
                copies += 1
                continue
            if last is not None:
                yield *last, copies
            last, copies = piece, 1
    if last is not None:
        yield *last, copies


def _per_document(batches: Iterator[pa.RecordBatch], start: Callable, add: Callable, finish: Callable, schema: str) -> Iterator[pa.RecordBatch]:
    """Fold the pieces of each document, in order, into the rows that ``finish`` gives; ``add`` may give rows too."""
    rows, held, state, head, copies = [], 0, None, None, 0
    for new_head, place, text, new_copies in _pieces(batches):
        if new_head != head:
            if head is not None:
                rows += finish(state, head) * copies
            state, head, copies = start(new_head), new_head, new_copies
        rows += add(state, head, place, text) * copies
        held += len(text) + ROW_CHARS
        if held > HELD_CHARS:
            yield from _batches(rows, schema)
            rows, held = [], 0
    if head is not None:
        rows += finish(state, head) * copies
    yield from _batches(rows, schema)


TEXTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


def join_pieces(pieces: DataFrame) -> DataFrame:
    """One row per document of ``rearrange_documents``, with its whole output text."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _per_document(
            batches, start=lambda head: [], add=lambda parts, head, place, text: parts.append(text) or [],
            finish=lambda parts, head: [(head[0], *head[2:], "".join(parts))], schema=TEXTS)

    return pieces.mapInArrow(join, TEXTS)


class _Output:
    """Digest of an output text, and the section that its next piece belongs to."""

    def __init__(self, form: str):
        self.digest = hashlib.sha256()
        self.marks = iter(LAYOUTS.get(form, ()))
        self.awaited = next(self.marks, None)
        self.section = 0

    def source_place(self, place: int, text: str) -> tuple[int, str]:
        """Where the piece stood in the source, and its text without the mark."""
        self.digest.update(text.encode())
        if self.awaited and text.startswith(self.awaited):
            self.section = SOURCE_ORDER.index(self.awaited)
            text = text[len(self.awaited):]
            self.awaited = next(self.marks, None)
        return (self.section << 40) + place, text


DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
#: Sorts the digest of the output behind all pieces of its document.
LAST = 1 << 62


def digest_documents(pieces: DataFrame) -> DataFrame:
    """Per document of ``rearrange_documents``: SHA-256 of the output text, and of the source restored from it.

    The marks found in the output and its form tell which section a piece
    belongs to; a second sort by the place in the source, without a shuffle,
    then restores the document. Both digests grow piece by piece.
    """

    def read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _per_document(
            batches, start=lambda head: _Output(head[3]),
            add=lambda output, head, place, text: [(*head, *output.source_place(place, text))],
            finish=lambda output, head: [(*head, LAST, output.digest.hexdigest())], schema=PIECE)

    class Restored:
        def __init__(self):
            self.digest, self.output = hashlib.sha256(), None

        def add(self, place: int, text: str) -> list:
            if place == LAST:
                self.output = text
            else:
                self.digest.update(text.encode())
            return []

    def read_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _per_document(
            batches, start=lambda head: Restored(), add=lambda restored, head, place, text: restored.add(place, text),
            finish=lambda restored, head: [(head[0], *head[2:], restored.output, restored.digest.hexdigest())], schema=DIGESTS)

    return _in_order(pieces.mapInArrow(read_output, PIECE)).mapInArrow(read_source, DIGESTS)
