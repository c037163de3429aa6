"""Format conversations for training and mark the tokens that count for the loss.

A conversation is rendered once as a whole and encoded once with character
offsets. The places of the wanted turns are known from rendering; binary
search in the sorted token offsets then finds the tokens of each turn. The
template's control strings are single tokens, so no token spans a turn's edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)
FORMATTED = "conv_id long, formatted string, input_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    r"""Make control strings harmless: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], loss_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and where the non-empty texts of ``loss_role`` lie in it."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == loss_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), spans


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for each token that lies in one of the sorted spans; ``starts`` and ``ends`` are sorted token offsets."""
    mask = np.zeros(len(starts), bool)
    if spans:
        first = np.searchsorted(starts, [a for a, _ in spans], side="left")
        last = np.searchsorted(ends, [b for _, b in spans], side="right")
        for a, b in zip(first, last):
            mask[a:b] = True
    return mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_loss_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


@dataclass(frozen=True)
class _Formatter:
    """What a task needs to format conversations: the tokenizer file's content travels with it."""

    tokenizer: str
    loss_role: str

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Tokenizer.from_str(self.tokenizer)
        encoder.add_special_tokens([START, BODY, END])
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                formatted, spans = render([(t["role"] or "", t["text"] or "") for t in turns], self.loss_role)
                encoded = encoder.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                starts, ends = offsets[:, 0], offsets[:, 1]
                rows.append((conv_id, formatted, np.array(encoded.ids, np.int32), starts, ends, mask_tokens(starts, ends, spans)))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "input_ids", "token_starts", "token_ends", "loss_mask"])


def format_conversations(turns: DataFrame, tokenizer_file: str | Path, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Gives the formatted text, its token ids with character offsets, and
    ``loss_mask``, true for the tokens of the texts of ``loss_role``. Rows
    are taken in the order of turn, then role, then text, nulls first; every
    row is a turn, also a repeated one. Null roles and texts are empty. Other
    columns are left out. ``tokenizer_file`` is a byte-level tokenizer in the
    JSON form of the ``tokenizers`` library, read where this is called.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInPandas(_Formatter(Path(tokenizer_file).read_text(encoding="utf-8"), loss_role), FORMATTED)
