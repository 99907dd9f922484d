"""Conversations as one training text with a loss mask aligned to tokens.

A conversation is rendered whole and encoded once. The tokenizer reports which
characters each token covers; the sorted spans of the assistant's texts are
intersected with the token spans by binary search, which gives the loss mask.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.blocks import whole_blocks

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

SCHEMA = ("conv_id long, text string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss array<boolean>")


def escape(text: str) -> str:
    """``text`` without any ``<|``, the beginning of every control string."""
    return re.sub(r"<(!*)\|", r"<!\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<!(!*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learnt: str = "assistant") -> tuple[str, np.ndarray]:
    """The formatted conversation and the character spans of the texts to learn, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == learnt:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [tuple(map(unescape, turn.removesuffix(END).split(TEXT))) for turn in text.split(TURN)[1:]]


def loss_mask(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each token lies within one of the sorted, separate ``spans``."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(spans[:, 0], starts, side="right") - 1
    return (at >= 0) & (ends <= spans[np.maximum(at, 0), 1]) & (ends > starts)


def masked_texts(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The learnt texts as the tokens under the mask cover them, one per run of tokens."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], loss.astype(np.int8), [0]])))
    return [unescape(text[starts[a]:ends[b - 1]]) for a, b in zip(edge[::2], edge[1::2])]


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, processors
    found = Tokenizer.from_file(path)
    found.add_special_tokens([TURN, TEXT, END])
    found.post_processor = processors.ByteLevel(trim_offsets=False)  # blanks belong to their token
    return found


def format_conversations(rows: DataFrame, tokenizer_dir: str | None = None, tokenizer_file: str = "byte_bpe_50k.json",
                         learnt: str = "assistant") -> DataFrame:
    """One row per conversation of ``rows(conv_id, turn, role, text)``, with the columns of ``SCHEMA``.

    Turns are ordered by turn, NULL last, then role and text; a NULL role or
    text is empty. Control strings inside roles and texts are escaped and come
    back with ``parse``. Rows without a conversation id form one conversation
    with a NULL id. The tokenizer must be a byte-level one; its folder defaults
    to the environment variable TOKENIZER_DIR on the executors. A task holds one
    conversation at a time, which is rendered and encoded whole. Other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_file))
        for block in whole_blocks(batches):
            roles, bodies = block.column("role").to_pylist(), block.column("text").to_pylist()
            text, spans = render(list(zip(roles, bodies)), learnt)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
            columns = [block.column("conv_id")[0].as_py(), text, encoded.ids, starts, ends, loss_mask(spans, starts, ends)]
            kinds = [pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)],
                                             ["conv_id", "text", "token_ids", "token_starts", "token_ends", "loss"])

    conv = F.col("conv_id").cast("long")
    ready = rows.select(F.coalesce(conv, F.lit(-(1 << 63))).alias("block"), conv.alias("conv_id"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return ready.repartition("block").sortWithinPartitions("block", F.col("turn").asc_nulls_last(), "role", "text").mapInArrow(run, SCHEMA)
