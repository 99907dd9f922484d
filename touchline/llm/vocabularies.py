"""Tokenizer files as token bytes and fast encoders, loaded once per Python worker."""

from __future__ import annotations

import json
import os
from functools import lru_cache

# splits a text into the stretches that byte-level BPE merges on their own
STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(folder: str | None, file: str) -> str:
    """``file`` in ``folder``, which defaults to the environment variable TOKENIZER_DIR of the worker."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def _byte_of_character() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as themselves and the others as characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level(path: str):
    """A byte-level BPE of a ``tokenizers`` JSON file, as a tiktoken encoding.

    It gives the same ids several times faster: ids rise in the order of the merges.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte, special = _byte_of_character(), {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=STRETCHES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def pieces(path: str) -> tuple:
    """A sentencepiece model and the bytes of each of its pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
