"""Fast encoding with byte-level BPE tokenizers, from the tokenizer's own JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How the byte-level pre-tokenizer cuts a text into words.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a byte-level vocabulary writes as themselves; the others follow from code point 256 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    others = [b for b in range(256) if b not in _PLAIN]
    return {chr(b): b for b in _PLAIN} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of the tokenizer in ``tokenizer_json``, several times as fast.

    The tokenizer must be byte-level BPE without a normalizer, whose ids rank
    its merges; its special tokens are recognised in texts.
    """
    spec = json.loads(tokenizer_json)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("not a plain byte-level tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = byte_characters()
    ranks = {bytes(byte[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
