"""Fast encoding of single words with BPE tokenizers that mark the ends of words.

Most new words consist of Latin letters, digits and ASCII signs.  Such words are
cut and encoded all at once: a zero byte stands for the end-of-word mark, which
makes the vocabulary one of plain bytes.  Other words are left to the tokenizer
itself.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from velostat.llm.byte_tokens import byte_characters

#: Composed Latin letters, whose lower case and normal form are single letters too.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-ńŊ-ɏ"
_PIECE = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")
#: How the tokenizers that are understood here cut and normalise a text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMAL = ["NFC", "Replace", "Lowercase"]


def understood(spec: dict) -> bool:
    """Whether a tokenizer's JSON cuts, normalises and marks words as expected."""
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return spec["model"].get("end_of_word_suffix") == "</w>" and [s["type"] for s in steps] == _NORMAL and cuts[0].get("pattern") == {"Regex": _SPLIT}


class PlainWords:
    """Encodes plain words in bulk, with the ids that the tokenizer gives them."""

    def __init__(self, spec: dict):
        byte, special = byte_characters(), {t["content"] for t in spec["added_tokens"]}
        without = "".join(f"(?!.*{re.escape(t)})" for t in sorted(special))
        self.plain = re.compile(f"{without}[!-~{_LETTERS[6:]}]+")
        ids = {}
        for token, n in spec["model"]["vocab"].items():
            if token not in special:
                core = token.removesuffix("</w>")
                ids[bytes(byte[c] for c in core) + b"\0" * (core != token)] = n
        # A word's last byte takes its mark first, then bytes merge in the vocabulary's order.
        tokens = sorted(ids, key=lambda t: (len(t) != 2 or t[1] != 0, len(t) != 1, ids[t]))
        self.ids = np.array([ids[t] for t in tokens], "<u4")
        self.space = tokens.index(b" ")
        ranks = {t: n for n, t in enumerate(tokens)}
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^ \x00]*\x00| ", mergeable_ranks=ranks, special_tokens={})

    def takes(self, word: str) -> bool:
        """Whether a word is plain and holds no special token."""
        return self.plain.fullmatch(word) is not None

    def encode(self, words: list[str]) -> list[bytes]:
        """The little-endian 32-bit ids of each word; the words must be plain."""
        found = np.array(self.encoding.encode_ordinary(_PIECE.sub("\\g<0>\0", " ".join(words).lower())), np.int64)
        spaces = np.flatnonzero(found == self.space).tolist()
        ids = self.ids[found].tobytes()
        return [ids[4 * a + 4 : 4 * b] for a, b in zip([-1, *spaces], [*spaces, len(found)])]


def plain_words(tokenizer_json: str) -> PlainWords | None:
    """The fast encoder of a tokenizer, or None if it works differently."""
    spec = json.loads(tokenizer_json)
    return PlainWords(spec) if understood(spec) else None
