"""Finding benchmark items in documents, up to a few edits.

An item may occur with up to ``e`` edits.  Cut into ``e + 1`` pieces, at least
one piece then occurs unchanged.  One automaton finds the pieces of all items
in a single pass over a text, and Myers' bit-parallel edit distance checks the
places where a whole item could lie.  Short items must occur unchanged and as
whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An item may differ in one character of so many.
CHARS_PER_EDIT = 16
#: Shorter items must occur unchanged and as whole words: with edits or inside words they would match by chance.
MIN_CHARS = 32
#: Characters of items that one automaton holds (it takes some 50 bytes for each).
_BLOCK_CHARS = 2_000_000
#: Scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, Kana, Han): a word may end at any character.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str) -> str:
    """Lower case with single spaces."""
    return " ".join(text.lower().split())


class Pattern:
    """An item prepared for bit-parallel matching."""

    def __init__(self, text: str):
        self.text, self.short = text, len(text) < MIN_CHARS
        self.edits = 0 if self.short else len(text) // CHARS_PER_EDIT
        self.masks: dict[str, int] = defaultdict(int)
        for i, c in enumerate(text):
            self.masks[c] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``edits + 1`` consecutive pieces with their offsets."""
        n, k = len(self.text), self.edits + 1
        cuts = [n * i // k for i in range(k + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def distance(self, window: str) -> int:
        """Fewest edits between the item and any part of ``window``."""
        if self.text in window:
            return 0
        full, top, masks = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1), self.masks
        more, less, score = full, 0, len(self.text)
        best = score
        for c in window:
            same = masks.get(c, 0)
            vertical = same | less
            horizontal = (((same & more) + more) ^ more) | same
            up = less | ~(horizontal | more) & full
            down = more & horizontal
            if up & top:
                score += 1
            elif down & top:
                score -= 1
                best = min(best, score)
            up, down = (up << 1) & full, (down << 1) & full
            more = down | ~(vertical | up) & full
            less = up & vertical
        return best


def _inside_word(text: str, at: int) -> bool:
    """Whether the characters before and after the position ``at`` belong to one word."""
    return 0 < at < len(text) and all((c == "_" or unicodedata.category(c)[0] in "LMN") and not _UNSPACED.match(c) for c in text[at - 1 : at + 1])


def find_items(text: str, automaton, patterns: dict[int, Pattern]) -> dict[int, int]:
    """The items that occur in a plain ``text``, each with its fewest edits."""
    found: dict[int, int] = {}
    tried = set()
    for end, (size, places) in automaton.iter(text):
        for item, offset in places:
            start = end + 1 - size - offset
            if found.get(item) == 0 or (item, start) in tried:
                continue
            tried.add((item, start))
            p = patterns[item]
            if p.short and (_inside_word(text, start) or _inside_word(text, end + 1)):
                continue
            d = p.distance(text[max(0, start - p.edits) : max(0, start) + len(p.text) + p.edits])
            if d <= p.edits:
                found[item] = min(d, found.get(item, d))
    return found


def _matcher(items: dict[str, list[int | None]]):
    """Finds the plain texts ``items``; each is reported under all of its ids."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        patterns, ids = dict(enumerate(map(Pattern, items))), list(items.values())
        places = defaultdict(list)
        for i, p in patterns.items():
            for offset, piece in p.pieces():
                places[piece].append((i, offset))
        automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            automaton.add_word(piece, (len(piece), at))
        automaton.make_automaton()
        for batch in batches:
            rows = [
                (i, h, item, edits)
                for i, h, t in zip(batch["id"], batch["text_hash"], batch["text"])
                for n, edits in find_items(plain(t), automaton, patterns).items()
                for item in ids[n]
            ]
            out = pd.DataFrame(rows, columns=["id", "text_hash", "item_id", "edits"], dtype=object)
            yield out.astype({"id": "Int64", "text_hash": "int64", "item_id": "Int64", "edits": "int32"})

    return match


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Benchmark items that occur in documents, ignoring case and white space.

    One row per document row and item found: the document's id, ``text_hash``
    (of the given text), ``item_id`` and ``edits``.  An item is an id with a
    text; ids may be null or stand for several texts, each of which is searched
    for.  An item may differ by one edit in ``CHARS_PER_EDIT`` characters; one
    shorter than ``MIN_CHARS`` must occur unchanged and as whole words.  Null
    and blank texts match nothing.  Items are matched in blocks of bounded size,
    each over all documents, so any number of them can be given.
    """
    texts = docs.filter(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    wanted = items.filter(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).cast("long").alias("item"), F.udf(lambda text: plain(text), "string")(item_text_col).alias("text")
    )
    wanted = wanted.filter("text <> ''").distinct()
    blocks = (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_CHARS + 1
    schema = "id long, text_hash long, item_id long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        chosen = defaultdict(list)
        for r in wanted.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect():
            chosen[r.text].append(r.item)
        if chosen:
            found = found.unionByName(texts.mapInPandas(_matcher(chosen), schema))
    return found.withColumnRenamed("id", id_col)
