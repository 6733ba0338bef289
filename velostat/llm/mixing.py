"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  A document is copied
``target / source size`` times on average; the whole part is certain and the
fraction is rounded.  Rounding pairs two fractional documents and moves words
between them at random until one fraction is 0 or 1, which keeps both
expectations and the source's total.  Small buckets do this independently and
leave one open fraction each; these form the next, smaller level of a
reduction tree, until each source has a single one left.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.tables import stage

_WORD = r"[^\x20\x09-\x0D]+"
#: Expected documents of a bucket; buckets are hashed, so their size stays near it.
_BUCKET = 32
#: Sources tables up to this many rows are broadcast; larger ones are joined by shuffle.
_BROADCAST_SOURCES = 20_000

_ROLL = "(xxhash64(d.key, o.key, {level}) & 9007199254740991) / 9007199254740992D"

# Folds a bucket: `open` is the document whose fraction is undecided, `done` the decided ones.
# `up` and `down` are the words that can move to or from the open document before one of the pair is integral.
_FOLD = """
aggregate(docs, named_struct('open', docs[0], 'done', slice(docs, 1, 0)),
  (s, d) -> if(d.place = 1, s,
    transform(array(named_struct('o', s.open, 'd', d,
        'up', least((1 - s.open.part) * s.open.size, d.part * d.size),
        'down', least(s.open.part * s.open.size, (1 - d.part) * d.size),
        'roll', {roll})),
      m -> transform(array(named_struct('o', m.o, 'd', m.d, 'raise', m.roll * (m.up + m.down) < m.down,
          'first', if(m.roll * (m.up + m.down) < m.down,
                      (1 - m.o.part) * m.o.size <= m.d.part * m.d.size,
                      m.o.part * m.o.size <= (1 - m.d.part) * m.d.size),
          'o_part', if(m.roll * (m.up + m.down) < m.down, m.o.part + m.up / m.o.size, m.o.part - m.down / m.o.size),
          'd_part', if(m.roll * (m.up + m.down) < m.down, m.d.part - m.up / m.d.size, m.d.part + m.down / m.d.size))),
        r -> named_struct(
          'open', if(r.first, {d_open}, {o_open}),
          'done', concat(s.done, array(if(r.first, {o_done}, {d_done}))))
      )[0])[0]))
"""


def _with_part(side: str, part: str) -> str:
    fields = ", ".join(f"'{f}', r.{side}.{f}" for f in ("place", "key", "doc", "size"))
    return f"named_struct({fields}, 'part', {part})"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order (null last) take the weights in turn and share
    the total size.  No target exceeds ``max_copies`` times its source; what is
    cut is shared again by weight.  With sources ordered by how early they hit
    their limit, the common level of the others is the highest level any cut
    of that order gives.
    """
    whole = Window.partitionBy()
    in_order = whole.orderBy(F.col("source").asc_nulls_last())
    by_limit = whole.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    level = (F.col("total") - F.coalesce(F.col("limits_before"), F.lit(0.0))) / F.col("weights_left")
    return (
        sources.withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.lit(float(max_copies)) * F.col("source_size"))
        .withColumn("total", F.sum("source_size").over(whole))
        .withColumn("limits_before", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("weights_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(level).over(whole))
        .withColumn("target", F.least(F.col("limit"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def round_parts(docs: DataFrame, largest: int) -> DataFrame:
    """Round fractions to 0 or 1, keeping each source's words near their expectation.

    ``docs`` has ``source``, ``n_docs`` (documents of the source), ``key``
    (random but repeatable), ``doc`` (any struct), ``size`` above 0 and
    ``part`` strictly between 0 and 1; ``largest`` is the highest ``n_docs``.
    Returns ``source``, ``doc``, ``size`` and ``part`` as 0.0 or 1.0.
    """
    decided, level = [], 0
    fields = ("place", "key", "doc", "size", "part")
    while True:
        buckets = F.ceil(F.col("n_docs") / _BUCKET)
        groups = docs.groupBy("source", buckets.alias("buckets"), F.pmod(F.xxhash64("key", F.lit(level)), buckets).alias("bucket"))
        docs_of = F.sort_array(F.collect_list(F.struct("key", "doc", "size", "part")))
        numbered = F.transform(docs_of, lambda d, i: F.struct((i + 1).alias("place"), *[d[f].alias(f) for f in fields[1:]]))
        fold = _FOLD.format(
            roll=_ROLL.format(level=level).replace("o.key", "s.open.key"),
            o_open=_with_part("o", "r.o_part"),
            d_open=_with_part("d", "r.d_part"),
            o_done=_with_part("o", "if(r.raise, 1D, 0D)"),
            d_done=_with_part("d", "if(r.raise, 0D, 1D)"),
        )
        folded = stage(
            groups.agg(numbered.alias("docs")).select("source", "buckets", F.expr(fold).alias("folded")), f"mixing-level-{level}"
        )
        decided.append(folded.select("source", F.explode("folded.done").alias("d")))
        left = folded.select("source", F.col("buckets").alias("n_docs"), F.col("folded.open").alias("d"))
        if largest <= _BUCKET:
            chance = (F.xxhash64("d.key", F.lit(-1)).bitwiseAND(9007199254740991)) / 9007199254740992.0
            decided.append(left.select("source", F.col("d").withField("part", (chance < F.col("d.part")).cast("double")).alias("d")))
            return reduce(DataFrame.unionByName, decided).select("source", "d.doc", "d.size", "d.part")
        docs = left.select("source", "n_docs", *[f"d.{f}" for f in fields[1:]])
        largest = -(-largest // _BUCKET)
        level += 1


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    max_copies: int = 3,
    seed: int = 17,
    random_by: str | None = None,
) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns one row per input row: the id, ``size`` in words, ``source_size``,
    the source's ``target`` and ``copies`` (0 to ``max_copies``), with
    ``taken`` the words that the mix takes.  Documents without words are taken
    once and count nothing.  A null source is a source of its own.  Chance
    depends on ``random_by`` (the id unless given), the size and ``seed``, so
    equal inputs give equal results, whatever their partitioning.
    """
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(random_by or id_col, F.lit(seed)).alias("chance"),
        ),
        "mixing",
    )
    sources = stage(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")), weights, max_copies),
        "mixing-sources",
    )
    n_sources, largest = sources.agg(F.count(F.lit(1)), F.max("n_docs")).first()
    small = F.broadcast(sources) if n_sources <= _BROADCAST_SOURCES else sources
    known = rows.alias("r").join(small.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select("r.*", "source_size", "n_docs", "target")
    share = F.col("target") / F.col("source_size")
    planned = known.withColumn("whole", F.when(F.col("size") > 0, F.floor(share)).otherwise(1)).withColumn(
        "part", F.when(F.col("size") > 0, share - F.floor(share)).otherwise(0.0)
    )
    doc = F.struct("id", "source_size", "target", "whole")
    certain = planned.filter("part = 0").select(doc.alias("doc"), "size", "part")
    rounded = round_parts(
        planned.filter("part > 0").select("source", "n_docs", F.xxhash64("chance", "size").alias("key"), doc.alias("doc"), "size", "part"),
        largest or 0,
    ).select("doc", "size", "part")
    copies = (F.col("doc.whole") + F.col("part")).cast("int")
    return certain.unionByName(rounded).select(
        F.col("doc.id").alias(id_col),
        "size",
        F.col("doc.source_size").alias("source_size"),
        F.col("doc.target").alias("target"),
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )
