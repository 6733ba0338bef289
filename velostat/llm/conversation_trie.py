"""The prefix trie of all conversations: who starts alike, and what sharing the beginnings saves.

Every distinct beginning of a conversation is a node.  A node is told by two
64-bit fingerprints that combine its turns and their places, so that nodes are
found by grouping alone and no text is ever shuffled.  Totals over subtrees
come from parallel tree contraction, since a single conversation can make the
trie as deep as it is long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.mixing import word_count
from velostat.llm.skew import join_crowded, number_within
from velostat.llm.tables import number_rows, stage
from velostat.llm.tree_totals import subtree_totals

#: Stands for a null conversation id, which comes before all others.
_NO_ID = -(2**63)
_KEY = ["depth", "print_a", "print_b"]


def _beginnings(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row for each conversation and turn: the beginning up to there (its key), the one before, and its last text's words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        word_count(text).alias("words"),
    )
    order = ["turn", "a", "b"]
    placed = number_within(rows, "conv", order, "depth", "turns")
    placed = placed.withColumn("a", F.xxhash64("a", "depth")).withColumn("b", F.xxhash64("b", "depth"))
    piece = Window.partitionBy("conv", "chunk").orderBy("depth")
    placed = stage(placed.select("*", *[F.bit_xor(c).over(piece).alias(f"print_{c}") for c in "ab"]), "trie-beginnings")
    # Conversations that cross from one chunk to the next are fewer than the chunks.
    whole = Window.partitionBy("conv")
    before = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy("conv", "chunk").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
        .select("conv", "chunk", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"carry_{c}") for c in "ab"], F.count(F.lit(1)).over(whole).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    full = placed.join(F.broadcast(stage(carried, "trie-carried")), ["conv", "chunk"], "left")
    for c in "ab":
        full = full.withColumn(f"print_{c}", F.col(f"print_{c}").bitwiseXOR(F.coalesce(f"carry_{c}", F.lit(0))))
    return full.select(
        "conv", *_KEY, *[F.col(f"print_{c}").bitwiseXOR(F.col(c)).alias(f"above_{c}") for c in "ab"], "words", (F.col("depth") == F.col("turns")).alias("ends")
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Build the trie of all conversations' beginnings.

    Turns are ordered by ``turn_col``, null first; turns of one number by their
    content.  Null roles and texts are empty, and a null id is a conversation
    like any other.  ``conversations`` may list ids (first column) so that those
    without turns count too.

    Returns the nodes and the ends.  A node is the sequence of a conversation's
    first ``depth`` turns; the root has depth 0.  It has the smallest id of the
    conversations that begin with it (``conv_id``), its parent's
    ``parent_conv_id``, the number of such conversations (``n_convs``) and of
    children, and over its subtree ``n_leaves`` and ``saved_tokens``, the words
    that need not be repeated if every shared beginning is kept once.  ``ends``
    has a row for every conversation with the node that is all of it.  Both name
    nodes by ``depth``, ``print_a`` and ``print_b``.  Without conversations both
    are empty.
    """
    begun = stage(_beginnings(turns, id_col, turn_col, role_col, text_col), "trie-rows")
    with_turns = begun.filter("ends").select("conv", *_KEY)
    ids = with_turns.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.coalesce(F.col(conversations.columns[0]).cast("long"), F.lit(_NO_ID)).alias("conv"))).distinct()
    ids = stage(ids, "trie-ids")
    root_key = [F.lit(0).cast("long").alias(k) for k in _KEY]
    ends = with_turns.unionByName(ids.join(with_turns, "conv", "left_anti").select("conv", *root_key))

    root = ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv")).filter("n_convs > 0")
    none = F.lit(None).cast("long")
    root = root.select(*root_key, none.alias("above_a"), none.alias("above_b"), "n_convs", "conv", F.lit(0).cast("long").alias("words"))
    nodes = begun.groupBy(*_KEY).agg(
        F.min("above_a").alias("above_a"), F.min("above_b").alias("above_b"), F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv"), F.max("words").alias("words")
    )
    nodes = stage(number_rows(stage(nodes.unionByName(root), "trie-nodes"), "node"), "trie-numbered")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print_a").alias("above_a"), F.col("print_b").alias("above_b"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    linked = join_crowded(nodes.filter("depth > 0"), above, ["depth", "above_a", "above_b"]).select("node", "parent", "parent_conv")
    linked = stage(linked, "trie-links")
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = stage(nodes.join(linked, "node", "left").join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-tree")
    own = tree.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"])
    public = lambda c: F.nullif(F.col(c), F.lit(_NO_ID))
    nodes = tree.join(totals, "node").select(
        public("conv").alias("conv_id"), "depth", public("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "print_a", "print_b"
    )
    return nodes, ends.select(*_KEY, public("conv").alias("conv_id"))
