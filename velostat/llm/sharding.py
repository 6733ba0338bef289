"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Records hash into a fixed number of slots.  Only the slots' byte totals decide
where slots go, so planning costs the same for any corpus.  The map is a small
table with a version; rebalancing edits it and moves only the slots that
overfull shards must give away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.llm.skew import number_within
from velostat.llm.tables import stage

SLOTS = 8192
#: Bytes counted for a record besides its text.
RECORD_BYTES = 16

# Deals slots, largest first: a slot stays on its shard while that has room, else goes to the lightest shard.
_DEAL = """
aggregate(slots, named_struct('loads', array_repeat(0L, {shards}), 'map', cast(array() as array<struct<slot:int,shard:int>>)),
  (s, x) -> transform(array(cast(if(x.shard < {shards} and s.loads[x.shard] + x.bytes <= {limit}, x.shard,
                                    array_position(s.loads, array_min(s.loads)) - 1) as int)),
    to -> named_struct('loads', transform(s.loads, (l, i) -> if(i = to, l + x.bytes, l)),
                       'map', concat(s.map, array(named_struct('slot', x.slot, 'shard', to)))))[0]).map
"""


def slot_map(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """The next version of the slot-to-shard map, as ``version``, ``slot`` and ``shard``.

    ``slot_bytes`` has ``slot`` and ``bytes``, one row for each of the fixed
    slots; empty ones are dealt in turn, ready for later records.  Without ``current`` all slots are dealt anew.  With it, a slot
    leaves its shard only if the shard would exceed the mean load by ``slack``;
    raising ``shards`` therefore fills the new shards and leaves the rest alone.
    """
    version = 0
    in_turn = F.when(F.col("bytes") == 0, F.pmod("slot", F.lit(shards))).cast("int")
    slots = slot_bytes.withColumn("shard", in_turn)
    if current is not None:
        version = (current.agg(F.max("version")).first()[0] or 0) + 1
        slots = slot_bytes.join(current.select("slot", "shard"), "slot", "left").withColumn("shard", F.coalesce("shard", in_turn))
    ordered = F.sort_array(F.collect_list(F.struct("bytes", "slot", "shard")), asc=False)
    deal = _DEAL.format(shards=shards, limit=f"total * {1 + slack} / {shards}")
    dealt = slots.agg(ordered.alias("slots"), F.sum("bytes").alias("total")).select(F.explode(F.expr(deal)).alias("m"))
    return dealt.select(F.lit(version).alias("version"), "m.slot", "m.shard")


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    slots: int = SLOTS,
    current: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Put every record in a shard so that shards hold nearly equal bytes.

    Returns the records (id, ``size``, ``text_crc32``, ``virtual_slot``,
    ``shard`` and ``place``, the record's gapless position in its shard) and
    the new map.  A null text is empty.  Records hash by id, content and, if
    several have both in common, their number, so that copies still spread.  An empty table gives no records and a map of empty slots.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("tie"),
        ).withColumn("content", F.xxhash64("id", "text_crc32", "size")),
        "sharding-records",
    )
    # Copies are alike, so it doesn't matter which of them gets which number.
    numbered = number_within(rows, "content", ["tie"], "copy", "copies")
    rows = stage(
        numbered.select("id", "size", "text_crc32", F.pmod(F.xxhash64("content", "copy"), F.lit(slots)).cast("int").alias("virtual_slot")), "sharding"
    )
    used = rows.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    totals = stage(every.join(used, "slot", "left").fillna(0, ["bytes", "records"]), "sharding-slots")
    mapping = stage(slot_map(totals.select("slot", "bytes"), shards, current), "sharding-map")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.join(mapping, "slot").select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("offset")
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    # At most one row for each virtual slot, so the map always fits a broadcast.
    records = (
        rows.withColumn("nth", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(placed), "virtual_slot")
        .select(F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot", "shard", (F.col("offset") + F.col("nth")).alias("place"))
    )
    return records, mapping


def save_map(mapping: DataFrame, path: str) -> None:
    """Add a version to the map table at ``path``; earlier versions stay."""
    mapping.write.mode("append").parquet(path)


def latest_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a map table that holds every version ever appended to ``path``."""
    versions = spark.read.parquet(path)
    return versions.join(F.broadcast(versions.agg(F.max("version").alias("version"))), "version")
