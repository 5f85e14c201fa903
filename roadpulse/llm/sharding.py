"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

A record belongs to one of a few thousand slots for good, by a hash of its key.
Shards own slots, not records: rebalancing edits the small slot map, measured in
bytes per slot, and moves only the slots that a full shard gives up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import number_rows, written
from roadpulse.session import run_dir

SLOTS = 4096


def slot_of(*keys: str, slots: int = SLOTS):
    """The virtual slot of a record; it never changes, whatever the number of shards."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes per slot, with a row for every slot, from columns ``virtual_slot`` and ``size``."""
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    return every.join(held, "virtual_slot", "left").na.fill(0, ["bytes"])


def even_slot_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """The first map of a new corpus: slots dealt out in turn, before any sizes are known."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"),
                                     F.pmod("id", F.lit(shards)).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """Edit a slot map so that all ``shards`` hold nearly equal bytes.

    Each shard keeps its largest slots up to the mean load. What it gives up, and
    all slots of shards that no longer exist, goes slot by slot, largest first, to
    the shard with the least load at that moment. The fold runs over the released
    slots only, of which there are at most as many as slots.
    """
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    total = sizes.agg((F.sum("bytes") / shards).alias("mean_load"))
    placed = (slot_map.join(sizes, "virtual_slot").crossJoin(F.broadcast(total))
              .withColumn("keeps", (F.sum("bytes").over(largest_first.rowsBetween(
                  Window.unboundedPreceding, 0)) <= F.col("mean_load")) & (F.col("shard") < shards)))
    loads = (placed.where("keeps").groupBy("shard").agg(F.sum("bytes").alias("load"))
             .agg(F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("loads")))
    released = placed.where(~F.col("keeps")).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot"))).alias("released"))

    def give(state, slot):
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int")
        grown = F.transform(state["loads"], lambda load, i: F.when(i + 1 == least, load - slot["less"]).otherwise(load))
        return F.struct(grown.alias("loads"), F.concat(state["to"], F.array(least - 1)).alias("to"))

    start = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                    lambda s: F.coalesce(F.element_at("loads", s), F.lit(0)).cast("long")).alias("loads"),
        F.array().cast("array<int>").alias("to"))
    moved = (released.crossJoin(loads)
             .select("released", F.aggregate("released", start, give)["to"].alias("to"))
             .select(F.explode(F.arrays_zip(F.col("released.virtual_slot").alias("virtual_slot"),
                                            F.col("to").alias("shard"))).alias("move"))
             .select("move.virtual_slot", "move.shard"))
    return placed.where("keeps").select("virtual_slot", "shard").unionByName(moved)


def save_slot_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store one version of the map beside the earlier ones and return it as stored."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(f"{path}/version={version}")


def shard_records(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus 1. Returns doc_id, size,
    text_crc32, law (always ``bytes``), shard, slot (the place within the shard,
    gapless from 0), grown_shard (null: this law depends on the sizes) and
    virtual_slot. A null text counts as empty, repeated rows share a virtual slot
    but each gets its own place, and an empty table gives an empty result. Other
    columns are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    sized = written(docs.select(
        docs["doc_id"].alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("virtual_slot", slot_of("doc_id", slots=slots)), "sized-records")
    maps = run_dir(docs.sparkSession, "slot-map")
    first = save_slot_map(even_slot_map(docs.sparkSession, shards, slots), maps, 1)
    current = save_slot_map(rebalance(first, slot_bytes(sized, slots), shards), maps, 2)
    placed = sized.join(F.broadcast(current), "virtual_slot")
    return number_rows(placed, "shard", F.col("doc_id"), ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
