"""Sharding of a corpus by fixed virtual slots.

Every record is hashed into one of ``SLOTS`` slots for good.  A small, versioned map says which shard
each slot lies in, so that moving data means editing a few entries of the map.  ``rebalance`` writes the
next version from the bytes measured per slot: slots are taken by decreasing size, stay in their shard
while it has room, and otherwise move to the shard with the least data.  The same call grows a map to
more shards, and then moves little more than the new shards' share.

Defined results: a NULL text has no bytes; every record also counts one byte, for its separator.
Records with equal keys share a slot.  An empty table gives an empty result and an unchanged map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_root, input_path, work_dir

SLOTS = 4096


def sized_records(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each record with its size, the checksum of its text and its virtual slot."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        key,
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
    )


def first_map(spark: SparkSession, shards: int) -> DataFrame:
    """Version 0 of a slot map: slots dealt to the shards in turn."""
    slots = spark.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return slots.select(F.lit(0).alias("version"), "virtual_slot", (F.col("virtual_slot") % shards).alias("shard"))


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot in use."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def rebalance(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of the map, with bytes spread evenly over ``shards`` and few slots moved.

    The fold below runs over the slots alone, of which there are ``SLOTS`` whatever the data.
    """
    slots = slot_map.join(loads, "virtual_slot", "left").fillna(0, ["bytes", "rows"])
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False)
    gathered = slots.agg(F.max("version").alias("version"), F.sum("bytes").alias("total"), largest_first.alias("slots"))
    share = F.ceil(F.col("total") / shards)

    def choose(state: Column, slot: Column) -> Column:
        used = state["used"]
        stays = (slot["shard"] < shards) & (F.get(used, slot["shard"]) + slot["bytes"] <= share)
        return F.when(stays, slot["shard"]).otherwise((F.array_position(used, F.array_min(used)) - 1).cast("int"))

    def put(state: Column, slot: Column) -> Column:
        chosen = F.element_at(state["placed"], -1)
        return F.transform(state["used"], lambda bytes_, shard: bytes_ + F.when(shard == chosen, slot["bytes"]).otherwise(0))

    def step(state: Column, slot: Column) -> Column:
        placed = F.concat(state["placed"], F.array(choose(state, slot)))
        moved = F.struct(state["used"].alias("used"), placed.alias("placed"))
        return F.struct(put(moved, slot).alias("used"), placed.alias("placed"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("bigint"), shards).alias("used"), F.array().cast("array<int>").alias("placed")
    )
    placed = F.aggregate("slots", start, step, lambda state: state["placed"])
    return gathered.select((F.col("version") + 1).alias("version"), F.explode(F.arrays_zip("slots", placed.alias("placed"))).alias("slot")).select(
        "version", F.col("slot.slots.virtual_slot").alias("virtual_slot"), F.col("slot.placed").alias("shard")
    )


def store_map(slot_map: DataFrame, folder: str, mode: str = "append") -> None:
    """Adds a version to the maps stored in ``folder``; with ``mode="ignore"`` only where none is stored yet."""
    slot_map.coalesce(1).write.mode(mode).partitionBy("version").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the slot map, the newest unless one is named."""
    maps = spark.read.parquet(folder)
    chosen = maps.agg(F.max("version")).first()[0] if version is None else version
    return maps.where(F.col("version") == chosen).select("version", "virtual_slot", "shard")


def locate(records: DataFrame, slot_map: DataFrame, loads: DataFrame) -> DataFrame:
    """Adds to each record its ``shard`` and its place there, numbered from 0 without gaps."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(loads, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(records.columns[0], "text_crc32", "size")) - 1
    return (
        records.withColumn("inside", inside)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", F.col("start") + F.col("inside"))
        .drop("start", "inside")
    )


def sharded_documents(spark: SparkSession, input_dir: str, shards: int = 8, map_dir: str | None = None) -> DataFrame:
    """All documents in shards of near equal size, by a slot map stored in ``map_dir``.

    A later run starts from the newest map stored there and adds the next version.
    """
    checkpoint_root(spark)
    folder = map_dir or work_dir(spark, "slot_maps")
    records = sized_records(spark.read.parquet(input_path(input_dir, "documents"))).checkpoint()
    loads = slot_loads(records)
    store_map(first_map(spark, shards), folder, "ignore")
    store_map(rebalance(load_map(spark, folder), loads, shards), folder)
    return locate(records, load_map(spark, folder), loads).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
