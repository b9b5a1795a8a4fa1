"""Shards by virtual slots: balance, places without gaps, and few moves when shards are added."""

import os
import zlib

from pyspark.sql import functions as F

from wardline.llm import sharding


def test_every_record_has_a_place(spark, odd, empty):
    records = sharding.sized_records(odd)
    loads = sharding.slot_loads(records)
    placed = sharding.locate(records, sharding.rebalance(sharding.first_map(spark, 3), loads, 3), loads).collect()
    assert len(placed) == odd.count()
    for shard in range(3):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    texts = {r.doc_id: (r.text or "").encode() for r in odd.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in placed if r.doc_id is not None)
    nothing = sharding.sized_records(empty)
    assert sharding.locate(nothing, sharding.first_map(spark, 3), sharding.slot_loads(nothing)).count() == 0


def loads_of(slot_map, loads):
    return {r.shard: r.bytes for r in slot_map.join(loads, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}


def test_maps_balance_and_grow(spark, scratch):
    folder = os.path.join(scratch, "maps")
    loads = spark.range(sharding.SLOTS).selectExpr("CAST(id AS int) virtual_slot", "id % 97 * (id % 3) + 1 AS bytes", "1L AS rows")
    sharding.store_map(sharding.first_map(spark, 8), folder)
    sharding.store_map(sharding.rebalance(sharding.load_map(spark, folder), loads, 8), folder)
    sharding.store_map(sharding.rebalance(sharding.load_map(spark, folder), loads, 9), folder)
    first, balanced, grown = (sharding.load_map(spark, folder, version) for version in range(3))
    assert sharding.load_map(spark, folder).exceptAll(grown).count() == 0
    for slot_map, shards in ((balanced, 8), (grown, 9)):
        found = loads_of(slot_map, loads)
        assert len(found) == shards and max(found.values()) - min(found.values()) <= 194
    moved = grown.alias("g").join(balanced.alias("b"), "virtual_slot").where("g.shard <> b.shard").join(loads, "virtual_slot")
    assert moved.agg(F.sum("bytes")).first()[0] <= 0.15 * loads.agg(F.sum("bytes")).first()[0]


def test_a_second_run_edits_the_stored_map(spark, scratch):
    folder = os.path.join(scratch, "maps")
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sharding.sharded_documents(spark, data, map_dir=folder).collect()
    assert sorted(first) == sorted(sharding.sharded_documents(spark, data, map_dir=folder).collect())
    versions = {r.version: r["count"] for r in spark.read.parquet(folder).groupBy("version").count().collect()}
    assert versions == dict.fromkeys(range(3), sharding.SLOTS)
