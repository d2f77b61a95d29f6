"""Shards of equal size by way of fixed virtual slots.

Every record is hashed into one of ``SLOTS`` slots, for good.  A small stored
table says which shard each slot belongs to.  Its first version hands out the
slots by their bytes, largest first, each to the emptiest shard; when sizes
drift or the number of shards changes, a new version moves as few slots as that
takes.  Only the slot table, of fixed length, passes through the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.storage import saved

SLOTS = 4096


def slot_of(*keys: str) -> Column:
    """The slot of a record, from a hash of all its ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def slot_sizes(records: DataFrame) -> list[tuple[int, int]]:
    """Bytes and rows of every slot, from ``virtual_slot`` and ``size``."""
    found = {r[0]: (r[1], r[2]) for r in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    return [found.get(slot, (0, 0)) for slot in range(SLOTS)]


def first_map(sizes: list[int], shards: int) -> list[int]:
    """The shard of each slot, so that shards hold about equal bytes."""
    return rebalanced([-1] * len(sizes), sizes, shards)


def rebalanced(slot_map: list[int], sizes: list[int], shards: int) -> list[int]:
    """``slot_map`` edited for ``shards`` shards and the present ``sizes``.

    Slots leave shards that no longer exist and shards above an equal share,
    smallest slots first; each then goes to the emptiest shard, largest first.
    All others stay where they are.
    """
    fair, held = sum(sizes) / shards, [0] * shards
    for slot, shard in enumerate(slot_map):
        if 0 <= shard < shards:
            held[shard] += sizes[slot]
    result, moving = list(slot_map), []
    for slot in sorted(range(len(sizes)), key=lambda s: (sizes[s], s)):
        shard = slot_map[slot]
        if not 0 <= shard < shards:
            moving.append(slot)
        elif sizes[slot] and held[shard] - sizes[slot] >= fair:
            held[shard] -= sizes[slot]
            moving.append(slot)
    emptiest = [(size, shard) for shard, size in enumerate(held)]
    heapq.heapify(emptiest)
    for slot in reversed(moving):
        size, shard = heapq.heappop(emptiest)
        result[slot] = shard
        heapq.heappush(emptiest, (size + sizes[slot], shard))
    return result


def map_table(spark: SparkSession, slot_map: list[int], rows: list[int], version: int, path: str | None = None) -> DataFrame:
    """The stored form of a map: ``version, virtual_slot, shard`` and ``first_place``, where a slot's rows start in its shard.

    It is written to ``path``, which must not exist yet, or else to a new folder.
    """
    starts, filled = [], dict.fromkeys(slot_map, 0)
    for slot, shard in enumerate(slot_map):
        starts.append(filled[shard])
        filled[shard] += rows[slot]
    at = lambda values: F.element_at(F.lit(values), F.col("id").cast("int") + 1)
    table = spark.range(len(slot_map)).select(
        F.lit(version).alias("version"), F.col("id").alias("virtual_slot"), at(slot_map).cast("int").alias("shard"),
        at(starts).cast("long").alias("first_place"))
    if path is None:
        return saved(table, "slot-map")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def shard_documents(docs: DataFrame, shards: int = 8, last_map: DataFrame | None = None, map_path: str | None = None) -> DataFrame:
    """Every document's shard and its place there; shards hold about equal bytes.

    Takes ``doc_id`` and ``text`` and gives a row for each input row: ``doc_id,
    size`` (UTF-8 bytes of the text and one for its end), ``text_crc32, shard,
    place`` (without gaps from 0 in each shard) and ``virtual_slot``.

    The slot map is written to ``map_path``, a new folder.  A later run over
    grown data that gets it as ``last_map`` edits it and writes the next
    version, so that few documents change their shard.

    Null texts have no bytes and the checksum 0.  A null id is a key like any
    other.  Repeated rows share a slot.  An empty table gives an empty result.
    """
    records = saved(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), slot_of("doc_id", "text").alias("virtual_slot")), "records")
    sizes = slot_sizes(records)
    loads, rows = [s for s, _ in sizes], [r for _, r in sizes]
    if last_map is None:
        version, slots = 1, first_map(loads, shards)
    else:
        last = {r.virtual_slot: r for r in last_map.select("version", "virtual_slot", "shard").collect()}
        version, slots = last[0].version + 1, rebalanced([last[slot].shard for slot in range(SLOTS)], loads, shards)
    slot_map = map_table(docs.sparkSession, slots, rows, version, map_path)
    in_slot = F.expr("row_number() over (partition by virtual_slot order by doc_id, text_crc32) - 1")
    return records.withColumn("in_slot", in_slot).join(F.broadcast(slot_map), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_place") + F.col("in_slot")).alias("place"), "virtual_slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return shard_documents(tables.documents(spark, folder, "doc_id", "text"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
