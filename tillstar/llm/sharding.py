"""Sharding by fixed virtual slots.

Records hash into thousands of slots that never change. The bytes of each slot
are added up, and a small versioned map says which shard holds which slot.
Rebalancing or adding shards edits the map, so only the moved slots' records
travel. Shard sizes come out nearly equal because many slots make a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.session import materialize, scratch_path

SLOTS = 8192
SHARDS = 40
#: Bytes that every record takes besides its text.
RECORD_BYTES = 16


def in_slots(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of documents; a null text has no bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
    )


def balance(slot_bytes: dict[int, int], shards: int, now: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every slot, with shard sizes as equal as whole slots allow.

    Slots of a map ``now`` stay where they are while their shard is within its
    share; the others, largest first, go to the shard with the fewest bytes.
    """
    share = sum(slot_bytes.values()) / shards
    filled, placed = [0] * shards, {}
    order = sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s))
    for slot in order:
        shard = (now or {}).get(slot, shards)
        if shard < shards and filled[shard] + slot_bytes.get(slot, 0) <= share:
            placed[slot] = shard
            filled[shard] += slot_bytes.get(slot, 0)
    free = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(free)
    for slot in order:
        if slot not in placed:
            size, shard = free[0]
            placed[slot] = shard
            heapq.heapreplace(free, (size + slot_bytes.get(slot, 0), shard))
    return placed


def read_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """One version of a stored map."""
    rows = spark.read.parquet(f"{path}/version={version}").collect()
    return {r["virtual_slot"]: r["shard"] for r in rows}


def store_map(slots: DataFrame, path: str, version: int, shards: int = SHARDS) -> DataFrame:
    """Write the next version of a slot map for records in slots and return it.

    Version 1 starts afresh; a later one edits the version before it. A version
    that is stored already, as by a job that is run again, is replaced. The map has
    a row for each slot, empty ones included: version, virtual_slot, shard, and
    how many records of the shard come before the slot's.
    """
    spark = slots.sparkSession
    totals = slots.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("records")).collect()
    now = read_map(spark, path, version - 1) if version > 1 else None
    placed = balance({r["virtual_slot"]: r["size"] for r in totals}, shards, now)
    records = {r["virtual_slot"]: r["records"] for r in totals}
    rows, before = [], [0] * shards
    for slot in range(SLOTS):
        shard = placed[slot]
        rows.append((slot, shard, before[shard]))
        before[shard] += records.get(slot, 0)
    stored, columns = f"{path}/version={version}", "virtual_slot int, shard int, records_before long"
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("overwrite").parquet(stored)
    return spark.read.schema(columns).parquet(stored).withColumn("version", F.lit(version))


def shard(docs: DataFrame, map_path: str, version: int = 1, shards: int = SHARDS) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) and store the map at ``map_path``.

    Adds to ``in_slots`` the ``shard`` and ``slot``, the row's place in its shard,
    gapless from 0. Repeated rows are placed one by one.
    """
    slots = materialize(in_slots(docs))
    placed = store_map(slots, map_path, version, shards)
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        slots.withColumn("__place", F.row_number().over(order) - 1)
        .join(F.broadcast(placed), "virtual_slot")  # one row for each of the fixed slots
        .withColumn("slot", (F.col("records_before") + F.col("__place")).cast("long"))
        .drop("__place", "records_before")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 40, with shards of nearly equal bytes."""
    placed = shard(spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version",
    )
