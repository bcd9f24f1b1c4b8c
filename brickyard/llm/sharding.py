"""Sharding through fixed virtual slots.

Every row hashes into one of :data:`SLOTS` virtual slots. Bytes are summed per
slot, and a small slot-to-shard map says where each slot lives. Rebalancing
edits the map, moving as few slots as it can, and stores it as a new version;
rows never hash again. The map has at most ``SLOTS`` rows, so it alone may
visit the driver.

Nulls: a null text has no bytes and a null id hashes like any other value.
Repeated rows are separate records. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.runtime import run_dir

SLOTS = 16384
# Rows of a slot are numbered in so many pieces, so that no sort holds a whole slot.
PIECES = 32
# Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 16


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def first_map() -> dict[int, int]:
    """Version 0: every slot in shard 0, before any shard is added."""
    return dict.fromkeys(range(SLOTS), 0)


def rebalance(slot_map: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """The map edited for ``shards`` shards of near equal bytes.

    While the heaviest shard holds a slot smaller than its lead over the
    lightest, the slot closest to half the lead moves; each move narrows the
    lead, so the edit ends. Empty slots are dealt evenly.
    """
    edited = {slot: shard if shard < shards else slot % shards for slot, shard in slot_map.items()}
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in edited.items():
        if size := slot_bytes.get(slot, 0):
            held[shard].append((size, slot))
        else:
            edited[slot] = slot % shards
    for slots in held:
        slots.sort()
    load = [sum(size for size, _ in slots) for slots in held]
    while True:
        heavy, light = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        lead, slots = load[heavy] - load[light], held[heavy]
        at = bisect_left(slots, (lead / 2, -1))
        near = min((s for s in slots[max(0, at - 1) : at + 1] if s[0] < lead), key=lambda s: abs(s[0] - lead / 2), default=None)
        if near is None:
            return edited
        slots.remove(near)
        insort(held[light], near)
        load[heavy] -= near[0]
        load[light] += near[0]
        edited[near[1]] = light


def store_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> DataFrame:
    """Write one version of the map below ``folder`` and read it back."""
    path = f"{folder}/version={version}"
    rows = [(int(slot), int(shard)) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(path)
    return spark.read.schema("virtual_slot int, shard int").parquet(path)


def assign_shards(docs: DataFrame, id_col: str, text_col: str, shards: int) -> DataFrame:
    """Place every row in a shard so that shards hold near equal bytes.

    Returns ``(doc_id, size, text_crc32, shard, position, virtual_slot)``;
    ``position`` counts the rows of a shard from 0 without gaps.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "shards")
    text, key = F.col(text_col), F.col(id_col)
    crc = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    mixed = F.xxhash64(key, crc)
    docs.select(
        key.alias("doc_id"),
        record_size(text).alias("size"),
        crc.alias("text_crc32"),
        F.pmod(mixed, F.lit(SLOTS)).cast("int").alias("virtual_slot"),
        F.pmod(F.shiftright(mixed, 32), F.lit(PIECES)).cast("int").alias("piece"),
    ).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")

    slot_bytes = {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    store_map(spark, f"{folder}/map", 0, first_map())
    placed = store_map(spark, f"{folder}/map", 1, rebalance(first_map(), slot_bytes, shards))

    # Where each piece of a slot starts within its shard; SLOTS * PIECES rows at most.
    order = Window.partitionBy("shard").orderBy("virtual_slot", "piece")
    starts = (
        records.groupBy("virtual_slot", "piece")
        .count()
        .join(F.broadcast(placed), "virtual_slot")
        .select("virtual_slot", "piece", "shard", (F.sum("count").over(order) - F.col("count")).alias("start"))
    )
    in_piece = Window.partitionBy("virtual_slot", "piece").orderBy("doc_id", "text_crc32")
    return (
        records.withColumn("n", F.row_number().over(in_piece) - 1)
        .join(starts, ["virtual_slot", "piece"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("n")).cast("long").alias("position"), "virtual_slot")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return assign_shards(docs, "doc_id", "text", 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
