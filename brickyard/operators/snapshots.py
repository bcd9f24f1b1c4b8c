"""Saved snapshot files: one JSON array of listing objects each, decoded like topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.json import array_elements, with_parsed_object
from brickyard.operators.sequence import sequence_within_key
from brickyard.schemas import LISTING_DDL, LISTING_FIELDS


def unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose ``content`` isn't exactly one JSON array, with the reason and the length of what was saved."""
    reason = F.when(F.col("content").isNull(), "no_content").otherwise("not_an_array")
    broken = snapshots.where(array_elements(F.col("content")).isNull())
    return broken.select("crawl_id", "saved_at", reason.alias("reason"), F.length("content").alias("chars"))


def snapshot_records(snapshots: DataFrame) -> DataFrame:
    """One row per array element: the snapshot's columns but ``content``, ``pos`` from 1, the 15 fields and ``is_object``.

    Elements that aren't objects have NULL fields. Content that isn't one array gives no rows.
    """
    keep = [c for c in snapshots.columns if c != "content"]
    elements = snapshots.select(*keep, F.posexplode(array_elements(F.col("content"))).alias("_pos", "_text"))
    placed = elements.withColumn("pos", (F.col("_pos") + 1).cast("int"))
    parsed = with_parsed_object(placed, F.col("_text"), LISTING_DDL, [*keep, "pos"])
    fields = [F.col(f"_record.{f}").alias(f) for f in LISTING_FIELDS]
    return parsed.select(*keep, "pos", *fields, F.col("_is_object").alias("is_object"))


def record_digest():
    """128 bits that are equal for records equal in all 15 fields, NULLs and the order of pictures included."""
    return F.unhex(F.md5(F.to_json(F.struct(*LISTING_FIELDS)).cast("binary")))


def with_sent(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``sent``: whether the topic received the record while its crawl ran.

    ``records`` holds :func:`snapshot_records` with ``started_at`` and
    ``saved_at``; ``messages`` a ``digest`` and ``timestamp`` for each distinct
    message. Equal records and messages are matched one to one, first records
    first. Messages in a crawl's time range are counted as the difference of two
    running counts, so a record that very many messages repeat is never joined to them.
    """
    keyed = records.withColumn("digest", F.when(F.col("is_object") & F.col("started_at").isNotNull(), record_digest()))
    asked = keyed.where("digest IS NOT NULL").select("crawl_id", "digest", "started_at", "saved_at").distinct()
    # At one instant: the start of a range, then messages, then the end of a range.
    starts = asked.select("digest", F.col("started_at").alias("at"), F.lit(0).alias("step"), "crawl_id", F.lit(0).cast("long").alias("n"))
    ends = asked.select("digest", F.col("saved_at").alias("at"), F.lit(2).alias("step"), "crawl_id", F.lit(0).cast("long").alias("n"))
    counted = messages.groupBy("digest", F.col("timestamp").alias("at")).agg(F.count("*").alias("n"))
    counted = counted.select("digest", "at", F.lit(1).alias("step"), F.lit(None).cast("long").alias("crawl_id"), "n")
    running = sequence_within_key(starts.unionByName(ends).unionByName(counted), ["digest"], ["at", "step", "crawl_id"], running=["n"])
    received = running.where("step != 1").groupBy("crawl_id", "digest").agg(F.sum(F.when(F.col("step") == 2, F.col("sum_n")).otherwise(-F.col("sum_n"))).alias("received"))
    # A snapshot is one file, so the records of one crawl are few enough for a window.
    ranked = keyed.withColumn("nth", F.row_number().over(Window.partitionBy("crawl_id", "digest").orderBy("pos")))
    joined = ranked.join(received, ["crawl_id", "digest"], "left")
    return joined.select(*records.columns, F.coalesce(F.col("nth") <= F.col("received"), F.lit(False)).alias("sent"))
