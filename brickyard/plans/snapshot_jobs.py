"""Jobs on the snapshot files that crawls saved: what never reached the topic, and bringing it into the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.json import with_parsed_object
from brickyard.operators.keyed import latest_by_key
from brickyard.operators.messages import MESSAGE_ID, REJECT_REASON, accepted, decode_listings, record_problem, rejected
from brickyard.operators.snapshots import record_digest, snapshot_records, unreadable_snapshots, with_sent
from brickyard.plans.crawl_jobs import crawls
from brickyard.plans.listing_table import stored_listings
from brickyard.plans.listing_topic import listing_topic
from brickyard.runtime import run_dir
from brickyard.schemas import LISTING_DDL, LISTING_FIELDS
from brickyard.sources.tables import read_table


def crawl_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each saved snapshot with the start of its crawl, NULL for a crawl that isn't known."""
    started = crawls(spark, sf_dir).select("crawl_id", "started_at")
    return read_table(spark, sf_dir, "crawl_snapshots", ["crawl_id", "saved_at", "content"]).join(started, "crawl_id", "left")


def message_digests(envelopes: DataFrame) -> DataFrame:
    """``digest`` of the decoded record and ``timestamp`` of each distinct message that holds a JSON object."""
    parsed = with_parsed_object(envelopes, F.col("value").cast("string"), LISTING_DDL, [*MESSAGE_ID, "timestamp"]).where("_is_object")
    records = parsed.select(*MESSAGE_ID, "timestamp", *[F.col(f"_record.{f}").alias(f) for f in LISTING_FIELDS])
    return records.select(*MESSAGE_ID, "timestamp", record_digest().alias("digest")).dropDuplicates(MESSAGE_ID)


def listing_snapshot_read_back(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Every record of every crawl's snapshot, and whether the topic received it between the crawl's start and its saving.

    Snapshots that can't be read are reported under ``work/unreadable``.
    """
    work = work or run_dir(spark, "listing_snapshot_read_back")
    snapshots = crawl_snapshots(spark, sf_dir)
    unreadable_snapshots(snapshots).write.mode("overwrite").parquet(f"{work}/unreadable")
    compared = with_sent(snapshot_records(snapshots), message_digests(listing_topic(spark, sf_dir)))
    return compared.select("crawl_id", "pos", *LISTING_FIELDS, "sent")


# What orders a listing's versions: time, then messages above snapshot records, then the place in either.
VERSION_ORDER = ["at", "from_topic", "major", "minor"]


def repaired_table(table: DataFrame, messages: DataFrame, records: DataFrame) -> DataFrame:
    """The keyed table after both logs of versions, one whole row per link.

    ``messages`` and ``records`` hold the 15 fields and :data:`VERSION_ORDER`.
    Stored rows rank below any version, so a second run changes nothing.
    """
    stored = table.select(*LISTING_FIELDS, *[F.lit(None).cast(messages.schema[c].dataType).alias(c) for c in VERSION_ORDER])
    every = stored.unionByName(messages).unionByName(records)
    others = [f for f in LISTING_FIELDS if f != "link"]
    return latest_by_key(every, "link", VERSION_ORDER, others).select(*LISTING_FIELDS)


def repair_table_from_snapshots(spark: SparkSession, sf_dir: str, table: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Bring records that were saved but never sent into the keyed table, without undoing newer messages.

    A saved record counts from its crawl's start, so the message that carried it
    is always newer. Writes the table, the rejected versions with their reason and
    the snapshots that can't be read under ``work``, and returns the table.
    """
    work = work or run_dir(spark, "repair_table_from_snapshots")
    table = stored_listings(spark, sf_dir) if table is None else table
    snapshots = crawl_snapshots(spark, sf_dir)
    unreadable_snapshots(snapshots).write.mode("overwrite").parquet(f"{work}/unreadable")

    place = [F.lit(True).alias("from_topic"), F.col("partition").cast("long").alias("major"), F.col("offset").alias("minor")]
    messages = decode_listings(listing_topic(spark, sf_dir), keep=["timestamp", "partition", "offset"])
    messages = messages.select(*LISTING_FIELDS, F.col("timestamp").alias("at"), *place, REJECT_REASON)
    place = [F.lit(False).alias("from_topic"), F.col("crawl_id").alias("major"), F.col("pos").cast("long").alias("minor")]
    records = snapshot_records(snapshots.where("started_at IS NOT NULL"))
    problem = record_problem(F.col("is_object"), F.col("link"), F.col("pictures")).alias(REJECT_REASON)
    records = records.select(*LISTING_FIELDS, F.col("started_at").alias("at"), *place, problem)

    # Copies of a message are one version, and are set aside once.
    rejects = rejected(messages).dropDuplicates(VERSION_ORDER).unionByName(rejected(records))
    rejects.write.mode("overwrite").parquet(f"{work}/rejects")
    repaired_table(table, accepted(messages), accepted(records)).write.mode("overwrite").parquet(f"{work}/table")
    return spark.read.parquet(f"{work}/table")
