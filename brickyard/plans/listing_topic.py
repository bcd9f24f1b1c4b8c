"""Jobs over the listing topic ``properties``: decoding, rejects, current records, history and statistics.

Every job reads the exported topic (``listing_messages.parquet``) through the
same decode step. Rows exported twice share (topic, partition, offset) and are
copies; jobs that count messages drop them on a narrow projection, jobs that
only keep a latest record need not, since copies tie.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.json import parse_object
from brickyard.functions.text import price_value, utc_day
from brickyard.operators.keyed import latest_by_key
from brickyard.operators.messages import (
    MESSAGE_ID,
    REJECT_REASON,
    accepted,
    decode_listings,
    distinct_messages,
    rejected,
)
from brickyard.operators.sequence import sequence_within_key
from brickyard.runtime import run_dir
from brickyard.schemas import LISTING_FIELDS, MESSAGE_ORDER
from brickyard.sources.tables import table_path
from brickyard.sources.topic import TopicSource, read_topic

LISTING_TOPIC = "properties"


def listing_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listing topic as message envelopes, read from the earliest offset."""
    return read_topic(spark, TopicSource(LISTING_TOPIC, path=table_path(sf_dir, "listing_messages")))


def accepted_versions(envelopes: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Accepted listing messages with the requested fields, copies not yet removed."""
    keep = keep if keep is not None else [*MESSAGE_ID, "timestamp"]
    return accepted(decode_listings(envelopes, keep=keep, fields=fields or LISTING_FIELDS))


def current_records(envelopes: DataFrame) -> DataFrame:
    """Per link, the 15 fields of its latest accepted message plus that message's partition, offset and timestamp."""
    versions = accepted_versions(envelopes, keep=["partition", "offset", "timestamp"])
    latest = latest_by_key(versions, "link", MESSAGE_ORDER, [f for f in LISTING_FIELDS if f != "link"])
    return latest.select(*LISTING_FIELDS, "partition", "offset", "timestamp")


# ---------------------------------------------------------------- registered jobs


def read_listing_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Message envelopes of the listing topic, one row per (topic, partition, offset), nothing parsed or dropped."""
    return distinct_messages(listing_topic(spark, sf_dir)).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def decode_listing_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct message decoded into the 15 listing fields; undecodable ones give NULL fields."""
    decoded = decode_listings(distinct_messages(listing_topic(spark, sf_dir)))
    return decoded.select(*MESSAGE_ID, "timestamp", *LISTING_FIELDS)


def reject_rows(envelopes: DataFrame) -> DataFrame:
    """Rejected distinct messages with reason and raw text; only rejects are shuffled to remove copies."""
    decoded = decode_listings(envelopes, keep=[*MESSAGE_ID, "timestamp", "value"], fields=["link", "pictures"])
    return distinct_messages(rejected(decoded)).select(
        *MESSAGE_ID,
        "timestamp",
        F.col(REJECT_REASON).alias("reason"),
        F.col("value").cast("string").alias("raw_value"),
    )


def listing_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages that cannot enter the keyed table, written to their own rejects table and read back."""
    out = run_dir(spark, "listing_rejects")
    reject_rows(listing_topic(spark, sf_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def current_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current record of each listing: latest accepted message per link."""
    return current_records(listing_topic(spark, sf_dir))


def listings_as_of(spark: SparkSession, sf_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The keyed table as it stood at ``as_of`` (default 2024-08-01 00:00 UTC): messages strictly before it only."""
    as_of = as_of or datetime(2024, 8, 1, tzinfo=timezone.utc)
    envelopes = listing_topic(spark, sf_dir).where(F.col("timestamp") < F.lit(as_of))
    return current_records(envelopes)


def reject_reason_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily count of rejected distinct messages per reason."""
    decoded = decode_listings(listing_topic(spark, sf_dir), fields=["link", "pictures"])
    rejects = rejected(decoded).select(*MESSAGE_ID, "timestamp", REJECT_REASON).dropDuplicates(MESSAGE_ID)
    return (
        rejects.groupBy(utc_day(F.col("timestamp")).alias("day"), F.col(REJECT_REASON).alias("reason"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def attribute_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per listing field, how many current listings have it filled, empty ('') or missing (NULL)."""
    current = current_records(listing_topic(spark, sf_dir))
    aggs = []
    for f in LISTING_FIELDS:
        c = F.col(f)
        empty = F.lit(False) if f == "pictures" else (c == "")
        aggs += [
            F.count_if(c.isNotNull() & ~empty).alias(f"{f}__filled"),
            F.count_if(c.isNotNull() & empty).alias(f"{f}__empty"),
            F.count_if(c.isNull()).alias(f"{f}__missing"),
        ]
    wide = current.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__filled`, `{f}__empty`, `{f}__missing`" for f in LISTING_FIELDS)
    return wide.selectExpr(f"stack({len(LISTING_FIELDS)}, {stack}) AS (field, filled, empty, missing)")


def accepted_message_ids(envelopes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct accepted messages as (link, message id, timestamp, extra...) — a narrow projection."""
    versions = accepted_versions(envelopes, fields=["link", "pictures"], keep=[*MESSAGE_ID, "timestamp", *(extra or [])])
    return versions.select("link", *MESSAGE_ID, "timestamp", *(extra or [])).dropDuplicates(["link", *MESSAGE_ID])


def top_republished_links(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` links with the most accepted messages; ties broken by link in binary order."""
    counts = accepted_message_ids(listing_topic(spark, sf_dir)).groupBy("link").agg(F.count(F.lit(1)).alias("messages"))
    best = counts.orderBy(F.desc("messages"), F.asc("link")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("link"))))
    return ranked.select(F.col("rank").cast("int"), "link", "messages")


def new_listings_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many links first appeared on the topic each UTC day."""
    versions = accepted_versions(listing_topic(spark, sf_dir), fields=["link", "pictures"], keep=["timestamp"])
    first = versions.groupBy("link").agg(F.min("timestamp").alias("first_seen"))
    return first.groupBy(utc_day(F.col("first_seen")).alias("day")).agg(F.count(F.lit(1)).alias("new_links"))


def listing_version_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per link: accepted messages, distinct payloads, first and last message time."""
    # A 128-bit digest stands in for the payload bytes, so the shuffles move 16 bytes, not whole payloads.
    digested = listing_topic(spark, sf_dir).withColumn("digest", F.unhex(F.md5("value")))
    digests = accepted_message_ids(digested, extra=["digest"])
    per_payload = digests.groupBy("link", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return per_payload.groupBy("link").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


# Offsets per block in the running maximum of late_messages.
LATE_BLOCK = 1 << 20


def late_messages(spark: SparkSession, sf_dir: str, block: int = LATE_BLOCK) -> DataFrame:
    """Messages whose timestamp is older than some earlier offset's in the same partition, with the lag in seconds.

    The running maximum of timestamps is computed per block of offsets, and
    the maximum of all earlier blocks comes from a per-block summary, so no
    topic partition is ever sorted in one task.
    """
    msgs = distinct_messages(listing_topic(spark, sf_dir).select(*MESSAGE_ID, "timestamp"))
    msgs = msgs.withColumn("_blk", F.floor(F.col("offset") / block))
    in_block = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = msgs.withColumn("_run", F.max("timestamp").over(in_block))
    blocks = msgs.groupBy("topic", "partition", "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "_blk", F.max("_bmax").over(earlier).alias("_before"))
    joined = running.join(blocks, ["topic", "partition", "_blk"], "left")
    newest = F.greatest("_run", "_before")
    late = joined.where(newest > F.col("timestamp"))
    seconds = (F.unix_micros(newest) - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select(*MESSAGE_ID, "timestamp", seconds.alias("lateness_seconds"))


def repeated_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Producer retries: identical non-empty payload bytes at two or more distinct offsets."""
    msgs = listing_topic(spark, sf_dir).where(F.length("value") > 0)
    _, record = parse_object(F.col("value").cast("string"), "link STRING")
    keyed = distinct_messages(
        msgs.select(*MESSAGE_ID, "timestamp", F.unhex(F.sha2("value", 256)).alias("digest"), record["link"].alias("link"))
    ).withColumn("pos", F.struct("timestamp", "partition", "offset"))
    groups = keyed.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("pos").alias("first"), F.any_value("link").alias("link")
    )
    return groups.where(F.col("copies") >= 2).select("first.partition", "first.offset", "copies", "link")


def distinct_versions(envelopes: DataFrame, fields: list[str]) -> DataFrame:
    """Accepted messages with ``fields``, one row per (link, message id)."""
    versions = accepted_versions(envelopes, fields=fields, keep=[*MESSAGE_ID, "timestamp"])
    return versions.dropDuplicates(["link", *MESSAGE_ID])


def listing_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per link, each accepted message whose price differs from the previous one's (the first always counts)."""
    versions = distinct_versions(listing_topic(spark, sf_dir), ["link", "pictures", "price"])
    seq = sequence_within_key(versions, ["link"], MESSAGE_ORDER, previous=["price"])
    changed = seq.where(~F.col("has_prev") | ~F.col("price").eqNullSafe(F.col("prev_price")))
    return changed.select(
        "link", "partition", "offset", "timestamp", F.col("prev_price").alias("old_price"), F.col("price").alias("new_price")
    )


def changed_fields(prefix: str = "prev_"):
    """Names of the listing fields that differ from their ``prefix`` copies, in field order."""
    return F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(prefix + f)), F.lit(f)) for f in LISTING_FIELDS]),
        lambda x: x.isNotNull(),
    )


def listing_field_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each accepted message after a link's first, the fields that changed since the previous one."""
    versions = distinct_versions(listing_topic(spark, sf_dir), LISTING_FIELDS)
    others = [f for f in LISTING_FIELDS if f != "link"]
    seq = sequence_within_key(versions, ["link"], MESSAGE_ORDER, previous=others)
    seq = seq.withColumn("prev_link", F.col("link"))
    out = seq.where("has_prev").select("link", "partition", "offset", "timestamp", changed_fields().alias("changed"))
    return out.where(F.size("changed") > 0)


def listing_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versioned history: one row per distinct consecutive state of a link, with its validity range."""
    versions = distinct_versions(listing_topic(spark, sf_dir), LISTING_FIELDS)
    others = [f for f in LISTING_FIELDS if f != "link"]
    seq = sequence_within_key(versions, ["link"], MESSAGE_ORDER, previous=others)
    seq = seq.withColumn("prev_link", F.col("link"))
    starts = seq.where(~F.col("has_prev") | (F.size(changed_fields()) > 0)).select("link", *MESSAGE_ORDER, *others)
    numbered = sequence_within_key(
        starts, ["link"], MESSAGE_ORDER, following=["timestamp"], position="version"
    )
    return numbered.select(
        "link",
        F.col("version").cast("int"),
        F.col("timestamp").alias("valid_from"),
        F.col("next_timestamp").alias("valid_to"),
        *others,
    )


def latest_listing_prices(envelopes: DataFrame) -> DataFrame:
    """Decode, reject and keep per link the message with the greatest offset: link, price, offset."""
    versions = accepted_versions(envelopes, fields=["link", "pictures", "price"], keep=["offset"])
    return latest_by_key(versions, "link", ["offset"], ["price"]).select("link", "price", "offset")


def price_drops(prices: DataFrame) -> DataFrame:
    """Alerts where a link's valued price falls below its previous valued price, in version order.

    ``prices`` holds ``link``, the message id, ``timestamp`` and ``value``.
    """
    distinct = prices.dropDuplicates(["link", *MESSAGE_ID])
    seq = sequence_within_key(distinct, ["link"], MESSAGE_ORDER, previous=["value"])
    drops = seq.where(F.col("has_prev") & (F.col("value") < F.col("prev_value")))
    return drops.select(
        "link", "partition", "offset", "timestamp", F.col("prev_value").alias("old_price"), F.col("value").alias("new_price")
    )


def valued_prices(envelopes: DataFrame) -> DataFrame:
    """Accepted messages whose price carries a value: link, message id, timestamp, value."""
    versions = accepted_versions(envelopes, fields=["link", "pictures", "price"])
    return versions.select("link", *MESSAGE_ID, "timestamp", price_value(F.col("price")).alias("value")).where(
        F.col("value").isNotNull()
    )


def days_on_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each listing has been on the market and whether its asking price came down.

    Per link over accepted messages: first and last message time, the days
    between them, the price of the first and of the latest message, and
    ``reduced`` when both carry a value and the latest is lower. Both ends come
    from one aggregation combined map-side (min and max over structs led by
    the version order), so a heavily republished link costs one row per task.
    """
    versions = accepted_versions(listing_topic(spark, sf_dir), fields=["link", "pictures", "price"], keep=MESSAGE_ORDER)
    ends = versions.groupBy("link").agg(
        F.min(F.struct(*MESSAGE_ORDER, "price")).alias("_first"), F.max(F.struct(*MESSAGE_ORDER, "price")).alias("_last")
    )
    first_value, last_value = price_value(F.col("_first.price")), price_value(F.col("_last.price"))
    days = (F.unix_micros("_last.timestamp") - F.unix_micros("_first.timestamp")) / F.lit(86_400_000_000.0)
    return ends.select(
        "link",
        F.col("_first.timestamp").alias("first_seen"),
        F.col("_last.timestamp").alias("last_seen"),
        days.alias("days_listed"),
        F.col("_first.price").alias("first_price"),
        F.col("_last.price").alias("current_price"),
        F.coalesce(last_value < first_value, F.lit(False)).alias("reduced"),
    )
