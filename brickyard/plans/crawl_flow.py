"""The whole crawl flow: stored pages and model replies to records, topic, snapshots, rejects and the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.text import snapshot_name
from brickyard.operators.keyed import latest_by_key
from brickyard.operators.listings import CARD_POSITION, card_reject_reason, record_fields, reply_fields
from brickyard.operators.model import REQUEST_KEY, deciding_calls, reply_envelope, reply_text
from brickyard.operators.pages import detail_sections, pick_current_pages
from brickyard.plans.crawl_jobs import crawls, current_sections, detail_pages, kept_cards
from brickyard.plans.listing_table import stored_listings
from brickyard.plans.listing_topic import LISTING_TOPIC
from brickyard.runtime import run_dir
from brickyard.schemas import LISTING_FIELDS
from brickyard.sinks.runs import Run
from brickyard.sinks.snapshot import write_empty_snapshots, write_snapshots
from brickyard.sinks.topic import encode_messages, write_topic
from brickyard.sources.tables import read_table
from brickyard.sources.topic import TopicSource


def model_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "model_calls", [*REQUEST_KEY, "attempt", "call_id", "status", "body"])


def with_reply(decided: DataFrame) -> DataFrame:
    """Add ``reply``, the fields and keys of the deciding call's answer; NULL unless it is one JSON object."""
    text = F.when(F.col("decided.status") == 200, reply_text(reply_envelope(F.col("decided.body"))))
    return decided.withColumn("reply", reply_fields(text))


def cards_to_records(spark: SparkSession, sf_dir: str, *landmarks: str) -> DataFrame:
    """Kept cards with their page's landmarks ``d``, its deciding model call and reply, and ``reason`` where they fail."""
    needed = ["has_root", "has_gallery", "has_thumbnail", "floor_plan_srcset", *landmarks]
    pages = current_sections(spark, sf_dir, *needed).select("crawl_id", F.col("url").alias("link"), "fetched_at", "d", F.lit(True).alias("has_page"))
    replies = with_reply(deciding_calls(model_calls(spark, sf_dir)))
    replies = replies.select("crawl_id", F.col("url").alias("link"), F.col("page_fetched_at").alias("fetched_at"), "decided", "reply")
    cards = kept_cards(spark, sf_dir).join(pages, ["crawl_id", "link"], "left").join(replies, ["crawl_id", "link", "fetched_at"], "left")
    return cards.withColumn("reason", card_reject_reason())


def card_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every kept card that can't become a record, with the first reason."""
    return cards_to_records(spark, sf_dir).where("reason IS NOT NULL").select(*CARD_POSITION, "link", "reason")


def pages_to_extract_again(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages whose attributes are missing because the model was never asked, failed or answered badly, with the reason.

    Per URL the newest page of all crawls counts, if it has a details fragment.
    """
    parsed = detail_pages(spark, sf_dir).withColumn("has_details", detail_sections(F.col("html"), fields=["has_details"])["has_details"])
    newest = newest_pages(parsed).where("has_details")
    calls = with_reply(deciding_calls(model_calls(spark, sf_dir))).withColumnRenamed("page_fetched_at", "fetched_at")
    status = F.col("decided.status")
    reason = (
        F.when(F.col("last_attempt").isNull(), "not_called")
        .when(F.col("decided").isNull(), F.when(F.col("last_attempt") >= 3, "exhausted").otherwise("incomplete"))
        .when(status != 200, "failed")
        .when(F.col("reply").isNull(), "bad_reply")
    )
    asked = newest.join(calls, ["crawl_id", "url", "fetched_at"], "left").withColumn("reason", reason)
    return asked.where("reason IS NOT NULL").select("url", "crawl_id", "fetched_at", "reason")


def newest_pages(parsed: DataFrame) -> DataFrame:
    """Per URL the page greatest in fetch time, crawl and HTML; the HTML moves only where the other two tie."""
    in_crawl = pick_current_pages(parsed, ["url", "crawl_id"], ["has_details"])
    return latest_by_key(in_crawl, "url", ["fetched_at", "crawl_id"], ["has_details"])


# What orders the records of one link.
RECORD_ORDER = ["fetched_at", *CARD_POSITION]


def merge_records(table: DataFrame, records: DataFrame) -> DataFrame:
    """The keyed table with each link's latest record in place of its row; other rows stay."""
    fresh = latest_by_key(records, "link", RECORD_ORDER, [f for f in LISTING_FIELDS if f != "link"]).select(*LISTING_FIELDS)
    return table.select(*LISTING_FIELDS).join(fresh.select("link"), "link", "left_anti").select(*LISTING_FIELDS).unionByName(fresh)


def crawl_to_listing_table(
    spark: SparkSession, sf_dir: str, base: str | None = None, run: str = "1", topic: TopicSource | None = None
) -> DataFrame:
    """Publish each record, save a snapshot per crawl, set failed cards aside and merge the records into the keyed table.

    All outputs lie under ``base`` and count once the run has finished (see
    :mod:`brickyard.sinks.runs`). Called again after a stop, with the same
    ``base`` and ``run``, the job goes on behind the last complete output.
    Messages also go to ``topic`` if it names a broker; a stop while they are sent
    repeats some, which the keyed table takes as producer retries.
    """
    job = Run(spark, base or run_dir(spark, "crawl_to_listing_table"), run)

    def save_cards(folder: str) -> None:
        cards = cards_to_records(spark, sf_dir, "sources")
        cards.select(*CARD_POSITION, "fetched_at", "reason", F.struct(*record_fields()).alias("record")).write.mode("overwrite").parquet(folder)

    cards = spark.read.parquet(job.once("cards", save_cards))
    records = cards.where("reason IS NULL").select(*RECORD_ORDER, "record.*")
    messages = encode_messages(records, LISTING_FIELDS, key=F.col("link")).withColumn("topic", F.lit(LISTING_TOPIC))

    def save_snapshots(folder: str) -> None:
        started = crawls(spark, sf_dir).select("crawl_id", "started_at")
        write_snapshots(records.join(started, "crawl_id"), folder, snapshot_name(F.col("started_at")), [*CARD_POSITION, *LISTING_FIELDS])
        write_empty_snapshots(started.join(records, "crawl_id", "left_anti"), folder, snapshot_name(F.col("started_at")))

    job.once("messages", lambda folder: messages.write.mode("overwrite").parquet(folder))
    if topic and topic.bootstrap_servers:
        job.once("sent", lambda _: write_topic(messages, topic))
    job.once("snapshots", save_snapshots)
    rejects = cards.where("reason IS NOT NULL").select(*CARD_POSITION, F.col("record.link").alias("link"), "reason")
    job.once("rejects", lambda folder: rejects.write.mode("overwrite").parquet(folder))
    merged = merge_records(stored_listings(spark, sf_dir), records)
    table = job.once("table", lambda folder: merged.write.mode("overwrite").parquet(folder))
    job.finish()
    return spark.read.parquet(table)
