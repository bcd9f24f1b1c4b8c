"""The crawl job: stored pages and model replies become listing records, published and saved per crawl."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions import html as H
from brickyard.functions.text import snapshot_name
from brickyard.operators import pages as P
from brickyard.operators.keyed import latest_by_key
from brickyard.operators.listings import CARD_POSITION, merge_listing_records
from brickyard.operators.model import parse_reply, reply_envelope, reply_text, request_outcomes, retryable
from brickyard.plans.crawl_jobs import build_model_prompts, crawls, detail_pages, kept_cards
from brickyard.plans.listing_topic import LISTING_TOPIC
from brickyard.runtime import ensure_checkpoint_dir, run_dir, ship_package
from brickyard.schemas import DETAIL_LABELS, LISTING_DDL, LISTING_FIELDS, MODEL_FIELDS
from brickyard.sinks.snapshot import read_snapshots, write_empty_snapshots, write_snapshots
from brickyard.sinks.table import hadoop_exists
from brickyard.sinks.topic import encode_messages, write_topic
from brickyard.sources.tables import read_table
from brickyard.sources.topic import TopicSource


def cards_with_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept cards joined to their current detail page landmarks and the outcome of that page's model request."""
    landmarks = ["has_root", "has_gallery", "sources", "has_thumbnail", "floor_plan_srcset"]
    sections = P.current_detail_sections(detail_pages(spark, sf_dir), landmarks).select(
        F.col("crawl_id").alias("_crawl"), F.col("url").alias("_url"), F.col("fetched_at").alias("_fetched"), "d"
    )
    calls = read_table(spark, sf_dir, "model_calls", ["crawl_id", "url", "page_fetched_at", "attempt", "status", "body"])
    outcomes = request_outcomes(calls).select(
        F.col("crawl_id").alias("_c"), F.col("url").alias("_u"), F.col("page_fetched_at").alias("_f"), "outcome", "reply_text"
    )
    cards = kept_cards(spark, sf_dir)
    joined = cards.join(sections, (cards.crawl_id == sections._crawl) & (cards.link == sections._url), "left")
    joined = joined.join(
        outcomes,
        (joined.crawl_id == outcomes._c) & (joined.link == outcomes._u) & (joined._fetched == outcomes._f),
        "left",
    )
    return joined.select(*cards.columns, "d", "outcome", "reply_text")


def merged_records(spark: SparkSession, sf_dir: str, compat: bool = False) -> DataFrame:
    return merge_listing_records(cards_with_pages(spark, sf_dir), compat)


def merge_listing_records_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One listing record per kept card, card fields overlaid by pictures, model attributes and floor plan."""
    return merged_records(spark, sf_dir)


def crawl_records(spark: SparkSession, sf_dir: str, compat: bool = False) -> DataFrame:
    """The merged records, computed once for all that is written from them."""
    ensure_checkpoint_dir(spark)
    return merged_records(spark, sf_dir, compat).checkpoint()


def save_crawls(spark: SparkSession, sf_dir: str, records: DataFrame, work: str) -> DataFrame:
    """Save each crawl's records under its snapshot name, and failed cards with their reason under ``work/rejects``.

    Snapshots keep duplicates; each crawl gets a folder
    ``snapshot=<dd-MM-yyyy_HH-mm-ss>`` of UTF-8 JSON Lines, with ``[]`` alone
    where it has no records.
    """
    records.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{work}/rejects")
    good = records.where(F.col("reject_reason").isNull())
    started = crawls(spark, sf_dir).select("crawl_id", "started_at")
    named = good.join(started, "crawl_id")
    write_snapshots(named, f"{work}/snapshots", snapshot_name(F.col("started_at")), [*CARD_POSITION, *LISTING_FIELDS])
    write_empty_snapshots(started.join(good, "crawl_id", "left_anti"), f"{work}/snapshots", snapshot_name(F.col("started_at")))
    return read_snapshots(spark, f"{work}/snapshots", f"crawl_id BIGINT, page_num INT, card_pos INT, {LISTING_DDL}, snapshot STRING")


def extract_listings(
    spark: SparkSession, sf_dir: str, topic: TopicSource | None = None, work: str | None = None, compat: bool = False
) -> DataFrame:
    """The whole crawl job: publish every record keyed by its link, and save snapshots and rejects.

    ``topic`` may name a Kafka topic; without it messages go to files under
    ``work``. Returns the saved snapshot records.
    """
    work = work or run_dir(spark, "extract_listings")
    records = crawl_records(spark, sf_dir, compat)
    good = records.where(F.col("reject_reason").isNull())
    write_topic(encode_messages(good, LISTING_FIELDS, key=F.col("link")), topic or TopicSource(LISTING_TOPIC, path=f"{work}/topic"))
    return save_crawls(spark, sf_dir, records, work)


def extract_listings_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The crawl job with the legacy crawl rules; returns the saved snapshot records."""
    return extract_listings(spark, sf_dir, compat=True)


def write_listing_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record of each crawl saved under the crawl's day-first snapshot name, without publishing any."""
    return save_crawls(spark, sf_dir, crawl_records(spark, sf_dir), run_dir(spark, "write_listing_snapshots"))


# ----------------------------------------------------------------- batch inference


class StandInModel:
    """A deterministic model client: reads the labelled values out of the fragment in the prompt.

    It answers like the hosted model (status 200, a JSON envelope holding a
    fenced JSON reply), so the whole inference path runs without a network.
    """

    def __init__(self, marker: str = "\n\nFragment:\n"):
        self.marker = marker

    def generate(self, request_body: str) -> tuple[int | None, str | None]:
        prompt = json.loads(request_body)["contents"][0]["parts"][0]["text"]
        fragment = prompt.split(self.marker, 1)[-1]
        values = {field: "" for field in MODEL_FIELDS}
        found = set()
        for li in H.parse(fragment).find_all("li"):
            spans = li.find_all("span")
            if spans and spans[0].text() in DETAIL_LABELS and spans[0].text() not in found:
                found.add(spans[0].text())
                values[DETAIL_LABELS[spans[0].text()]] = spans[1].text() if len(spans) > 1 else ""
        text = "```json\n" + json.dumps(values, indent=2) + "\n```"
        return 200, json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


def _call_with_retries(client, body: str, max_attempts: int, waits: list[float]):
    import time

    status, reply = None, None
    for attempt in range(1, max_attempts + 1):
        try:
            status, reply = client.generate(body)
        except (ConnectionError, TimeoutError):
            status, reply = None, None
        if status == 200 or (status is not None and status != 503) or attempt == max_attempts:
            return status, reply, attempt
        time.sleep(waits[min(attempt - 1, len(waits) - 1)] if waits else 0)
    return status, reply, max_attempts


# Requests sent before their replies are safe in the log.
ROUND_REQUESTS = 100_000
REPLY_LOG = "request_id STRING, status INT, reply_body STRING, attempts INT"


def answered_requests(log: DataFrame) -> DataFrame:
    """Requests with a final answer; a timeout or an overloaded service is none."""
    return log.where(~retryable(F.col("status"))).dropDuplicates(["request_id"])


def model_extract_with(
    prompts: DataFrame,
    client_factory,
    max_attempts: int = 3,
    waits: list[float] | None = None,
    log: str | None = None,
    in_flight: int = 8,
    round_requests: int = ROUND_REQUESTS,
) -> DataFrame:
    """Send each distinct request body to the model until it is answered, and parse the 11 attributes per page.

    ``client_factory`` builds one client per partition on the executors, which
    ``in_flight`` threads share. Replies are appended to the lasting folder ``log``
    by a hash of the request, a round of ``round_requests`` at a time. A run that
    dies loses one round at most: the next one with the same ``log`` sends only
    what has no answer there.
    """
    spark = prompts.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    log = log or run_dir(spark, "model_replies")
    waits = [1.0, 2.0] if waits is None else waits
    # Requests and their pages are both read from these; pages are parsed once.
    prompts = prompts.select("crawl_id", "url", "request_body", F.sha2("request_body", 256).alias("request_id")).checkpoint()

    def read_log() -> DataFrame:
        return spark.read.schema(REPLY_LOG).parquet(log) if hadoop_exists(spark, log) else spark.createDataFrame([], REPLY_LOG)

    def call(batches):
        client = client_factory()
        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                out = list(pool.map(lambda body: _call_with_retries(client, body, max_attempts, waits), pdf["request_body"]))
                yield pd.DataFrame({"request_id": pdf["request_id"], "status": [o[0] for o in out], "reply_body": [o[1] for o in out], "attempts": [o[2] for o in out]})

    bodies = prompts.select("request_id", "request_body").dropDuplicates(["request_id"])
    open_requests = bodies.join(answered_requests(read_log()), "request_id", "left_anti").checkpoint()
    rounds = -(-open_requests.count() // round_requests)
    for k in range(rounds):
        due = open_requests.where(F.pmod(F.xxhash64("request_id"), F.lit(rounds)) == k)
        # The partition count bounds how many clients call the model at once.
        replies = due.repartition(spark.sparkContext.defaultParallelism).mapInPandas(call, REPLY_LOG)
        replies.write.mode("append").parquet(log)

    # An answer ranks above tries without one.
    replies = read_log().groupBy("request_id").agg(F.max_by(F.struct("status", "reply_body", "attempts"), F.when(retryable(F.col("status")), 0).otherwise(1)).alias("r"))
    text = F.when(F.col("r.status") == 200, reply_text(reply_envelope(F.col("r.reply_body"))))
    parsed, attrs = parse_reply(text)
    answered = replies.select("request_id", "r.status", "r.attempts", parsed.alias("parsed"), *[attrs[f].alias(f) for f in MODEL_FIELDS])
    return prompts.select("crawl_id", "url", "request_id").join(answered, "request_id").drop("request_id")


def model_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch inference over every current details fragment, here answered by the deterministic stand-in model."""
    return model_extract_with(build_model_prompts(spark, sf_dir), StandInModel)


def _holdout(url_col):
    """One page in five, chosen by a hash of its URL, is held out to score the extractor."""
    return F.pmod(F.xxhash64(url_col), F.lit(5)) == 0


def attribute_extractor(spark: SparkSession, sf_dir: str, min_share: float = 0.5) -> DataFrame:
    """Learn which details label feeds each model attribute, then fill pages whose model call gave nothing.

    Training pairs every labelled value of a page's details fragment with the
    attributes of that page's parsed model reply; a label maps to the
    attribute its value matches most often (at least ``min_share`` of its
    occurrences). Accuracy is measured on held-out pages. Output: one row per
    page with a details fragment but no parsed reply, the 11 predicted
    attributes ('' when the page has no label for one), and the held-out accuracy.
    """
    sections = P.current_detail_sections(detail_pages(spark, sf_dir), ["has_details", "labelled"]).where(F.col("d.has_details"))
    pairs = sections.select(
        "crawl_id", "url", "fetched_at", F.explode_outer("d.labelled").alias("p")
    ).select("crawl_id", "url", "fetched_at", F.col("p.label").alias("label"), F.coalesce(F.col("p.value"), F.lit("")).alias("value"))
    calls = read_table(spark, sf_dir, "model_calls", ["crawl_id", "url", "page_fetched_at", "attempt", "status", "body"])
    ok = request_outcomes(calls).where(F.col("outcome") == "ok")
    parsed, attrs = parse_reply(F.col("reply_text"))
    replies = ok.select(
        F.col("crawl_id").alias("_c"), F.col("url").alias("_u"), F.col("page_fetched_at").alias("_f"), parsed.alias("parsed"),
        F.array(*[F.struct(F.lit(f).alias("attribute"), attrs[f].alias("answer")) for f in MODEL_FIELDS]).alias("answers"),
    ).where("parsed")
    ensure_checkpoint_dir(spark)
    # Training, scoring and prediction all read these; each is computed once (pages are parsed once).
    pairs, replies = pairs.checkpoint(), replies.checkpoint()
    joined = pairs.join(replies, (pairs.crawl_id == replies._c) & (pairs.url == replies._u) & (pairs.fetched_at == replies._f))
    train = joined.where(~_holdout(F.col("url")))
    votes = train.select("label", "value", F.explode("answers").alias("a")).where(F.col("a.answer") == F.col("value"))
    per_pair = votes.groupBy("label", F.col("a.attribute").alias("attribute")).agg(F.count(F.lit(1)).alias("hits"))
    per_label = train.groupBy("label").agg(F.count(F.lit(1)).alias("seen"))
    best = latest_by_key(per_pair, "label", ["hits", "attribute"], [])
    mapping = best.join(per_label, "label").where(F.col("hits") >= F.col("seen") * min_share).select("label", "attribute")

    def predict(rows: DataFrame) -> DataFrame:
        # Of several values for one attribute in a page, the greatest stands.
        values = [F.coalesce(F.max(F.when(F.col("attribute") == f, F.col("value"))), F.lit("")).alias(f) for f in MODEL_FIELDS]
        return rows.join(mapping, "label", "left").groupBy("crawl_id", "url", "fetched_at").agg(*values)

    test = joined.where(_holdout(F.col("url")))
    scored = predict(test.select("crawl_id", "url", "fetched_at", "label", "value")).join(
        test.select("crawl_id", "url", "fetched_at", "answers").dropDuplicates(["crawl_id", "url", "fetched_at"]),
        ["crawl_id", "url", "fetched_at"],
    )
    def answer(field: str):
        return F.coalesce(F.get(F.filter("answers", lambda a: a["attribute"] == F.lit(field)), 0)["answer"], F.lit(""))

    right = sum((F.coalesce(F.col(f), F.lit("")) == answer(f)).cast("int") for f in MODEL_FIELDS)
    accuracy = scored.agg((F.sum(right) / (F.count(F.lit(1)) * len(MODEL_FIELDS))).alias("acc")).first()["acc"]
    unanswered = pairs.join(
        replies, (pairs.crawl_id == replies._c) & (pairs.url == replies._u) & (pairs.fetched_at == replies._f), "left_anti"
    )
    return predict(unanswered).withColumn("holdout_accuracy", F.lit(accuracy).cast("double"))
