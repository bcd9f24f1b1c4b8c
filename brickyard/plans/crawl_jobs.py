"""Crawl jobs over stored search and detail pages (``crawls``, ``search_pages``, ``detail_pages``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.text import SITE_BASE, snapshot_name
from brickyard.operators import pages as P
from brickyard.operators.keyed import latest_by_key
from brickyard.operators.model import request_body
from brickyard.runtime import run_dir
from brickyard.schemas import DETAIL_LABELS, MODEL_FIELDS
from brickyard.sources.tables import read_table


def crawls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "crawls")


def search_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "search_pages", ["crawl_id", "page_num", "url", "html"])


def detail_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "detail_pages", ["crawl_id", "url", "html", "fetched_at"])


def search_page_urls(spark: SparkSession, sf_dir: str, base: str = SITE_BASE) -> DataFrame:
    """The result-page URLs each crawl requests: pages 1 to max_pages, newest listings first."""
    c = crawls(spark, sf_dir)
    pages = c.where(F.col("max_pages") >= 1).select(
        "crawl_id", "slug", "location", "sort_order", F.explode(F.sequence(F.lit(1), F.col("max_pages"))).alias("page_num")
    )
    url = F.concat(
        F.lit(f"{base}/for-sale/property/"), F.col("slug"), F.lit("/?q="), F.url_encode(F.col("location")),
        F.lit("&results_sort="), F.col("sort_order"), F.lit("&search_source=home&pn="), F.col("page_num").cast("string"),
    )
    return pages.select("crawl_id", F.col("page_num").cast("int"), url.alias("url"))


def snapshot_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Day-first snapshot file name of each crawl, from its start time in UTC."""
    return crawls(spark, sf_dir).select("crawl_id", snapshot_name(F.col("started_at")).alias("snapshot_name"))


def cut_at_last_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages before each crawl's first fetched page without a results container; NULL pages never end a crawl."""
    kept = P.cut_at_last_page(P.parsed_search_pages(search_pages(spark, sf_dir)))
    return kept.select("crawl_id", "page_num", "url", "fetched")


def extract_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every card of every stored results page, in page order, with its absolute link (no page cut)."""
    return P.explode_cards(P.parsed_search_pages(search_pages(spark, sf_dir)))


def kept_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cards of the pages that survive the last-page cut."""
    return P.explode_cards(P.cut_at_last_page(P.parsed_search_pages(search_pages(spark, sf_dir))))


def latest_detail_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current detail page per (crawl_id, url), with the number of distinct stored fetches."""
    return P.latest_detail_pages(detail_pages(spark, sf_dir))


def current_sections(spark: SparkSession, sf_dir: str, *fields: str) -> DataFrame:
    """The current page of every (crawl_id, url) with the landmarks named in ``fields``."""
    return P.current_detail_sections(detail_pages(spark, sf_dir), list(fields))


def attach_detail_pages(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Each kept card with the fetch time of its crawl's current detail page and a match status.

    Cards without a readable page are also written to ``work/rejects`` with their status.
    """
    work = work or run_dir(spark, "attach_detail_pages")
    # At equal times a readable page ranks above a NULL one, so the HTML itself need not move.
    pages = detail_pages(spark, sf_dir).select("crawl_id", "url", "fetched_at", F.col("html").isNotNull().alias("_readable"))
    details = latest_by_key(pages, ["crawl_id", "url"], ["fetched_at", "_readable"], [])
    joined = P.attach_detail_pages(kept_cards(spark, sf_dir), details)
    joined.select("crawl_id", "page_num", "card_pos", "link", "fetched_at", "status").write.mode("overwrite").parquet(f"{work}/cards")
    cards = spark.read.parquet(f"{work}/cards")
    cards.where("status != 'ok'").write.mode("overwrite").parquet(f"{work}/rejects")
    return cards


def detail_sections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the gallery, details fragment and floor-plan source sit in each current detail page."""
    s = current_sections(spark, sf_dir, "has_root", "has_gallery", "sources", "has_details", "details_text", "has_thumbnail", "floor_plan_srcset").where(F.col("d.has_root").isNotNull())
    return s.select(
        "crawl_id",
        "url",
        F.col("d.has_root").alias("has_root"),
        F.when(F.col("d.has_gallery"), F.size("d.sources")).cast("int").alias("n_sources"),
        F.col("d.has_details").alias("has_details"),
        F.col("d.details_text").alias("details_text"),
        F.col("d.floor_plan_srcset").alias("floor_plan_srcset"),
        F.col("d.has_thumbnail").alias("has_thumbnail"),
    )


def gallery_pictures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Large WebP picture URLs of each current detail page's gallery, in order."""
    s = current_sections(spark, sf_dir, "has_gallery", "sources").where(F.col("d.has_gallery"))
    return s.select("crawl_id", "url", P.gallery_pictures(F.col("d.sources")).alias("pictures"))


def floor_plan_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Floor-plan URL of each current detail page; plan_error when a thumbnail lacks its picture source."""
    s = current_sections(spark, sf_dir, "has_root", "has_thumbnail", "floor_plan_srcset").where(F.col("d.has_root"))
    return s.select(
        "crawl_id",
        "url",
        P.floor_plan_url(F.col("d.floor_plan_srcset")).alias("floor_plan"),
        (F.col("d.has_thumbnail") & F.col("d.floor_plan_srcset").isNull()).alias("plan_error"),
    )


def build_model_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One model request per current detail page that has an exact details fragment."""
    s = current_sections(spark, sf_dir, "has_details", "details_html").where(F.col("d.has_details"))
    fragment = F.col("d.details_html")
    return s.select("crawl_id", "url", fragment.alias("fragment"), request_body(fragment).alias("request_body"))


def stand_in_attributes(labelled: Column) -> dict[str, Column]:
    """The 11 attributes read from a fragment's label/value pairs: '' for a missing label."""
    return {field: P.labelled_value(labelled, label) for label, field in DETAIL_LABELS.items()}


def stand_in_model_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministic stand-in for the model: the labelled values read straight from each details fragment."""
    s = current_sections(spark, sf_dir, "has_details", "labelled").where(F.col("d.has_details"))
    attrs = stand_in_attributes(F.col("d.labelled"))
    return s.select("crawl_id", "url", *[attrs[f].alias(f) for f in MODEL_FIELDS])


def card_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept cards with ``failed``: a missing card field, no matching detail page, or a page lacking a landmark."""
    sections = current_sections(spark, sf_dir, "has_root", "has_gallery", "has_thumbnail", "floor_plan_srcset").withColumnRenamed("url", "_url").withColumnRenamed("crawl_id", "_crawl")
    cards = kept_cards(spark, sf_dir)
    joined = cards.join(sections, (cards.crawl_id == sections._crawl) & (cards.link == sections._url), "left")
    failed = (
        F.col("address").isNull()
        | F.col("title").isNull()
        | F.col("href").isNull()
        | F.col("_url").isNull()
        | ~F.coalesce(F.col("d.has_root"), F.lit(False))
        | ~F.coalesce(F.col("d.has_gallery"), F.lit(False))
        | (F.col("d.has_thumbnail") & F.col("d.floor_plan_srcset").isNull())
    )
    return joined.select(*cards.columns, "d", failed.alias("failed"))


def cut_at_first_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compatibility rule: a failing card abandons the rest of its page; earlier cards and later pages stay."""
    cards = card_failures(spark, sf_dir)
    # A page holds a bounded number of cards, so a window per page stays small.
    first_fail = F.min(F.when(F.col("failed"), F.col("card_pos"))).over(Window.partitionBy("crawl_id", "page_num"))
    kept = cards.withColumn("_first_fail", first_fail)
    kept = kept.where(F.col("_first_fail").isNull() | (F.col("card_pos") < F.col("_first_fail")))
    return kept.select("crawl_id", "page_num", "card_pos", "link")


def crawl_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per crawl: stored and kept pages, cards, distinct links, detail URLs and model requests."""
    parsed = P.parsed_search_pages(search_pages(spark, sf_dir))
    page_counts = parsed.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages"))
    kept = P.cut_at_last_page(parsed)
    kept_counts = kept.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("kept_pages"))
    cards = P.explode_cards(kept)
    card_counts = cards.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_distinct("link").alias("links")
    )
    details = detail_pages(spark, sf_dir).groupBy("crawl_id").agg(F.count_distinct("url").alias("detail_urls"))
    calls = read_table(spark, sf_dir, "model_calls", ["crawl_id", "url", "page_fetched_at"])
    requests = calls.groupBy("crawl_id").agg(F.count_distinct(F.struct("url", "page_fetched_at")).alias("model_requests"))
    out = crawls(spark, sf_dir).select("crawl_id", "location", "started_at")
    for part in (page_counts, kept_counts, card_counts, details, requests):
        out = out.join(part, "crawl_id", "left")
    counts = ["pages", "kept_pages", "cards", "links", "detail_urls", "model_requests"]
    return out.select("crawl_id", "location", "started_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def delisted_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """URLs seen by an earlier crawl of a location but not by its latest crawl."""
    c = crawls(spark, sf_dir).select("crawl_id", "location", "started_at")
    seen = detail_pages(spark, sf_dir).select("crawl_id", "url").join(c, "crawl_id")
    rank = F.struct("started_at", "crawl_id")
    last_seen = seen.groupBy("location", "url").agg(F.max(rank).alias("_last"))
    latest = c.groupBy("location").agg(F.max(rank).alias("_latest"))
    joined = last_seen.join(latest, "location")
    gone = joined.where(F.col("_last.crawl_id") != F.col("_latest.crawl_id"))
    return gone.select(
        "location", "url", F.col("_last.crawl_id").alias("last_crawl_id"), F.col("_last.started_at").alias("last_seen")
    )


def untidy_page_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The card extractor on general web pages: first ``nav`` as container, its ``li`` items as cards."""
    pages = read_table(spark, sf_dir, "pages", ["page_id", "url", "html"])
    parsed = pages.select(
        "page_id", F.md5(F.col("html")).alias("_digest"), "url", P.page_cards(F.col("html"), P.NAV_LINKS).alias("p")
    ).dropDuplicates(["page_id", "url", "_digest"])
    items = parsed.select("page_id", F.posexplode("p.cards").alias("_pos", "c"))
    return items.select("page_id", (F.col("_pos") + 1).cast("int").alias("pos"), F.col("c.href").alias("href"), F.col("c.text").alias("text"))


# Reference answer for snapshot_names over the crawls table, in DuckDB SQL.
SNAPSHOT_NAMES_SQL = """
SELECT crawl_id, strftime(started_at AT TIME ZONE 'UTC', '%d-%m-%Y_%H-%M-%S') AS snapshot_name
FROM crawls
"""


# Reference answer for search_page_urls over the crawls table, in DuckDB SQL.
SEARCH_PAGE_URLS_SQL = """
SELECT crawl_id, CAST(page_num AS INTEGER) AS page_num,
       'https://www.homes.example/for-sale/property/' || slug || '/?q=' || url_encode(location)
       || '&results_sort=' || sort_order || '&search_source=home&pn=' || CAST(page_num AS VARCHAR) AS url
FROM crawls, range(1, max_pages + 1) AS pages(page_num)
WHERE max_pages >= 1
"""

# Reference answer for latest_detail_pages over the detail_pages table, in DuckDB SQL.
LATEST_DETAIL_PAGES_SQL = """
WITH ranked AS (
  SELECT crawl_id, url, fetched_at, html,
         row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn,
         count(DISTINCT (fetched_at, html)) OVER (PARTITION BY crawl_id, url) AS fetches
  FROM detail_pages
)
SELECT crawl_id, url, fetched_at, html, fetches FROM ranked WHERE rn = 1
"""
