"""The whole crawl flow on made-up pages with one card for each way to fail."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from brickyard.plans import crawl_flow, crawl_jobs
from brickyard.schemas import LISTING_DDL, TABLE_SCHEMAS
from brickyard.sinks.runs import finished_runs, read_finished

SITE = "https://www.homes.example"
MORNING, NOON = datetime(2024, 7, 1, 8), datetime(2024, 7, 1, 12)

GALLERY = '<section aria-labelledby="listing-gallery-heading"><picture><source type="image/webp" srcset="https://i/1024/{0}.webp 1x"></picture></section>'
PLAN = '<div data-testid="floorplan-thumbnail-0"><picture><source{0}></picture></div>'


def card(name, address="1 Road, Town M1 1AA", title="flat"):
    parts = [f'<a href="/{name}">x</a>' if name else "", f"<address>{address}</address>" if address else "", f"<h2>{title}</h2>" if title else ""]
    return f'<div class="x dkr2t83">{"".join(parts)}</div>'


def results(*cards):
    return f'<html><div data-testid="regular-listings">{"".join(cards)}</div></html>'


def page(name, *inside, gallery=True):
    return f'<div data-testid="listing-details-page">{GALLERY.format(name) if gallery else ""}<div class="_14bi3x331">facts</div>{"".join(inside)}</div>'


def reply(text):
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


SEARCH = [
    (1, 1, results(card("good"), card("no-address", address=None), card("no-title", title=None), card(None), card("no-page"), card("unreadable"))),
    (1, 2, results(card("no-root"), card("no-gallery"), card("bad-reply"), card("bad-plan"), card("unanswered"))),
    (1, 3, "<html>no results</html>"),
    (1, 4, results(card("after-the-end"))),
    (2, 1, results(card("good"))),
]
DETAILS = [
    ("good", page("old"), MORNING), ("good", page("good", PLAN.format(' srcset="https://i/plan,a.png 1x"')), NOON),
    ("no-address", page("a"), NOON), ("unreadable", None, NOON), ("no-root", "<p>gone</p>", NOON), ("no-gallery", page("g", gallery=False), NOON),
    ("bad-reply", page("r"), NOON), ("bad-plan", page("p", PLAN.format("")), NOON), ("unanswered", page("u"), NOON),
]
CALLS = [
    ("good", MORNING, 1, 200, reply('{"price": "£1"}')),
    ("good", NOON, 1, 503, None), ("good", NOON, 2, 200, reply('```json\n{"price": 5.50, "address": "", "link": "x"}\n```')),
    ("bad-reply", NOON, 1, 200, reply("{'price': 1}")),
    ("unanswered", NOON, 1, None, None), ("unanswered", NOON, 2, 503, None), ("unanswered", NOON, 3, 503, None), ("unanswered", NOON, 4, 200, reply("{}")),
    ("no-address", NOON, 1, 400, "no"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    stored = spark.createDataFrame([("£9", SITE + "/good"), ("£8", SITE + "/other")], "price string, link string")
    rows = {
        "crawls": [(i, "Town", "town", 5, "newest", datetime(2024, 7, i)) for i in (1, 2, 3)],
        "search_pages": [(c, n, "u", html) for c, n, html in [*SEARCH, SEARCH[0]]],
        "detail_pages": [(1, f"{SITE}/{name}", html, at) for name, html, at in DETAILS],
        "model_calls": [(i, 1, f"{SITE}/{name}", at, n, status, body, at) for i, (name, at, n, status, body) in enumerate(CALLS)],
    }
    for name, of in rows.items():
        spark.createDataFrame(of, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], LISTING_DDL).unionByName(stored, allowMissingColumns=True).write.parquet(f"{folder}/stored_listings.parquet")
    return folder


REASONS = {
    (1, 1, 2): "no_address", (1, 1, 3): "no_title", (1, 1, 4): "no_link", (1, 1, 5): "no_page", (1, 1, 6): "unreadable",
    (1, 2, 1): "no_root", (1, 2, 2): "no_gallery", (1, 2, 3): "bad_reply", (1, 2, 4): "bad_floor_plan", (2, 1, 1): "no_page",
}


def test_each_failing_card_has_its_reason(spark, tables):
    rows = crawl_flow.card_rejects(spark, tables).collect()
    assert {(r.crawl_id, r.page_num, r.card_pos): r.reason for r in rows} == REASONS and len(rows) == len(REASONS)


def test_pages_to_extract_again(spark, tables):
    rows = {r.url.removeprefix(SITE + "/"): r.reason for r in crawl_flow.pages_to_extract_again(spark, tables).collect()}
    assert rows == {"no-address": "failed", "no-gallery": "not_called", "bad-reply": "bad_reply", "bad-plan": "not_called", "unanswered": "exhausted"}


def test_a_stopped_run_goes_on_and_every_message_counts_once(spark, tables, tmp_path, monkeypatch):
    base, schema = str(tmp_path), "key BINARY, value BINARY, topic STRING"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(crawl_flow, "write_snapshots", stop)
        with pytest.raises(RuntimeError):
            crawl_flow.crawl_to_listing_table(spark, tables, base)
    assert finished_runs(spark, base) == [] and read_finished(spark, base, "messages", schema).count() == 0

    for _ in range(2):
        table = {r.link.removeprefix(SITE + "/"): r for r in crawl_flow.crawl_to_listing_table(spark, tables, base).collect()}
        sent = [json.loads(r.value) for r in read_finished(spark, base, "messages", schema).collect()]
        assert sorted(m["link"] for m in sent) == [SITE + "/good", SITE + "/unanswered"]
    assert set(table) == {"good", "other", "unanswered"} and table["other"].price == "£8"
    good = table["good"]
    assert (good.price, good.address, good.title, good.tenure) == ("5.50", "", "flat", None)
    assert (good.pictures, good.floor_plan) == (["https://i/1024/good.webp"], "https://i/plan,a.png")
    assert (table["unanswered"].price, table["unanswered"].address, table["unanswered"].floor_plan) == (None, "1 Road, Town M1 1AA", None)

    rejects = spark.read.parquet(f"{base}/rejects/run=1").collect()
    assert {(r.crawl_id, r.page_num, r.card_pos): r.reason for r in rejects} == REASONS
    saved = spark.read.text(f"{base}/snapshots/run=1").groupBy("snapshot").agg(F.count("*").alias("n"), F.min("value").alias("first")).collect()
    assert {r.snapshot[:2]: (r.n, r.first == "[]") for r in saved} == {"01": (2, False), "02": (1, True), "03": (1, True)}


def test_another_run_adds_its_messages(spark, tables, tmp_path):
    for run in ("monday", "tuesday"):
        crawl_flow.crawl_to_listing_table(spark, tables, str(tmp_path), run)
    assert read_finished(spark, str(tmp_path), "messages", "value BINARY").count() == 4


def test_cards_without_a_readable_page_go_to_the_rejects(spark, tables, tmp_path):
    cards = crawl_jobs.attach_detail_pages(spark, tables, str(tmp_path)).collect()
    rejects = {(r.crawl_id, r.page_num, r.card_pos): r.status for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert len(cards) == 12 and rejects == {(1, 1, 3): "no_page", (1, 1, 4): "no_link", (1, 1, 5): "no_page", (1, 1, 6): "unreadable", (2, 1, 1): "no_page"}
