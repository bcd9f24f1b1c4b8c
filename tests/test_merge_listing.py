import json

from pyspark.sql import functions as F

from brickyard.operators.listings import merge_listing_records
from brickyard.operators.pages import detail_sections

PAGE = (
    '<div data-testid="listing-details-page"><section aria-labelledby="listing-gallery-heading">'
    '<picture><source type="image/webp" srcset="i/1024/a.webp 1024w"></picture></section>'
    '<div data-testid="floorplan-thumbnail-0"><picture><source srcset="fp.jpg 1x"></picture></div></div>'
)
NO_GALLERY = '<div data-testid="listing-details-page"></div>'


def reply(obj):
    """A fenced model reply, made up for the test."""
    return "```json\n" + json.dumps(obj) + "\n```"


def cards(spark):
    rows = [
        (1, 1, 1, "1 A St", "t1", "/1", "L1", PAGE, "ok", reply({"address": "", "price": "£1", "link": "EVIL"})),
        (1, 1, 2, "2 B St", "t2", "/2", "L2", NO_GALLERY, "ok", reply({"price": "£2"})),
        (1, 1, 3, "3 C St", "t3", "/3", "L3", PAGE, "exhausted", None),
        (1, 2, 1, "4 D St", "t4", "/4", "L4", PAGE, "failed", None),
        (1, 3, 1, "5 E St", "t5", "/5", "L5", PAGE, "ok", '{"price": "£1", "price": 2.50, "floor_plan": "other", "pictures": ["p"]}'),
    ]
    df = spark.createDataFrame(
        rows,
        "crawl_id BIGINT, page_num INT, card_pos INT, address STRING, title STRING, href STRING, link STRING, "
        "html STRING, outcome STRING, reply_text STRING",
    )
    return df.withColumn("d", detail_sections(F.col("html"))).drop("html")


def by_pos(df):
    return {(r.page_num, r.card_pos): r for r in df.collect()}


def test_default_rules_keep_good_data(spark):
    out = by_pos(merge_listing_records(cards(spark)))
    assert out[1, 1].address == "" and out[1, 1].price == "£1" and out[1, 1].link == "L1"
    assert out[1, 1].pictures == ["i/1024/a.webp"] and out[1, 1].floor_plan == "fp.jpg"
    assert out[1, 2].reject_reason == "no_gallery"
    assert out[1, 3].reject_reason is None and out[1, 3].floor_plan == "fp.jpg" and out[1, 3].price is None
    assert out[2, 1].floor_plan == "fp.jpg"
    assert out[3, 1].price == "2.50" and out[3, 1].pictures == ["i/1024/a.webp"]


def test_compat_rules_follow_the_legacy_crawler(spark):
    out = by_pos(merge_listing_records(cards(spark), compat=True))
    assert out[1, 1].link == "EVIL" and out[1, 1].address == ""
    assert out[1, 2].reject_reason == "no_gallery"
    assert (1, 3) not in out
    assert out[2, 1].reject_reason is None and out[2, 1].floor_plan is None
    assert out[3, 1].floor_plan == "fp.jpg" and out[3, 1].pictures == ["p"]
