import gc

import pyarrow as pa
from pyspark.sql import functions as F

from brickyard.functions.html import Element, parse
from brickyard.operators import pages as P


def test_html_tree_is_lenient():
    html = '<div id="a"><p>x<b>y</p>z</div><script>if (a < b) { "</p>" }</script><div class="dkr2t83 extra">q&amp;r</div>'
    root = parse(html)
    assert root.find("div", id="a").text() == "xyz"
    card = root.find_where("div", lambda e: e.has_class_token("dkr2t83"))
    assert card.text() == "q&r"
    assert root.find("script").text() == 'if (a < b) { "</p>" }'
    assert "if (a" not in root.text()


def test_cards_and_page_cut(spark):
    page = (
        '<div data-testid="featured"><div class="dkr2t83"><a href="/f">F</a></div></div>'
        '<div data-testid="regular-listings">'
        '<div class="x dkr2t83"><a href="/d/1/"><img src="i"></a><address>1 A St</address><h2> 2 bed <b>flat</b></h2></div>'
        '<div class="dkr2t83x"><a href="/decoy"></a></div>'
        '<div class="dkr2t83"><address>2 B St</address></div>'
        "</div>"
    )
    empty = '<div data-testid="regular-listings"></div>'
    end = "<div>no results</div>"
    rows = [(1, 1, "u1", page), (1, 2, "u2", None), (1, 3, "u3", empty), (1, 4, "u4", end), (1, 5, "u5", page), (1, 1, "u1", page)]
    pages = spark.createDataFrame(rows, "crawl_id BIGINT, page_num INT, url STRING, html STRING")
    parsed = P.parsed_search_pages(pages)
    kept = sorted(r.page_num for r in P.cut_at_last_page(parsed).collect())
    assert kept == [1, 2, 3]
    cards = P.explode_cards(P.cut_at_last_page(parsed)).orderBy("page_num", "card_pos").collect()
    assert [(c.card_pos, c.address, c.title, c.href, c.link) for c in cards] == [
        (1, "1 A St", " 2 bed flat", "/d/1/", "https://www.homes.example/d/1/"),
        (2, "2 B St", None, None, None),
    ]


def test_gallery_and_floor_plan_rules(spark):
    sources = [
        ("image/webp", "i/1024/a.webp 1024w, i/480/a.webp 480w"),
        ("image/webp", "i/480/b.webp 480w, i/1024/b.webp 1024w"),
        ("image/webp", "i/480/x1024.webp 480w"),
        ("image/jpeg", "i/1024/c.jpg 1024w"),
        (None, "i/1024/d.webp"),
        ("image/webp", " i/1024/e.webp 1024w"),
        ("image/webp", "i/1024/a.webp 1024w"),
    ]
    gallery = "".join(
        f'<picture><source{"" if t is None else f" type={chr(34)}{t}{chr(34)}"} srcset="{s}"></picture>' for t, s in sources
    )
    html = (
        '<div data-testid="listing-details-page"><section aria-labelledby="listing-gallery-heading">'
        + gallery
        + '</section><div class="_14bi3x331"><ul><li><span>Price</span><span>£1</span></li>'
        '<li><span>Price</span><span>£2</span></li><li><span>Tenure</span><span></span></li></ul></div>'
        '<div data-testid="floorplan-thumbnail-0"><picture><source srcset="a,b 2x"></picture></div></div>'
    )
    no_source = '<div data-testid="listing-details-page"><div data-testid="floorplan-thumbnail-0"><picture></picture></div></div>'
    extra_class = '<div data-testid="listing-details-page"><div class="_14bi3x331 other"><ul></ul></div></div>'
    df = spark.createDataFrame([(1, html), (2, no_source), (3, extra_class), (4, None)], "id INT, html STRING")
    out = df.select("id", P.detail_sections(F.col("html")).alias("d")).select(
        "id",
        P.gallery_pictures(F.col("d.sources")).alias("pictures"),
        P.floor_plan_url(F.col("d.floor_plan_srcset")).alias("plan"),
        (F.col("d.has_thumbnail") & F.col("d.floor_plan_srcset").isNull()).alias("plan_error"),
        F.col("d.has_details").alias("has_details"),
        P.labelled_value(F.col("d.labelled"), "Price").alias("price"),
        P.labelled_value(F.col("d.labelled"), "Bedrooms").alias("bedrooms"),
    )
    got = {r.id: r for r in out.collect()}
    assert got[1].pictures == ["i/1024/a.webp", "i/480/x1024.webp", "i/1024/a.webp"]
    assert got[1].plan == "a,b" and got[1].plan_error is False
    assert got[1].price == "£1" and got[1].bedrooms == ""
    assert got[2].plan is None and got[2].plan_error is True
    assert got[3].has_details is False
    assert got[4].has_details is None


def test_current_page_pick_breaks_ties_on_html(spark):
    from datetime import datetime

    t1, t2 = datetime(2024, 7, 1, 10), datetime(2024, 7, 1, 11)
    rows = [
        (1, "u", t1, "<z>"),
        (1, "u", t2, "<a>"),
        (1, "u", t2, "<b>"),
        (1, "u", t2, None),
        (1, "u", t2, "<b>"),
        (1, "v", t2, None),
        (1, "v", t1, "<q>"),
        (2, "u", t1, "<c>"),
        (2, "u", t1, "<c>"),
        (2, "w", t1, None),
        (2, "w", t1, "<d>"),
    ]
    df = spark.createDataFrame(rows, "crawl_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING")
    picked = P.pick_current_pages(df.withColumn("d", F.col("html")), ["crawl_id", "url"], ["d"])
    got = {(r.crawl_id, r.url): (r.fetched_at, r.d) for r in picked.collect()}
    assert got == {
        (1, "u"): (t2, "<b>"),
        (1, "v"): (t2, None),
        (2, "u"): (t1, "<c>"),
        (2, "w"): (t1, "<d>"),
    }


def test_a_page_tree_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        parse("<div><p>a<b>c</b></p><img></div>")
        assert not any(isinstance(o, Element) for o in gc.get_objects())
    finally:
        gc.enable()


def test_only_named_landmarks_leave_the_parser(spark):
    page = '<div data-testid="listing-details-page"><section aria-labelledby="listing-gallery-heading"></section></div>'
    pages = spark.createDataFrame([(page,), (None,)] * 100, "html string").coalesce(1)
    found = pages.select(P.detail_sections(F.col("html"), fields=["has_gallery", "has_details"]).alias("d"))
    assert found.schema["d"].dataType.fieldNames() == ["has_gallery", "has_details"]
    assert [tuple(r.d) for r in found.collect()] == [(True, False), (None, None)] * 100


def test_results_leave_the_parser_before_the_batch_is_read():
    read = []
    parts = P.in_slices([pa.array(["<p>", None] * 500), pa.array([], pa.string())], lambda page: read.append(page) or page, pa.string())
    assert next(parts).to_pylist() == ["<p>", None] * (P.SLICE_PAGES // 2)
    assert len(read) == P.SLICE_PAGES
    assert sum(map(len, parts)) == 1000 - P.SLICE_PAGES
