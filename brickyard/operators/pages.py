"""Stored search and detail pages: cards, page cuts, detail sections and the card-to-detail join.

HTML is parsed once per page inside Arrow UDFs that return a
compact struct; everything after that (explode, picks, joins, windows) is
plain Spark. Pages are parsed where they are read, so whole pages never cross
a shuffle except where a job returns the HTML itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from brickyard.functions import html as H
from brickyard.functions.text import SITE_BASE, absolute_link, mime_subtype, srcset_first_url
from brickyard.operators.keyed import latest_by_key
from brickyard.runtime import ensure_checkpoint_dir, ship_package


# Pages whose results are held at once; a batch may have thousands.
SLICE_PAGES = 64


def _read_pages(html: Column, schema: T.StructType, read) -> Column:
    """``read`` applied to each page; of the dict it returns, the fields of ``schema`` are kept.

    Results go back to Spark a few pages at a time, so a task never holds those of a whole batch.
    """
    ship_package()
    to = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, read, to)

    return extract(html)


def in_slices(batches: Iterable[pa.Array], read, to: pa.DataType) -> Iterator[pa.Array]:
    """``read`` applied to each value, in arrays of at most ``SLICE_PAGES``."""
    for pages in batches:
        for i in range(0, len(pages), SLICE_PAGES):
            yield pa.array([read(page.as_py()) for page in pages[i : i + SLICE_PAGES]], to)


@dataclass(frozen=True)
class CardSelectors:
    """Where cards sit on a results page and which element each card field comes from.

    The container is the first ``container_tag`` whose ``container_attr`` has
    the given value (any ``container_tag`` when no attribute is given). Cards
    are the ``card_tag`` elements inside it, in document order, restricted to
    those whose class list holds ``card_class`` when set. Each field is
    ``(tag, what)``: the first such element in the card, and either its full
    text (``"text"``) or the named attribute.
    """

    container_tag: str = "div"
    container_attr: tuple[str, str] | None = ("data-testid", "regular-listings")
    card_tag: str = "div"
    card_class: str | None = "dkr2t83"
    fields: tuple[tuple[str, str, str], ...] = field(
        default=(("address", "address", "text"), ("title", "h2", "text"), ("href", "a", "href"))
    )


LISTING_CARDS = CardSelectors()

# Untidy general pages: the first navigation list, one card per list item.
NAV_LINKS = CardSelectors(
    container_tag="nav", container_attr=None, card_tag="li", card_class=None,
    fields=(("href", "a", "href"), ("text", "a", "text")),
)


def _card_schema(sel: CardSelectors) -> T.StructType:
    card = T.StructType([T.StructField(name, T.StringType()) for name, _, _ in sel.fields])
    return T.StructType(
        [T.StructField("has_container", T.BooleanType()), T.StructField("cards", T.ArrayType(card))]
    )


def _cards_of(html: str | None, sel: CardSelectors):
    if html is None:
        return {"has_container": None, "cards": None}
    root = H.parse(html)
    if sel.container_attr:
        name, value = sel.container_attr
        container = root.find_where(sel.container_tag, lambda e: e.attrs.get(name) == value)
    else:
        container = root.find_where(sel.container_tag, lambda e: True)
    if container is None:
        return {"has_container": False, "cards": []}
    if sel.card_class:
        items = container.find_all_where(sel.card_tag, lambda e: e.has_class_token(sel.card_class))
    else:
        items = container.find_all(sel.card_tag)
    cards = []
    for item in items:
        rec = {}
        for name, tag, what in sel.fields:
            el = item.find_where(tag, lambda e: True)
            if el is None:
                rec[name] = None
            elif what == "text":
                rec[name] = el.text()
            else:
                rec[name] = el.attrs.get(what)
        cards.append(rec)
    return {"has_container": True, "cards": cards}


def page_cards(html: Column, sel: CardSelectors = LISTING_CARDS) -> Column:
    """Struct ``(has_container, cards)`` of a results page; NULL fields when the HTML is NULL."""
    return _read_pages(html, _card_schema(sel), lambda page: _cards_of(page, sel))


DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("has_root", T.BooleanType()),
        T.StructField("has_gallery", T.BooleanType()),
        T.StructField(
            "sources",
            T.ArrayType(T.StructType([T.StructField("type", T.StringType()), T.StructField("srcset", T.StringType())])),
        ),
        T.StructField("has_details", T.BooleanType()),
        T.StructField("details_html", T.StringType()),
        T.StructField("details_text", T.StringType()),
        T.StructField(
            "labelled",
            T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField("has_thumbnail", T.BooleanType()),
        T.StructField("floor_plan_srcset", T.StringType()),
    ]
)


@dataclass(frozen=True)
class DetailSelectors:
    """Landmarks of a listing detail page."""

    root: tuple[str, str, str] = ("div", "data-testid", "listing-details-page")
    gallery: tuple[str, str, str] = ("section", "aria-labelledby", "listing-gallery-heading")
    details_class: str = "_14bi3x331"
    thumbnail: tuple[str, str, str] = ("div", "data-testid", "floorplan-thumbnail-0")


LISTING_DETAILS = DetailSelectors()


def _first(node, spec):
    tag, name, value = spec
    return node.find_where(tag, lambda e: e.attrs.get(name) == value)


def _sections_of(html: str | None, sel: DetailSelectors):
    empty = {
        "has_root": False, "has_gallery": False, "sources": None, "has_details": False, "details_html": None,
        "details_text": None, "labelled": None, "has_thumbnail": False, "floor_plan_srcset": None,
    }
    if html is None:
        return {k: None for k in empty}
    root = _first(H.parse(html), sel.root)
    if root is None:
        return empty
    out = dict(empty, has_root=True)
    gallery = _first(root, sel.gallery)
    if gallery is not None:
        out["has_gallery"] = True
        out["sources"] = [
            {"type": s.attrs.get("type"), "srcset": s.attrs.get("srcset")}
            for pic in gallery.find_all("picture")
            for s in pic.find_all("source")
        ]
    details = root.find_where("div", lambda e: e.attrs.get("class") == sel.details_class)
    if details is not None:
        out["has_details"] = True
        out["details_html"] = H.outer_html(html, details)
        out["details_text"] = details.text()
        pairs = []
        for li in details.find_all("li"):
            spans = li.find_all("span")
            if spans:
                pairs.append({"label": spans[0].text(), "value": spans[1].text() if len(spans) > 1 else None})
        out["labelled"] = pairs
    thumb = _first(root, sel.thumbnail)
    if thumb is not None:
        out["has_thumbnail"] = True
        pic = thumb.find("picture")
        src = pic.find("source") if pic is not None else None
        out["floor_plan_srcset"] = src.attrs.get("srcset") if src is not None else None
    return out


def detail_sections(html: Column, sel: DetailSelectors = LISTING_DETAILS, fields: list[str] | None = None) -> Column:
    """Struct of the landmarks of a detail page, or of those named in ``fields`` (see ``DETAIL_SCHEMA``); all NULL when the HTML is NULL."""
    schema = T.StructType([DETAIL_SCHEMA[name] for name in fields or DETAIL_SCHEMA.fieldNames()])
    return _read_pages(html, schema, lambda page: _sections_of(page, sel))


# ------------------------------------------------------------------ Spark-side rules


def gallery_pictures(sources: Column, subtype: str = "webp", marker: str = "1024") -> Column:
    """First srcset URL of each gallery source whose MIME subtype is ``subtype`` and whose URL contains ``marker``."""
    picked = F.transform(sources, lambda s: F.struct(mime_subtype(s["type"]).alias("t"), srcset_first_url(s["srcset"]).alias("u")))
    kept = F.filter(picked, lambda p: (p["t"] == subtype) & p["u"].contains(marker) & (p["u"] != ""))
    return F.transform(kept, lambda p: p["u"])


def floor_plan_url(srcset: Column) -> Column:
    """Floor-plan URL: the srcset up to its first space, commas kept."""
    return F.substring_index(srcset, " ", 1)


def labelled_value(labelled: Column, label: str) -> Column:
    """Value of the first list item whose label is ``label``; '' when no item has it."""
    hit = F.get(F.filter(labelled, lambda p: p["label"] == label), 0)
    return F.when(hit.isNull(), F.lit("")).otherwise(F.coalesce(hit["value"], F.lit("")))


def latest_detail_pages(details: DataFrame) -> DataFrame:
    """One current page per (crawl_id, url): greatest fetched_at, ties to the greater HTML, NULL lowest.

    ``fetches`` counts the distinct stored rows of the pair.
    """
    latest = latest_by_key(details, ["crawl_id", "url"], ["fetched_at", "html"], [])
    counts = (
        details.select("crawl_id", "url", F.struct("fetched_at", F.md5("html").alias("d")).alias("_row"))
        .groupBy("crawl_id", "url")
        .agg(F.count_distinct("_row").alias("fetches"))
    )
    return latest.join(counts, ["crawl_id", "url"]).select("crawl_id", "url", "fetched_at", "html", "fetches")


def pick_current_pages(parsed: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The current row per ``keys``: greatest ``fetched_at``, ties to the greater ``html`` (NULL lowest).

    Only ``payload`` (say, parsed landmarks) leaves with the winner, in one
    shuffle combined map-side. A first pass over times and HTML hashes finds the
    keys where distinct pages share the latest time; only their HTML moves.
    Rows with a NULL key are left out.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    parsed = parsed.dropna(subset=keys)
    digest = F.xxhash64("html")
    # The greatest and, through its complement, the least hash at the latest time.
    ends = parsed.groupBy(*keys).agg(
        F.max(F.struct("fetched_at", digest.alias("h"))).alias("high"), F.max(F.struct("fetched_at", F.bitwise_not(digest).alias("h"))).alias("low")
    )
    tied = ends.where(F.col("high.h") != F.bitwise_not("low.h")).select(*keys).checkpoint()
    clear = latest_by_key(parsed, keys, ["fetched_at"], payload).select(*keys, "fetched_at", *payload)
    if tied.isEmpty():
        return clear
    resolved = latest_by_key(parsed.join(tied, keys, "left_semi"), keys, ["fetched_at", "html"], payload)
    return clear.join(tied, keys, "left_anti").unionByName(resolved.select(*keys, "fetched_at", *payload))


def current_detail_sections(details: DataFrame, fields: list[str], sel: DetailSelectors = LISTING_DETAILS) -> DataFrame:
    """Landmarks of the current page of every (crawl_id, url): ``crawl_id, url, fetched_at, d``.

    Pages are parsed where they are read, spread over every task of the
    scan. Only the landmarks named in ``fields`` leave the parser, and ``d`` holds no others.
    """
    parsed = details.select("crawl_id", "url", "fetched_at", "html", detail_sections(F.col("html"), sel, fields).alias("d"))
    return pick_current_pages(parsed, ["crawl_id", "url"], ["d"])


def parsed_search_pages(pages: DataFrame, sel: CardSelectors = LISTING_CARDS) -> DataFrame:
    """One row per distinct (crawl_id, page_num): url, fetched, has_container and the card array."""
    parsed = pages.select("crawl_id", "page_num", "url", F.col("html").isNotNull().alias("fetched"), page_cards(F.col("html"), sel).alias("p"))
    # One shuffle by crawl serves both the copy removal and the per-crawl page cut.
    return parsed.repartition("crawl_id").dropDuplicates(["crawl_id", "page_num"]).select(
        "crawl_id", "page_num", "url", "fetched", F.col("p.has_container").alias("has_container"), F.col("p.cards").alias("cards")
    )


def cut_at_last_page(parsed: DataFrame) -> DataFrame:
    """Keep the pages before each crawl's first fetched page without a results container (all when none).

    The stop page comes from a window over the crawl's pages; a crawl holds
    at most its page limit, so the window stays small whatever the data size.
    """
    ends = F.when(F.col("fetched") & ~F.col("has_container"), F.col("page_num"))
    stop = F.min(ends).over(Window.partitionBy("crawl_id"))
    marked = parsed.withColumn("_stop", stop)
    return marked.where(F.col("_stop").isNull() | (F.col("page_num") < F.col("_stop"))).drop("_stop")


def explode_cards(parsed: DataFrame, base: str = SITE_BASE) -> DataFrame:
    """One row per card of each page, ``card_pos`` from 1 in document order, with its absolute link."""
    cards = parsed.select("crawl_id", "page_num", F.posexplode("cards").alias("_pos", "c"))
    return cards.select(
        "crawl_id",
        "page_num",
        (F.col("_pos") + 1).cast("int").alias("card_pos"),
        F.col("c.address").alias("address"),
        F.col("c.title").alias("title"),
        F.col("c.href").alias("href"),
        absolute_link(F.col("c.href"), base).alias("link"),
    )


def attach_detail_pages(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join each card to the current detail page of its crawl whose URL equals its link.

    ``details`` has one row per (crawl_id, url). ``status`` is ``no_link``,
    ``no_page``, ``unreadable`` (the page's HTML is NULL) or ``ok``.
    """
    d = details.withColumnRenamed("url", "_url").withColumnRenamed("crawl_id", "_crawl")
    joined = cards.join(d, (cards.crawl_id == d._crawl) & (cards.link == d._url), "left")
    status = (
        F.when(F.col("link").isNull(), F.lit("no_link"))
        .when(F.col("_url").isNull(), F.lit("no_page"))
        .when(F.col("_readable") == F.lit(False), F.lit("unreadable"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status).drop("_url", "_crawl")
