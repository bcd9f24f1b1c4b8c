"""Listing records from a crawl: card fields overlaid with gallery pictures, model attributes and floor plan.

Default rules keep good data: only the 11 requested model keys overlay the
card (the model's ``address`` wins even when empty), a failed model call
leaves the attributes absent but keeps the floor plan, and a card whose page
lacks a landmark is rejected alone. ``compat=True`` keeps the legacy crawl
rules: every model key overlays the record (``link`` included) but for a
floor plan that the page shows itself, a failed
call loses the floor plan, and a failing card abandons the rest of its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.json import parse_object
from brickyard.operators.model import strip_fence
from brickyard.operators.pages import floor_plan_url, gallery_pictures
from brickyard.schemas import LISTING_DDL, LISTING_FIELDS, MODEL_FIELDS

CARD_POSITION = ["crawl_id", "page_num", "card_pos"]


def reply_fields(reply_text: Column) -> Column:
    """The listing fields of a fenced JSON reply and its ``keys``, which tell a NULL from a missing one; NULL when it does not parse."""
    text = strip_fence(reply_text)
    is_object, record = parse_object(text, LISTING_DDL)
    return F.when(is_object, F.struct(record.alias("record"), F.json_object_keys(text).alias("keys")))


def card_problem(compat: bool = False) -> Column:
    """Why a card cannot become a record, or NULL: card fields, detail match and page landmarks."""
    return (
        F.when(F.col("address").isNull() | F.col("title").isNull() | F.col("href").isNull(), F.lit("incomplete_card"))
        .when(F.col("d").isNull(), F.lit("no_page"))
        .when(~F.coalesce(F.col("d.has_root"), F.lit(False)), F.lit("no_root"))
        .when(~F.col("d.has_gallery"), F.lit("no_gallery"))
        .when(F.col("d.has_thumbnail") & F.col("d.floor_plan_srcset").isNull(), F.lit("floor_plan_error"))
        .when(F.lit(compat) & F.col("_reply_ok") & F.col("_m").isNull(), F.lit("unparseable_reply"))
    )


def merge_listing_records(cards: DataFrame, compat: bool = False) -> DataFrame:
    """One record per card from ``cards`` joined to its detail landmarks ``d`` and model reply.

    ``cards`` holds ``crawl_id, page_num, card_pos, address, title, href, link``,
    ``d`` (detail landmarks, NULL without a page), ``outcome`` and
    ``reply_text`` of the page's model request (NULL without one). Returns the
    15 listing fields, the card position and ``reject_reason``.
    """
    with_reply = cards.withColumn("_reply_ok", F.coalesce(F.col("outcome") == "ok", F.lit(False))).withColumn(
        "_m", F.when(F.col("_reply_ok"), reply_fields(F.col("reply_text")))
    )
    m = F.col("_m")
    model_ok = m.isNotNull()
    has_plan = F.col("d.has_thumbnail") & (model_ok if compat else F.lit(True))
    base = {
        "address": F.col("address"),
        "title": F.col("title"),
        "link": F.col("link"),
        "pictures": gallery_pictures(F.col("d.sources")),
        "floor_plan": F.when(has_plan, floor_plan_url(F.col("d.floor_plan_srcset"))),
    }
    overlay = LISTING_FIELDS if compat else MODEL_FIELDS
    fields = []
    for f in LISTING_FIELDS:
        value = base.get(f, F.lit(None).cast("string"))
        if f in overlay:
            told = model_ok & F.array_contains(m["keys"], f)
            # The page's own floor plan is laid over the reply's.
            value = F.when(told & ~has_plan if f == "floor_plan" else told, m["record"][f]).otherwise(value)
        fields.append(value.alias(f))
    out = with_reply.select(*CARD_POSITION, *fields, card_problem(compat).alias("reject_reason"))
    if compat:
        # The first failing card ends its page; a page holds a bounded number of cards.
        page = Window.partitionBy("crawl_id", "page_num")
        first_fail = F.min(F.when(F.col("reject_reason").isNotNull(), F.col("card_pos"))).over(page)
        out = out.withColumn("_first_fail", first_fail).where(
            F.col("_first_fail").isNull() | (F.col("card_pos") <= F.col("_first_fail"))
        ).drop("_first_fail")
    return out


def card_reject_reason() -> Column:
    """Why a card can't become a listing record, first reason first, or NULL.

    Takes the card's fields, ``has_page``, the page's landmarks ``d`` (see
    :func:`brickyard.operators.pages.detail_sections`), the ``decided`` model call
    and its ``reply`` (see :func:`reply_fields`).
    """
    return (
        F.when(F.col("address").isNull(), "no_address")
        .when(F.col("title").isNull(), "no_title")
        .when(F.col("link").isNull(), "no_link")
        .when(F.col("has_page").isNull(), "no_page")
        .when(F.col("d.has_root").isNull(), "unreadable")
        .when(~F.col("d.has_root"), "no_root")
        .when(~F.col("d.has_gallery"), "no_gallery")
        .when((F.col("decided.status") == 200) & F.col("reply").isNull(), "bad_reply")
        .when(F.col("d.has_thumbnail") & F.col("d.floor_plan_srcset").isNull(), "bad_floor_plan")
    )


def record_fields() -> list[Column]:
    """The 15 fields of a card's record: the reply's keys over the card's address, pictures and floor plan from the page."""
    own = {
        "title": F.col("title"),
        "link": F.col("link"),
        "pictures": gallery_pictures(F.col("d.sources")),
        "floor_plan": F.when(F.col("d.has_thumbnail"), floor_plan_url(F.col("d.floor_plan_srcset"))),
    }

    def told(field: str) -> Column:
        value = F.when(F.array_contains("reply.keys", field), F.col(f"reply.record.{field}"))
        return value.otherwise(F.col("address")) if field == "address" else value

    return [(told(f) if f in MODEL_FIELDS else own[f]).alias(f) for f in LISTING_FIELDS]
