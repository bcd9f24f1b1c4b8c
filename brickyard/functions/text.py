"""String rules of the listing domain: links, image sources, prices, postcodes, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site the stored pages come from; card hrefs are relative to it.
SITE_BASE = "https://www.homes.example"

# Asking prices that carry a value: "£450,000" or "£450000".
PRICE_PATTERN = r"^£([0-9]{1,3}(,[0-9]{3})*|[0-9]+)$"

# UK postcode district ("outward code") and the inward code that may follow it.
OUTCODE_PATTERN = r"^[A-Z]{1,2}[0-9]{1,2}$"
INCODE_PATTERN = r"^[0-9][A-Z]{2}$"


def absolute_link(href: Column, base: str = SITE_BASE) -> Column:
    """Prefix a site-relative href with the site base, without normalising it."""
    return F.concat(F.lit(base), href)


def srcset_first_url(srcset: Column) -> Column:
    """The first candidate URL of a ``srcset``: text before the first comma, then before the first space."""
    first = F.substring_index(F.coalesce(srcset, F.lit("")), ",", 1)
    return F.substring_index(first, " ", 1)


def mime_subtype(mime: Column) -> Column:
    """Text after the last ``/`` of a MIME type; ``""`` when the type is missing."""
    return F.substring_index(F.coalesce(mime, F.lit("")), "/", -1)


def price_value(price: Column) -> Column:
    """The number in an asking price such as ``£1,250,000``; NULL when it is not of that form or beyond 64 bits."""
    return F.when(price.rlike(PRICE_PATTERN), F.regexp_replace(price, "[£,]", "").try_cast("bigint"))


def price_number(price: Column) -> Column:
    """The number in an asking price of any size; NULL when it is not of that form."""
    return F.when(price.rlike(PRICE_PATTERN), F.regexp_replace(price, "[£,]", "").cast("double"))


def whole_number(text: Column, after: str = "") -> Column:
    """The number in a text of digits and then ``after``; NULL for other text or beyond 64 bits."""
    return F.when(text.rlike(f"^[0-9]+{after}$"), F.regexp_extract(text, "^[0-9]+", 0).try_cast("bigint"))


def outcode(address: Column) -> Column:
    """Postcode district of an address: its last token, or the one before a trailing inward code."""
    tokens = F.split(address, " ")
    n = F.size(tokens)
    last = F.get(tokens, n - 1)
    before = F.get(tokens, n - 2)
    return (
        F.when(last.rlike(OUTCODE_PATTERN), last)
        .when(last.rlike(INCODE_PATTERN) & before.rlike(OUTCODE_PATTERN), before)
    )


def in_utc(ts: Column) -> Column:
    """An instant shifted so that the session time zone shows its UTC wall-clock time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def snapshot_name(ts: Column) -> Column:
    """Day-first UTC name of a snapshot taken at ``ts``, e.g. ``05-07-2024_14-03-09``."""
    seconds = F.floor(F.unix_micros(ts) / 1_000_000)
    day, second = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), F.pmod(seconds, F.lit(86400))
    parts = [F.day(day), F.month(day), F.year(day), F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    return F.when(ts.isNotNull(), F.format_string("%02d-%02d-%04d_%02d-%02d-%02d", *parts))


def format_address(number: Column, street: Column, city: Column, state: Column, country: Column) -> Column:
    """``<number> <street>, <city>, <state>, <country>``; NULL when any part is NULL."""
    return F.concat(number, F.lit(" "), street, F.lit(", "), city, F.lit(", "), state, F.lit(", "), country)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)
