"""Listing messages: decode the JSON payload, classify rejects, keep accepted versions.

A message is rejected, first reason winning, when its value is not exactly one
strict JSON object (``unparseable``), when the object has no non-empty ``link``
(``missing_link``; ``Link`` is another key), or when ``pictures`` holds a NULL
element (``null_picture``). Everything else is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from brickyard.functions.json import with_parsed_object
from brickyard.schemas import LISTING_FIELDS, LISTING_SCHEMA

MESSAGE_ID = ["topic", "partition", "offset"]

UNPARSEABLE = "unparseable"
MISSING_LINK = "missing_link"
NULL_PICTURE = "null_picture"
REASONS = [UNPARSEABLE, MISSING_LINK, NULL_PICTURE]

REJECT_REASON = "reject_reason"


def record_problem(is_object: Column, link: Column, pictures: Column) -> Column:
    """Why a decoded record can't enter the keyed table, or NULL."""
    return (
        F.when(~is_object, F.lit(UNPARSEABLE))
        .when(link.isNull() | (link == ""), F.lit(MISSING_LINK))
        .when(F.exists(pictures, lambda p: p.isNull()), F.lit(NULL_PICTURE))
    )


def decode_listings(envelopes: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Decode each message's value into listing fields plus ``reject_reason``.

    ``keep`` lists envelope columns to carry along (default: message id and
    timestamp); ``fields`` names the fields to decode; only those, the link and the
    pictures are read from the JSON. Empty ``pictures`` arrays stay empty.
    """
    keep = keep if keep is not None else [*MESSAGE_ID, "timestamp"]
    fields = fields or LISTING_FIELDS
    read = [f for f in LISTING_FIELDS if f in {*fields, "link", "pictures"}]
    schema = ", ".join(f"{f} {LISTING_SCHEMA[f].dataType.simpleString()}" for f in read)
    parsed = with_parsed_object(envelopes, F.col("value").cast("string"), schema, keep)
    reason = record_problem(F.col("_is_object"), F.col("_record.link"), F.col("_record.pictures"))
    return parsed.select(
        *keep, *[F.col(f"_record.{f}").alias(f) for f in fields], reason.alias(REJECT_REASON)
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted messages, with an empty ``pictures`` array read as NULL, as the keyed table stores it."""
    out = decoded.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    if "pictures" in out.columns:
        out = out.withColumn("pictures", empty_as_null(F.col("pictures")))
    return out


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their reason."""
    return decoded.where(F.col(REJECT_REASON).isNotNull())


def observed_rejects(decoded: DataFrame) -> tuple[DataFrame, Observation]:
    """``decoded`` with an observation that counts ``messages`` and each reject reason in the job's own pass.

    Rows exported twice count twice. The counts are there once a job has run over the rows.
    """
    seen = Observation()
    reasons = [F.count_if(F.col(REJECT_REASON) == r).alias(r) for r in REASONS]
    return decoded.observe(seen, F.count("*").alias("messages"), *reasons), seen


def empty_as_null(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): rows exported twice are copies and count once."""
    return envelopes.dropDuplicates(MESSAGE_ID)
