"""The attribute-extraction model: prompts, recorded calls, retry outcomes and reply parsing.

Retry policy: a request's attempts are taken in order. Status 200 decides
``ok``; any status other than 200 and 503 decides ``failed``; 503 or no status
(timeout, connection failure) is retried until ``max_attempts`` attempts were
made, the last giving ``exhausted``. Attempts after the deciding one are
ignored, and attempts that end undecided give ``incomplete``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.json import parse_object
from brickyard.schemas import MODEL_FIELDS, MODEL_REPLY_DDL, MODEL_REPLY_ENVELOPE_DDL

REQUEST_KEY = ["crawl_id", "url", "page_fetched_at"]

OK = "ok"
FAILED = "failed"
EXHAUSTED = "exhausted"
INCOMPLETE = "incomplete"

# Statuses worth another attempt besides a missing one (timeout or connection failure).
RETRY_STATUSES = [503]


def retryable(status: Column) -> Column:
    return status.isNull() | status.isin(RETRY_STATUSES)


def decides(status: Column, attempt: Column, max_attempts: int = 3) -> Column:
    return (status == 200) | ~retryable(status) | (attempt >= max_attempts)


def outcome_of(status: Column, decided: Column) -> Column:
    return (
        F.when(~decided, F.lit(INCOMPLETE))
        .when(status == 200, F.lit(OK))
        .when(retryable(status), F.lit(EXHAUSTED))
        .otherwise(F.lit(FAILED))
    )


def reply_envelope(body: Column) -> Column:
    """The parsed reply envelope of a body, NULL when the body is not one JSON object."""
    _, env = parse_object(body, MODEL_REPLY_ENVELOPE_DDL)
    return env


def reply_text(env: Column) -> Column:
    """``candidates[0].content.parts[0].text`` of a parsed envelope."""
    return F.get(F.get(env["candidates"], 0)["content"]["parts"], 0)["text"]


def request_outcomes(calls: DataFrame, max_attempts: int = 3) -> DataFrame:
    """One row per request: outcome, deciding (or last) attempt and status, reply text and token counts.

    The deciding attempt is the least attempt that decides; the aggregate is
    partial per map task, so a request's attempts never need sorting.
    """
    status, attempt = F.col("status"), F.col("attempt")
    env = reply_envelope(F.col("body"))
    rows = calls.select(
        *REQUEST_KEY,
        attempt,
        status,
        decides(status, attempt, max_attempts).alias("_decides"),
        F.col("body"),
        F.when(status == 200, env["usageMetadata"]["promptTokenCount"].try_cast("bigint")).alias("_prompt"),
        F.when(status == 200, env["usageMetadata"]["candidatesTokenCount"].try_cast("bigint")).alias("_reply"),
    )
    per_request = rows.groupBy(*REQUEST_KEY).agg(
        F.min(F.when(F.col("_decides"), F.struct("attempt", "status", "body"))).alias("_d"),
        F.max(F.struct("attempt", "status")).alias("_last"),
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("_prompt"), F.lit(0)).alias("prompt_tokens"),
        F.coalesce(F.sum("_reply"), F.lit(0)).alias("reply_tokens"),
    )
    decided = F.col("_d").isNotNull()
    final_status = F.when(decided, F.col("_d.status")).otherwise(F.col("_last.status"))
    outcome = outcome_of(final_status, decided)
    text = F.when(outcome == OK, reply_text(reply_envelope(F.col("_d.body"))))
    return per_request.select(
        *REQUEST_KEY,
        outcome.alias("outcome"),
        F.when(decided, F.col("_d.attempt")).otherwise(F.col("_last.attempt")).alias("attempts"),
        final_status.alias("final_status"),
        text.alias("reply_text"),
        "calls",
        "prompt_tokens",
        "reply_tokens",
    )


def deciding_calls(calls: DataFrame, max_attempts: int = 3) -> DataFrame:
    """One row per request: the call that decided it, if any, and the last attempt that was made.

    The first call by ``(attempt, call_id)`` whose status isn't worth another
    attempt decides. ``decided`` holds its ``status`` and ``body``, or is NULL.
    """
    made = calls.where(F.col("attempt") <= max_attempts)
    call = F.struct("attempt", "call_id", "status", "body")
    return made.groupBy(*REQUEST_KEY).agg(
        F.min(F.when(~retryable(F.col("status")), call)).alias("decided"), F.max("attempt").alias("last_attempt")
    )


def strip_fence(text: Column) -> Column:
    """Remove a ```json fence: every "```json" + newline and every newline + "```"."""
    return F.replace(F.replace(text, F.lit("```json\n"), F.lit("")), F.lit("\n```"), F.lit(""))


def parse_reply(text: Column) -> tuple[Column, Column]:
    """``(parsed, attributes)`` of a model reply: fence removed, then one strict JSON object of the 11 attributes."""
    return parse_object(strip_fence(text), MODEL_REPLY_DDL)


# Prompt wording; the fragment and the key template are filled in per listing.
PROMPT_HEAD = (
    "Extract the property details from the HTML fragment below. "
    "Answer with one JSON object that has exactly these keys, every value a string, "
    "and an empty string for anything the fragment does not state:\n"
)
PROMPT_FRAGMENT = "\n\nFragment:\n"


def key_template(fields: list[str] = MODEL_FIELDS) -> str:
    return "{" + ", ".join(f'"{f}": ""' for f in fields) + "}"


def request_body(fragment: Column, fields: list[str] = MODEL_FIELDS) -> Column:
    """The JSON request body for one fragment: ``contents[0].parts[0].text`` is the prompt."""
    prompt = F.concat(F.lit(PROMPT_HEAD + key_template(fields) + PROMPT_FRAGMENT), fragment)
    return F.to_json(
        F.struct(F.array(F.struct(F.array(F.struct(prompt.alias("text"))).alias("parts"))).alias("contents"))
    )
