"""Jobs over the log of extraction-model calls (``model_calls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.text import utc_day
from brickyard.operators.model import OK, REQUEST_KEY, parse_reply, request_outcomes
from brickyard.schemas import MODEL_FIELDS
from brickyard.sources.tables import read_table

CALL_COLUMNS = ["crawl_id", "url", "page_fetched_at", "attempt", "status", "body"]


def model_call_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The retry policy applied to the recorded calls: one outcome per extraction request."""
    out = request_outcomes(read_table(spark, sf_dir, "model_calls", CALL_COLUMNS))
    return out.select(*REQUEST_KEY, "outcome", F.col("attempts").cast("int"), "final_status", "reply_text")


def parse_model_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each ``ok`` request's reply parsed into the 11 attributes; unparseable replies have parsed = false."""
    ok = request_outcomes(read_table(spark, sf_dir, "model_calls", CALL_COLUMNS)).where(F.col("outcome") == OK)
    parsed, attrs = parse_reply(F.col("reply_text"))
    return ok.select(*REQUEST_KEY, parsed.alias("parsed"), *[attrs[f].alias(f) for f in MODEL_FIELDS])


def model_call_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calls and distinct requests per UTC day and HTTP status ('none' for timeouts)."""
    calls = read_table(spark, sf_dir, "model_calls", ["crawl_id", "url", "page_fetched_at", "status", "called_at"])
    status = F.coalesce(F.col("status").cast("string"), F.lit("none"))
    return calls.groupBy(utc_day(F.col("called_at")).alias("day"), status.alias("status")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct(F.struct(*REQUEST_KEY)).alias("requests"),
    )


def model_usage_per_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per crawl: requests, attempts, ok requests and the token counts reported by 200 replies."""
    outcomes = request_outcomes(read_table(spark, sf_dir, "model_calls", CALL_COLUMNS))
    return outcomes.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("calls").alias("attempts"),
        F.count_if(F.col("outcome") == OK).alias("ok_requests"),
        F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
        F.sum("reply_tokens").cast("bigint").alias("reply_tokens"),
    )


# Reference answer for model_call_daily_stats over the model_calls table, in DuckDB SQL.
MODEL_CALL_DAILY_STATS_SQL = """
SELECT CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(CAST(status AS VARCHAR), 'none') AS status,
       count(*) AS calls,
       count(DISTINCT (crawl_id, url, page_fetched_at)) AS requests
FROM model_calls
GROUP BY ALL
"""
