"""Profile jobs over stored random-user API responses (``profile_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.keyed import latest_by_key
from brickyard.operators.profiles import flat_profiles, parse_profiles, profile_rejects as rejects_of
from brickyard.runtime import run_dir
from brickyard.schemas import PROFILE_FIELDS
from brickyard.sources.tables import read_table

KEEP = ["response_id", "fetched_at"]


def parsed_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    responses = read_table(spark, sf_dir, "profile_responses", ["response_id", "fetched_at", "status", "body"])
    return parse_profiles(responses, KEEP)


def flatten_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat 11-field profiles, one per usable response; rejects are written aside with their reason."""
    parsed = parsed_responses(spark, sf_dir)
    out = run_dir(spark, "flatten_profiles")
    # One pass writes both outcomes; the rejects folder is the side output a team monitors.
    kind = F.when(F.col("reject_reason").isNull(), F.lit("profile")).otherwise(F.lit("reject"))
    parsed.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(out)
    written = spark.read.parquet(out).where(F.col("kind") == "profile")
    return flat_profiles(written, ["response_id"])


def profile_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses that cannot be flattened, with the first failing reason."""
    return rejects_of(parsed_responses(spark, sf_dir), KEEP)


def latest_profile_per_username(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per username, the usable profile with the greatest fetched_at (ties to the greater response_id)."""
    flat = flat_profiles(parsed_responses(spark, sf_dir), KEEP)
    others = [f for f in PROFILE_FIELDS if f != "username"]
    latest = latest_by_key(flat, "username", ["fetched_at", "response_id"], others)
    return latest.select("username", *others, "response_id", "fetched_at")


def profile_counts_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable profiles per country and gender of the first result."""
    parsed = parsed_responses(spark, sf_dir).where(F.col("reject_reason").isNull())
    return parsed.groupBy("country", "gender").agg(F.count(F.lit(1)).alias("profiles"))
