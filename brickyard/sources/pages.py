"""Stored web pages and raw API responses, from a Parquet table or from raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def scan_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored pages as ``(url, html, ...)`` rows.

    ``fmt="parquet"`` reads a page table as it is. ``fmt="html"`` reads a
    folder of saved ``.html`` files, one page per file, with the file path
    as ``url``; the files are read whole, never split.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "html":
        files = spark.read.option("pathGlobFilter", "*.html").text(path, wholetext=True)
        return files.select(F.col("_metadata.file_path").alias("url"), F.col("value").alias("html"))
    raise ValueError(f"unknown page format {fmt!r}")


def read_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw random-user API responses as ``(response_id, fetched_at, status, body)``.

    ``fmt="parquet"`` reads a stored response table. ``fmt="json"`` reads a
    folder of saved response bodies, one per file: the file path's hash is the
    response id, the modification time the fetch time, and the status 200.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("response_id", "fetched_at", "status", "body")
    if fmt == "json":
        files = spark.read.text(path, wholetext=True)
        return files.select(
            F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.lit(200).alias("status"),
            F.col("value").alias("body"),
        )
    raise ValueError(f"unknown response format {fmt!r}")
