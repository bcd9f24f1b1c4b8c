"""Per-crawl JSON snapshots of listing records.

Every record of a crawl is kept, duplicates and unsent records included, in a
folder named by the crawl's start time day-first (``dd-MM-yyyy_HH-mm-ss``).
Records are written as UTF-8 JSON Lines so that no crawl funnels through one
task; the reader also accepts single JSON array files, and ``[]`` reads as no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshots(records: DataFrame, path: str, name: Column, columns: list[str]) -> None:
    """Write ``columns`` of every record under ``path/snapshot=<name>``, replacing an earlier run of the same job."""
    records.select(name.alias("snapshot"), *columns).write.mode("overwrite").partitionBy("snapshot").json(path)


def write_empty_snapshots(crawls: DataFrame, path: str, name: Column) -> None:
    """Add a snapshot holding ``[]`` under ``path/snapshot=<name>`` for every row of ``crawls``."""
    crawls.select(name.alias("snapshot"), F.lit("[]").alias("value")).write.mode("append").partitionBy("snapshot").text(path)


def read_snapshots(spark: SparkSession, path: str, schema: str, arrays: bool = False) -> DataFrame:
    """Read snapshot records with an explicit schema; ``arrays=True`` reads files holding one JSON array each."""
    reader = spark.read.schema(schema)
    if arrays:
        reader = reader.option("multiLine", "true")
    return reader.json(path)
