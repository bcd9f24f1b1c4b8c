"""Message topics: a Kafka topic where the connector is installed, else exported envelope files.

Both give the same columns (``ENVELOPE_SCHEMA``), always declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brickyard.schemas import ENVELOPE_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where a topic lives.

    ``bootstrap_servers`` set means a Kafka topic named ``topic``; otherwise
    ``path`` is a folder (or a single ``.parquet`` file) of exported envelopes.
    """

    topic: str
    path: str | None = None
    bootstrap_servers: str | None = None


def _split(path: str) -> tuple[str, str | None]:
    if path.endswith(".parquet"):
        folder, _, name = path.rstrip("/").rpartition("/")
        return folder, name
    return path, None


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Read a whole topic from the earliest offset, as a batch."""
    if source.bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(source.path)


def read_topic_stream(
    spark: SparkSession, source: TopicSource, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to a topic from the earliest offset, as a stream."""
    if source.bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    folder, name = _split(source.path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name.replace(".parquet", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
