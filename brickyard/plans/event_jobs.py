"""Jobs over the shared event stream (``events``), the second keyed stream of the latest-per-key rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.keyed import latest_by_key
from brickyard.sources.tables import read_table

EVENT_ORDER = ["ts", "event_id"]
EVENT_VALUES = ["event_type", "value", "props"]


def latest_events(events: DataFrame) -> DataFrame:
    """Per user, the event latest by (ts, event_id), NULL lowest; rows without a user are ignored."""
    rows = events.where(F.col("user_id").isNotNull())
    out = latest_by_key(rows, "user_id", EVENT_ORDER, EVENT_VALUES)
    return out.select("user_id", "event_id", "ts", *EVENT_VALUES)


def latest_event_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest event of each user."""
    return latest_events(read_table(spark, sf_dir, "events", ["event_id", "ts", "user_id", *EVENT_VALUES]))
