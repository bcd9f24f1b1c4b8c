"""Bounded-memory frequency summaries for heavy hitters.

Each partition keeps a Misra-Gries summary of at most ``k`` counters, fed one
Arrow batch at a time: a batch's counts are added to the summary, and when it
holds more than ``k`` keys the (k+1)-th largest count is subtracted from every
counter and non-positive ones are dropped. A summary underestimates each key
by at most n/(k+1) for a partition of n rows; summing the partition summaries
keeps the total error under N/(k+1). Memory per task is O(k + batch).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.runtime import ship_package


def _summarise(batches, column: str, k: int):
    counters: dict = {}
    n = 0
    for pdf in batches:
        n += len(pdf)
        for key, c in pdf[column].value_counts(dropna=True).items():
            counters[key] = counters.get(key, 0) + int(c)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {key: c - cut for key, c in counters.items() if c > cut}
    rows = [(key, c) for key, c in counters.items()] + [(None, n)]
    yield pd.DataFrame(rows, columns=["key", "count"])


def heavy_hitter_summary(df: DataFrame, column: str, k: int = 1000) -> DataFrame:
    """``(key, estimate)`` per key kept by any partition summary, plus one row ``(NULL, N)`` with the row total."""
    ship_package(df.sparkSession)
    summaries = df.select(column).mapInPandas(
        lambda it: _summarise(it, column, k), schema=f"key STRING, count BIGINT"
    )
    return summaries.groupBy("key").agg(F.sum("count").alias("estimate"))
