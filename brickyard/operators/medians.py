"""Exact medians by rank, also of everyone else in the group, without gathering a group in one task.

Values are numbered within their group by :func:`sequence_within_key`, which
spreads a large group over many tasks. The few values around the middle then
give each median; no value is compared with every other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.sequence import sequence_within_key


def _ranked(df: DataFrame, keys: list[str], value: str, tie: list[str]) -> DataFrame:
    """Rows with their ``_rank`` in the group, from 1, and the group's size ``_n``. Keys and values are never NULL."""
    ranked = sequence_within_key(df, keys, [value, *tie], position="_rank")
    return ranked.join(df.groupBy(*keys).agg(F.count("*").alias("_n")), keys)


def _middle(n: Column) -> list[Column]:
    """The two middle positions among ``n`` values, equal for an odd count."""
    return [F.floor((n + 1) / 2), F.floor(n / 2) + 1]


def group_medians(df: DataFrame, keys: list[str], value: str, tie: list[str], into: str) -> DataFrame:
    """The interpolated median of ``value`` per group. ``value`` and ``tie`` identify a row in its group."""
    low, high = _middle(F.col("_n"))
    near = _ranked(df, keys, value, tie).where((F.col("_rank") == low) | (F.col("_rank") == high))
    return near.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(into))


def with_median_of_others(df: DataFrame, keys: list[str], value: str, tie: list[str], count: str, median: str) -> DataFrame:
    """Add how many others each row's group has and the interpolated median of their ``value``; NULL for a row alone.

    Without the row itself, the value at place ``k`` is the group's ``k``-th if the
    row ranks behind it, else the next one. So four values a group serve all its rows.
    """
    ranked = _ranked(df, keys, value, tie)
    places = _middle(F.col("_n") - 1)
    picks = [F.max(F.when(F.col("_rank") == place + step, F.col(value))).alias(f"_v{i}{step}") for i, place in enumerate(places) for step in (0, 1)]
    around = ranked.groupBy(*keys).agg(*picks)
    sides = [F.when(place < F.col("_rank"), F.col(f"_v{i}0")).otherwise(F.col(f"_v{i}1")) for i, place in enumerate(places)]
    of_others = F.when(F.col("_n") > 1, (sides[0] + sides[1]) / 2)
    return ranked.join(around, keys).select(*df.columns, (F.col("_n") - 1).alias(count), of_others.alias(median))
