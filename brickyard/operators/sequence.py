"""Neighbours, positions and running sums within a key's ordered history, without one task per key.

A plain ``Window.partitionBy(key)`` sorts a key's whole history in one task; a
listing republished millions of times would stall the job. Here all rows are
dealt out by ranges of key and order, so a frequent key covers many ranges,
whatever the times of its rows. Windows run within a range. A summary with one
row for each key and range then carries the last row, first row, row count and
sums across the ranges' edges, so no task sees more of a key than one range or
one row a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.runtime import ensure_checkpoint_dir


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """Deal rows out by ranges of ``order``, one a shuffle partition, numbered in ``_range``."""
    # With a count of its own, Spark does not merge small ranges again.
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())


def sequence_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    previous: list[str] | None = None,
    following: list[str] | None = None,
    position: str | None = None,
    running: list[str] | None = None,
) -> DataFrame:
    """Add neighbour columns within each key, rows taken in ``order``.

    ``previous`` columns get a ``prev_<name>`` copy from the row before (NULL
    for a key's first row) and ``has_prev`` tells whether such a row exists;
    ``following`` columns get ``next_<name>`` and ``has_next`` likewise.
    ``position`` names a 1-based row-number column. ``running`` columns get a
    ``sum_<name>`` over the key's rows up to this one. Keys are never NULL, and
    ``order`` must identify rows uniquely within a key.

    The dealt rows are checkpointed: their ranges come from a sample and must
    not change between the windows and the summary.
    """
    previous, following, running = previous or [], following or [], running or []
    ensure_checkpoint_dir(df.sparkSession)
    part = [*keys, "_range"]
    data = in_ranges(df, [*keys, *order]).checkpoint()
    in_range = Window.partitionBy(*part).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy("_range")
    before = across.rowsBetween(Window.unboundedPreceding, -1)

    ordered = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    within, totals, carried, extra = {}, [], [], []
    if previous:
        within["_prev_in"] = F.lag(F.struct(*previous)).over(in_range)
        totals.append(F.max(F.struct(*ordered, F.struct(*previous).alias("v"))).alias("_last"))
        carried.append(F.lag("_last.v").over(across).alias("_prev_b"))
        prev = F.coalesce("_prev_in", "_prev_b")
        extra += [prev[c].alias(f"prev_{c}") for c in previous] + [prev.isNotNull().alias("has_prev")]
    if following:
        within["_next_in"] = F.lead(F.struct(*following)).over(in_range)
        totals.append(F.min(F.struct(*ordered, F.struct(*following).alias("v"))).alias("_first"))
        carried.append(F.lead("_first.v").over(across).alias("_next_b"))
        after = F.coalesce("_next_in", "_next_b")
        extra += [after[c].alias(f"next_{c}") for c in following] + [after.isNotNull().alias("has_next")]
    if position:
        within["_rn"] = F.row_number().over(in_range)
        totals.append(F.count(F.lit(1)).alias("_n"))
        carried.append(F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
        extra.append((F.col("_before") + F.col("_rn")).alias(position))
    for c in running:
        within[f"_sum_{c}"] = F.sum(c).over(in_range.rowsBetween(Window.unboundedPreceding, 0))
        totals.append(F.sum(c).alias(f"_total_{c}"))
        carried.append(F.coalesce(F.sum(f"_total_{c}").over(before), F.lit(0)).alias(f"_before_{c}"))
        extra.append((F.col(f"_sum_{c}") + F.col(f"_before_{c}")).alias(f"sum_{c}"))

    edges = data.groupBy(*part).agg(*totals).select(*part, *carried)
    return data.withColumns(within).join(edges, part).select(*df.columns, *extra)
