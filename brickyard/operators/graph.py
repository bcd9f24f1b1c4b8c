"""Connected components in few rounds, for links between items and for items that share values.

Each round points the larger neighbours of every node at its least neighbour,
then the smaller ones, so chains fold up and a chain of any length ends in a
number of rounds that grows with its logarithm. Neighbours are reduced to their
minimum before they move, so a hub costs one row a task; the join that follows
is a merge, which adaptive execution splits at hubs. Every round is
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.runtime import run_dir


def _least(edges: DataFrame) -> DataFrame:
    """``edges`` with the least neighbour ``least`` of each ``a``."""
    lows = edges.groupBy("a").agg(F.min("b").alias("least"))
    # Merged, not broadcast: the driver would hold the minima of every round.
    return edges.join(lows.hint("merge"), "a")


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(item, component)`` for every item that a link names; ``component`` is the least item that links reach.

    Links with a null end and links of an item to itself are ignored.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    low, high = F.least(left, right), F.greatest(left, right)
    edges = links.where(F.col(left) != F.col(right)).select(high.alias("a"), low.alias("b"))
    before, rounds = None, 0
    while True:
        edges.distinct().write.parquet(f"{folder}/round-{rounds}")
        edges = spark.read.parquet(f"{folder}/round-{rounds}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before, rounds = state, rounds + 1
        both = _least(edges.union(edges.select("b", "a")))
        large = both.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _least(large.distinct())
        edges = small.select("a", F.col("least").alias("b")).union(small.where(F.col("b") != F.col("least")).select("b", "least"))


def connected_components(edges: DataFrame, item: str = "item", value: str = "value") -> DataFrame:
    """``(item, component)`` for every item with a value; items that share a value belong together.

    Each value links its items to the least of them. ``component`` is the least item of its component.
    """
    held = edges.select(F.col(item).alias("a"), F.col(value).alias("value")).distinct()
    firsts = held.groupBy("value").agg(F.min("a").alias("b"))
    found = linked_components(held.join(firsts, "value"), "a", "b").withColumnRenamed("item", "a")
    items = held.select("a").distinct().join(found, "a", "left")
    return items.select(F.col("a").alias(item), F.coalesce("component", "a").alias("component"))
