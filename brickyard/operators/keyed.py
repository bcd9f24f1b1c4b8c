"""Latest record per key: the rule of the keyed listing table.

The winner per key is the row greatest in the order columns, NULL lowest. The
aggregate is ``max`` over a struct whose leading fields are the order columns,
so Spark combines rows map-side before the shuffle: a key holding a third of
all rows sends one row per map task, not a third of the data to one reducer.
Rows repeated verbatim need no deduplication, since copies tie on everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | list[str], order_by: list[str], columns: list[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the whole row greatest in ``order_by`` (NULL lowest).

    Output: the key columns followed by ``columns`` (default: all other
    columns) and the order columns, one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns if columns is not None else [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], *columns)
    winner = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return winner.select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in columns], *[F.col(f"_w._o{i}").alias(c) for i, c in enumerate(order_by)]
    )
