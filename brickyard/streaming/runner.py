"""Running a stream to completion, and results that micro-batches keep exact under late rows.

A stream processes what is available (``availableNow``) or runs until a
deadline. What batch ``b`` writes goes to a folder named for it, so a retried
batch writes over its own rows, and restarts resume from the checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from brickyard.sinks.table import hadoop_exists


ROCKSDB = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str] | None = None):
    """Run a block with the settings a stream takes over when it starts; earlier ones are restored afterwards.

    A stateful stream fixes its number of state partitions when it first
    starts. They follow the cluster's cores: the session default (often 200)
    would make every micro-batch visit that many state stores.
    """
    settings = {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)} | (settings or {})
    old = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    deadline_seconds: float | None = None,
    settings: dict[str, str] | None = None,
) -> None:
    """Run ``on_batch`` over every micro-batch of what is available now, or until ``deadline_seconds`` pass.

    The deadline falls between micro-batches: none starts after it, none is cut
    short, and the first always runs, so that repeated runs get to the end.
    """
    end = None if deadline_seconds is None else time.monotonic() + deadline_seconds
    finished, refused = [], []

    def in_time(batch: DataFrame, batch_id: int) -> None:
        if end is not None and finished and time.monotonic() >= end:
            refused.append(batch_id)
            raise TimeoutError(f"micro-batch {batch_id} is left to the next run")
        on_batch(batch, batch_id)
        finished.append(batch_id)

    with stream_settings(stream.sparkSession, settings):
        query = stream.writeStream.foreachBatch(in_time).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not refused:
                raise


# Parts of a log by a hash of the key; a micro-batch reads only the parts that hold its keys.
LOG_PARTS = 64


def recompute_touched(
    spark: SparkSession,
    work: str,
    batch_rows: DataFrame,
    batch_id: int,
    keys: list[str],
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Keep an exact result under late data by recomputing only the keys a micro-batch touches.

    ``batch_rows`` are appended to a log in parts by a hash of ``keys``. What
    ``compute`` returns over the whole log of the touched keys is written beside
    the list of those keys, which comes last and makes it count;
    :func:`read_recomputed` takes each key's rows from the last batch that
    touched it. A retry rewrites the same folders, and no result is copied.
    """
    part, folder = F.pmod(F.xxhash64(*keys), F.lit(LOG_PARTS)).cast("int"), f"batch={batch_id:012d}"
    batch_rows.withColumn("part", part).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{work}/log/{folder}")
    log = spark.read.schema(StructType([*batch_rows.schema, StructField("part", IntegerType()), StructField("batch", LongType())])).parquet(f"{work}/log")
    logged = log.where(F.col("batch") == batch_id)
    parts = [r.part for r in logged.select("part").distinct().collect()]
    touched = logged.select(*keys).distinct()
    fresh = compute(log.where(F.col("part").isin(parts)).drop("part", "batch").join(touched, keys, "left_semi"))
    fresh.write.mode("overwrite").parquet(f"{work}/result/{folder}")
    touched.write.mode("overwrite").parquet(f"{work}/touched/{folder}")


def read_recomputed(spark: SparkSession, work: str, keys: list[str], schema: str) -> DataFrame:
    """The current result of the stream that keeps it with :func:`recompute_touched`."""
    result = StructType.fromDDL(schema)
    if not hadoop_exists(spark, f"{work}/touched"):
        return spark.createDataFrame([], result)
    batch = StructField("batch", LongType())
    touched = spark.read.schema(StructType([*(result[k] for k in keys), batch])).parquet(f"{work}/touched")
    last = touched.groupBy(*keys).agg(F.max("batch").alias("batch"))
    rows = spark.read.schema(StructType([*result, batch])).parquet(f"{work}/result")
    return rows.join(last, [*keys, "batch"], "left_semi").select(*result.names)
