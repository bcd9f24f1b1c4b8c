"""Parquet tables of a crawl store: one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one stored table; ``columns`` prunes the scan to what a job needs."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files of one stored table as a stream.

    The schema is taken from the table's own footer, never inferred from the
    data; new files matching ``<name>.parquet`` or ``<name>-*.parquet`` in the
    folder are picked up as they arrive.
    """
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base_dir)
