"""Runs whose outputs count together: all of them once the run has finished, none before.

A job that writes several outputs can stop between two of them. Each output of
a run goes to a folder of its own, is written over when an earlier attempt left
it incomplete, and is skipped when that attempt completed it. Readers take the
outputs of finished runs only, so whatever a run wrote counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brickyard.sinks.table import hadoop_exists, hadoop_fs

FINISHED = "finished"


@dataclass(frozen=True)
class Run:
    """One run, named by ``name``, of a job that keeps its outputs under ``base``."""

    spark: SparkSession
    base: str
    name: str

    def folder(self, output: str) -> str:
        return f"{self.base}/{output}/run={self.name}"

    def _mark(self, step: str) -> str:
        return f"{self.base}/_runs/{self.name}/{step}"

    def _set(self, step: str) -> None:
        fs, path = hadoop_fs(self.spark, self._mark(step))
        fs.create(path, True).close()

    def once(self, output: str, write: Callable[[str], None]) -> str:
        """Let ``write`` fill the output's folder, replacing what is there, unless an earlier attempt completed it."""
        folder = self.folder(output)
        if not hadoop_exists(self.spark, self._mark(output)):
            write(folder)
            self._set(output)
        return folder

    def finish(self) -> None:
        """Make the outputs count."""
        self._set(FINISHED)


def finished_runs(spark: SparkSession, base: str) -> list[str]:
    """Names of the finished runs of the job under ``base``."""
    fs, path = hadoop_fs(spark, f"{base}/_runs")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if hadoop_exists(spark, f"{base}/_runs/{n}/{FINISHED}"))


def read_finished(spark: SparkSession, base: str, output: str, schema: str) -> DataFrame:
    """An output of all finished runs, stored as Parquet; no rows before the first has finished."""
    paths = [f"{base}/{output}/run={name}" for name in finished_runs(spark, base)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
