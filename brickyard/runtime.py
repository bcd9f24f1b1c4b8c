"""Where jobs keep the tables, checkpoints and side outputs they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting (tests,
notebooks) gets a fresh temporary folder; a cluster session without it is an
error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = _context_call(spark, lambda sc: sc.getCheckpointDir())
    if path:
        return path.rstrip("/")
    master = _context_call(spark, lambda sc: sc.master) or spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "before running brickyard jobs on a cluster"
        )
    path = tempfile.mkdtemp(prefix="brickyard-")
    spark.conf.set("spark.checkpoint.dir", path)
    _context_call(spark, lambda sc: sc.setCheckpointDir(path))
    return path


def _context_call(spark: SparkSession, fn):
    """Call ``fn(sparkContext)``; None on sessions without a local SparkContext (Spark Connect)."""
    try:
        return fn(spark.sparkContext)
    except Exception:
        return None


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job called ``name``."""
    return f"{shared_dir(spark)}/brickyard/{name}/{uuid.uuid4().hex}"


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of the stream called ``name`` over ``source``; a restart finds its checkpoint there."""
    return f"{shared_dir(spark)}/brickyard/streams/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when nothing set it yet."""
    if _context_call(spark, lambda sc: sc.getCheckpointDir()) is None:
        target = f"{shared_dir(spark)}/brickyard/rdd-checkpoints"
        _context_call(spark, lambda sc: sc.setCheckpointDir(target))


_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``brickyard`` importable by Python workers, once per Spark application.

    Jobs that run Python on executors (HTML parsing, sketches, stateful
    outcomes) call this; it zips the package into the shared folder and adds
    it with ``addPyFile``. Installing the package on every executor makes it a
    no-op in spirit, and adding the zip is harmless there.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = _context_call(spark, lambda sc: sc.applicationId)
    if app is None or app in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_dir(spark)}/brickyard/pyfiles/{app}"
    if "://" in target and not target.startswith("file:"):
        local = tempfile.mkdtemp(prefix="brickyard-zip-")
    else:
        local = target.replace("file:", "")
        os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "brickyard.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
