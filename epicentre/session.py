"""Spark session settings and the shared working area of write jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall times and adaptive execution, which
# coalesces small shuffles, splits skewed join partitions and propagates
# empty relations at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "epicentre",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop) a fresh
    folder is made and registered; on a cluster the setting is required,
    because a machine-local folder would not be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="epicentre-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    path = os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python tasks on every executor.

    Python tasks (Arrow batch functions) refer to the package's modules.  The
    driver zips them into a temporary file of its own, and ``addPyFile``
    distributes that file, as ``--py-files`` would, so this works with any
    checkpoint storage.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="epicentre-pylib-"), "epicentre.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back.

    Later plans read the columns they need from the files, whichever
    executors are lost meanwhile.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df, held: list | None):
    """Persist ``df`` for reuse and record it in ``held`` for later release.

    Callers that materialise their result pass a list and ``release`` it
    afterwards, so no cached plan outlives the job that needed it.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if held is not None:
        held.append(df)
    return df


def release(held: list) -> None:
    """Unpersist every frame recorded by ``keep``."""
    while held:
        held.pop().unpersist()


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    An eager checkpoint of an uncached frame evaluates it twice (once to
    count, once to write the files); persisting first makes the second pass
    read the cached blocks.  The cache is dropped once the files exist.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
