"""Shared storage for job outputs, intermediate tables and checkpoints.

Jobs write where the cluster says shared storage is: the folder named by
``spark.checkpoint.dir``. When a session has none, the session's warehouse
folder is used, which is where Spark keeps managed tables anyway. Nothing is
ever written to a machine-local temporary folder.

Landing tables, which are only rebuilt after a change of rules, are stored as
numbered versions under one root: ``<root>/v=000001``, ``<root>/v=000002`` ... A
version counts once its ``_SUCCESS`` marker exists, so readers see either the old
or the new content, never a half-written one. Tables that each run merges into are
kept in buckets (:mod:`fxsales.sources.bucketed`).

Nothing here removes a folder that was there before: a run removes its own
intermediate tables, and old content goes when Spark overwrites it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's work, without a trailing slash."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/fxsales-runs/{label}-{uuid.uuid4().hex[:12]}"


class ReplacementError(RuntimeError):
    """A dataset was lost half way through its replacement; its new rows are complete in a folder that was kept."""


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder for the intermediate tables of one run, removed at the end."""
    folder = new_run_folder(spark, label)
    try:
        yield folder
    except ReplacementError:
        raise
    except BaseException:
        _remove_own(spark, folder)
        raise
    _remove_own(spark, folder)


def _remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`temporary_folder` has made up in this very run."""
    fs, path = _hadoop_fs(spark, folder)
    fs.delete(path, True)


def replace_dataset(staged: DataFrame, path: str) -> None:
    """Make ``staged``, rows that are stored already, all that the Parquet dataset at ``path`` holds.

    Spark clears the path and then copies the files; should it stop in between, the
    error names the files that hold the new rows.
    """
    try:
        staged.write.mode("overwrite").parquet(path)
    except Exception as failure:
        raise ReplacementError(f"{path} could not be replaced; its new rows are in {staged.inputFiles()[:1]}") from failure


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under a versioned table root, ascending."""
    fs, jroot = _hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    versions = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[2:]))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def materialize(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cutting its lineage.

    Used between the steps of iterative jobs and before an overwrite that
    must not start unless its input has been validated in full.
    """
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker that makes a version folder visible to readers."""
    fs, jpath = _hadoop_fs(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(jpath, True).close()


def next_version_path(spark: SparkSession, root: str) -> str:
    versions = list_versions(spark, root)
    return version_path(root, (versions[-1] + 1) if versions else 1)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = list_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None
