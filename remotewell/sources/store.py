"""Versioned Parquet folders that are replaced in one commit.

Each write goes to a new ``v=<number>-<id>`` folder under the table's root.
Spark's output committer writes the ``_SUCCESS`` marker only after every
task has committed, so a version without the marker is an interrupted write
and is ignored.  Readers take the newest complete version; the previous one
stays readable until the new one is complete.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path in its form."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete version folders under ``root``, oldest first."""
    fs, pattern = filesystem(spark, f"{root.rstrip('/')}/v=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(str(s.getPath().getParent().toString()) for s in found)


def is_version(path: str) -> bool:
    """Whether ``path`` is a version folder, as ``commit_version`` names them."""
    return re.search(r"/v=\d{20}-[0-9a-f]{8}/?\Z", path) is not None


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def commit_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its folder."""
    version = f"{root.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(version)


def remove_version(spark: SparkSession, version: str) -> None:
    """Delete one version folder; callers pass only versions they wrote themselves."""
    fs, path = filesystem(spark, version)
    fs.delete(path, True)
