"""Live tables: stored tables that jobs update, several at a time in one commit.

A folder of live tables lies over a folder of stored ones, which stays as it is.
An update writes new files and then a manifest naming the files of every changed
table.  Until the manifest is complete, readers see the earlier tables, all of
them.  Live tables are read like any folder of stored tables, so every report can
run on them.  One update at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from remotewell.session import work_dir
from remotewell.sources import store

MANIFEST = "_manifest"
#: The manifest's entry for the folder below.
BASE = ""
#: Manifests read so far, by their path; a complete one never changes.
_read: dict[str, dict[str, list[str]]] = {}


def short_key(path: str) -> str:
    """A folder name that stands for ``path``."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]


def listed(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The paths that the newest manifest of ``folder`` names per table; empty for plain stored tables."""
    version = store.latest_version(spark, f"{folder.rstrip('/')}/{MANIFEST}")
    if version is None:
        return {}
    if version not in _read:
        rows = spark.read.schema("name string, paths array<string>").parquet(version).collect()
        _read[version] = {r["name"]: r["paths"] for r in rows}
    return dict(_read[version])


def publish(spark: SparkSession, folder: str, changed: Mapping[str, list[str]]) -> None:
    """Replace the paths of the ``changed`` tables, all in one commit; no paths: the entry goes."""
    held = {**listed(spark, folder), **changed}
    rows = [(name, paths) for name, paths in held.items() if paths]
    store.commit_version(spark.createDataFrame(rows, "name string, paths array<string>").coalesce(1),
                         f"{folder.rstrip('/')}/{MANIFEST}")


def live_tables(spark: SparkSession, folder: str, name: str) -> str:
    """The folder of live tables called ``name`` over ``folder``; if ``folder`` holds live tables, itself."""
    if listed(spark, folder):
        return folder
    root = f"{work_dir(spark)}/live/{name}/{short_key(folder)}"
    if not listed(spark, root):
        publish(spark, root, {BASE: [folder]})
    return root
