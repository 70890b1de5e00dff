"""Session construction and the shared work folder.

Jobs that write (exports, stores, stream sinks, load staging) put their
output under the folder the cluster names in ``spark.checkpoint.dir``: it is
shared by all executors and survives the loss of any one of them.  The
library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "remotewell", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution (runtime re-planning and skew handling) turned on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class WorkDirUnset(RuntimeError):
    """No shared folder is configured for job output."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise WorkDirUnset("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_concurrently(actions: Mapping[str, Callable[[], object]], workers: int = 6) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs; returns each action's result.

    Spark schedules the jobs' tasks side by side, so small jobs that each use
    a few cores do not leave the rest idle.  The first failure is raised.
    """
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(actions)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}
