"""Spark session settings and shared work folders.

Jobs that cut lineage or write intermediate tables do so under the folder
named by ``spark.checkpoint.dir``: on a cluster that is a shared file system
every executor can reach.  Only a local-mode session without that setting
gets a fresh private folder, so tests and single-machine runs work out of
the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written for: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# shuffle partitions; all timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session runs in local mode, a fresh private folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty, uniquely named folder path under the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Operators that run Python inside tasks (forest growth and scoring,
    silhouette blocks) call this once per session; the archive is built on
    the driver and distributed by Spark itself.
    """
    import os
    import shutil

    import ledgerlens

    sc = spark.sparkContext
    if getattr(sc, "_ledgerlens_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(ledgerlens.__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="ledgerlens-lib-"), "ledgerlens"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir="ledgerlens")
    sc.addPyFile(archive)
    sc._ledgerlens_shipped = True
