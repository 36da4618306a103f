"""Session helpers: the shared work folder and recommended settings.

Jobs that must materialise intermediate results (a landing plan before its
side effects, a report before it is written) or that need a place for
written tables and stream checkpoints use the shared folder the cluster names
in ``spark.checkpoint.dir``.  Nothing here invents a machine-local folder on a
cluster: when the setting is absent a local-mode session gets a fresh
temporary folder, and any other session gets an error.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join
    # partitions and turn joins into broadcasts only after measuring a side.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Both sides of every equi-join here are measured before broadcasting;
    # 32 MiB keeps a broadcast well inside executor memory.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are tuned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let variants be parsed from JSON objects that repeat a key; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring it where unset.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session may fall back to a new
    temporary folder, since there driver and executors share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_context_dir(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="epirank-checkpoint-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def _parent_of_context_dir(context_dir: str) -> str:
    # setCheckpointDir appends a per-application UUID folder; jobs place their
    # own work folders beside it.
    return posixpath.dirname(context_dir.rstrip("/"))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/epirank-{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED_CONTEXTS: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Installed packages are importable everywhere already.  When the package
    is imported from a source folder instead, it is zipped once per
    SparkContext and added with ``addPyFile``, which distributes it with the
    job (the zip is built on the driver and never read by the data jobs).
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED_CONTEXTS:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in package_dir and os.path.isdir(package_dir):
        archive = os.path.join(tempfile.mkdtemp(prefix="epirank-pyfiles-"), "epirank.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
    _SHIPPED_CONTEXTS.add(key)
