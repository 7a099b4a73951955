"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from measured
# sizes (a small side becomes a broadcast only once its real size is known) and
# splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Spark removes checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "clickflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name a shared file system that every executor sees; without the setting
    this raises.  Only a session within one process may go without: it has no other
    machine to share with and gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="clickflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` adds a unique last part."""
    names = list(parts) + ([uuid.uuid4().hex] if fresh else [])
    return "/".join([checkpoint_root(spark), "clickflow", *names])


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, to keep its published tables apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job publishes table ``name`` computed from ``data_dir``.

    Re-running the job on the same folder overwrites the table; another input
    folder gets its own table.
    """
    return work_path(spark, "tables", dataset_key(data_dir), name)
