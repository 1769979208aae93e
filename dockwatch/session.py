"""Where jobs keep their tables on a cluster."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Warehouses built by the named queries live below it, so every executor
    can read them and a lost executor loses nothing. When the setting is
    unset, a local-mode session (one machine, all tasks in one process)
    gets a scratch checkpoint folder; a cluster session raises instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    chosen = configured or spark.sparkContext.getCheckpointDir()
    if not chosen:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockwatch-"))
        chosen = spark.sparkContext.getCheckpointDir()
    return chosen.rstrip("/")


# Version of the warehouse storage layout; a new layout never reuses older tables.
LAYOUT = 5


def warehouse_root(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A warehouse folder for one input folder and one purpose."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/dockwatch-layout{LAYOUT}/{digest}/{purpose}"
