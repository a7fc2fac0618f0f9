"""Where jobs keep what they write: models, staging, stream checkpoints.

Everything goes under one shared folder that every executor can reach. The
folder is taken from the session: ``spark.shelfcast.dir`` when set, else the
cluster's ``spark.checkpoint.dir``. Only a local-mode session with neither
set gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DIR_CONF = "spark.shelfcast.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder every job writes under (see the module docstring)."""
    sc = spark.sparkContext
    configured = spark.conf.get(DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = sc.getConf().get("spark.checkpoint.dir", None) or _checkpoint_parent(sc.getCheckpointDir())
    if checkpoint:
        return checkpoint.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="shelfcast-")
        sc.setCheckpointDir(os.path.join(local, "checkpoints"))
        spark.conf.set(DIR_CONF, local)
        return local
    raise RuntimeError(
        "set spark.checkpoint.dir (or spark.shelfcast.dir) to a folder shared by all executors"
    )


def _checkpoint_parent(path: str | None) -> str | None:
    # SparkContext.getCheckpointDir returns <dir>/<application uuid>.
    return os.path.dirname(path.rstrip("/")) if path else None


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and keep it cached.

    The lineage is cut: a lost executor's partitions are read back from the
    checkpoint instead of being recomputed from the start of the job.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def area(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def run_stamp() -> str:
    """A sortable UTC stamp naming one run, unique within a process."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_area(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job (never reused, never cleared)."""
    return area(spark, *parts, run_stamp())
