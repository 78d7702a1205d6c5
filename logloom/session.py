"""Where jobs write their files, and lineage cuts.

Jobs that write (sinks, quarantine folders, materialised tables, streaming state) put their output
under the shared folder named by ``spark.checkpoint.dir``, which on a cluster must be storage
every executor can reach. Each run takes a fresh sub-folder, so nothing is ever overwritten
or removed. Only a local session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    base = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not base:
        try:
            base = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            base = None
    base = base or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="logloom-")
        sc.setCheckpointDir(base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/logloom/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a parquet table in a new folder under the shared work folder and
    return that table: later reads see exactly these rows, and a lost executor re-reads
    files instead of recomputing the plan."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
