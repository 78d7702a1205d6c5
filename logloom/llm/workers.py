"""What Python workers need before they can run this package's functions."""

from __future__ import annotations

from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

_ROOT = str(Path(__file__).resolve().parents[2])


def let_import(spark: SparkSession) -> None:
    """Let workers import this package from the folder it lies in here.

    That covers one machine and shared folders; elsewhere the package is installed or sent with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [path for path in environment.get("PYTHONPATH", "").split(":") if path]
    if _ROOT not in paths:
        environment["PYTHONPATH"] = ":".join([*paths, _ROOT])


def send(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of this package."""
    let_import(spark)
    return spark.sparkContext.broadcast(value)
