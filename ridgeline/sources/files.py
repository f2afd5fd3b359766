"""Small file-system helpers over Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version(path: str, name: str) -> str:
    """An unused folder under ``path`` whose name sorts after those of earlier versions."""
    return f"{path.rstrip('/')}/{name}-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def newest_complete(spark: SparkSession, path: str, name: str) -> str:
    """The latest version of ``name`` under ``path`` whose job has committed."""
    committed = [
        d for d in child_dirs(spark, path)
        if d.startswith(f"{name}-") and exists(spark, f"{path.rstrip('/')}/{d}/_SUCCESS")
    ]
    if not committed:
        raise FileNotFoundError(f"no complete {name} under {path}")
    return f"{path.rstrip('/')}/{committed[-1]}"
