"""Materialise intermediate tables in the cluster's shared checkpoint folder.

Jobs that read one table several times (the fitting passes) write it once as
Parquet under the folder the cluster names in ``spark.checkpoint.dir`` and read it
back.  That cuts the lineage, so a lost executor costs a re-read of the staged
files instead of a re-run of the deduplicating shuffle, and later passes get
column pruning and predicate pushdown on the staged copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is configured."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for staged tables"
        )
    return f"{root.rstrip('/')}/ridgeline/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading the written copy.

    The new folder's path is appended to ``made`` when given, so that the caller
    can release it later.  Without a configured checkpoint folder this is an error.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)  # staged texts take much less disk than with the default
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


def release(spark: SparkSession, paths: list[str]) -> None:
    """Remove staged folders that this process wrote with ``stage``."""
    for path in paths:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
    paths.clear()
