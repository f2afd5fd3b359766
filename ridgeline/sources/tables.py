"""Locate and read the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores over all of them.

    A table stored as one large row group (or one unsplittable file) is read by a
    single task; the per-row parsing that follows is CPU-heavy, so a round-robin
    repartition pays for itself.  Scans that already have enough partitions, as
    any large table has, are left alone and cost nothing extra.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(tables_dir, name)))
