"""Stream sources and restart-safe sinks.

``BatchTable`` is a table written one micro-batch at a time from ``foreachBatch``:
each batch goes to its own ``batch_id=<n>`` folder in overwrite mode, so a batch
replayed after a restart replaces its earlier, possibly partial, attempt and is
never counted twice.  Readers see the folders through partition discovery and
resolve keys at read time (merge on read), which keeps every write proportional
to its batch instead of to the table.

``MergedTable`` keeps one row per key instead: each batch is merged with the stored rows
into a new version of the table, and readers see the newest complete version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridgeline.sources.files import exists, new_version, newest_complete
from ridgeline.sources.stage import release


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or a single file)."""
    schema = spark.read.parquet(path).schema
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(jpath).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class BatchTable:
    """Parquet table with one overwrite-on-replay folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All batches, with their ``batch_id`` column; empty with ``schema`` when none exist."""
        if not exists(spark, self.path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        return spark.read.parquet(self.path)


class MergedTable:
    """Parquet table whose rows are those of all batches, reduced by ``merge``.

    ``merge`` must give the same rows when some of them are merged in twice, as a maximum
    does; then a replayed batch changes nothing.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self._merge = merge
        self._written: list[str] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = self.read(spark).unionByName(df) if exists(spark, self.path) else df
        version = new_version(self.path, "merged")
        self._merge(rows).write.parquet(version)
        self._written.append(version)
        # Readers may still be on the version before this one.
        release(spark, self._written[:-2])
        self._written = self._written[-2:]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(newest_complete(spark, self.path, "merged"))
