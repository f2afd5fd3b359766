"""Write and read prediction files.

Every write makes a new version folder under the output path and readers take the newest
complete one, so a run that stops midway leaves the earlier predictions in place.

``write_predictions_csv`` writes CSV part files headed ``row_id,prediction``, in
parallel and without a shuffle.  With ``in_order`` the key ascends within a file and
across files in name order.

``write_original_layout`` writes the single file of the original scoring job: a
``,0`` header, then ``position,prediction`` lines with the 0-based position in key
order.  Positions come from the distributed row index; only the final write of
the one file runs as a single task, over packed blocks of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.row_index import with_row_index
from ridgeline.sources.files import new_version, newest_complete

PREDICTIONS_SCHEMA = "row_id bigint, prediction double"
ORIGINAL_LAYOUT_SCHEMA = "position bigint, prediction double"
_BLOCK = 1_000  # rows sorted as one when a single file is written


def write_predictions_csv(predictions: DataFrame, path: str, key: str = "row_id", in_order: bool = False) -> str:
    """Publish the predictions under ``path``; returns the new folder, which holds nothing else.

    ``in_order`` reads ``predictions`` twice, so pass rows that are already written.
    """
    rows = predictions.select(key, "prediction")
    if in_order:
        rows = rows.repartitionByRange(key).sortWithinPartitions(key)
    version = new_version(path, "predictions")
    rows.write.option("header", True).csv(version)
    return version


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete predictions under ``path``."""
    version = newest_complete(spark, path, "predictions")
    return spark.read.schema(PREDICTIONS_SCHEMA).option("header", True).option("enforceSchema", False).csv(version)


def write_original_layout(predictions: DataFrame, path: str, key: str | list[str] = "row_id") -> None:
    """One CSV file (in a new folder under ``path``) with a ``,0`` header and position,prediction lines.

    Positions count from 0 in ``key`` order; a missing prediction is an empty field.
    """
    keys = [key] if isinstance(key, str) else list(key)
    indexed = with_row_index(predictions.select(*keys, "prediction"), keys, name="position")
    write_positioned(indexed, path)


def _packed(indexed: DataFrame) -> DataFrame:
    """Rows with a ``position`` as one row per ``block`` of positions: the ``places`` in it, ascending, and their ``predictions``."""
    block = F.floor(F.col("position") / _BLOCK).alias("block")
    return (
        indexed.select(block, (F.col("position") % _BLOCK).cast("int").alias("place"), F.col("prediction").cast("double"))
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "prediction"))).alias("rows"))
        .select("block", F.col("rows.place").alias("places"), F.col("rows.prediction").alias("predictions"))
    )


def write_positioned(indexed: DataFrame, path: str) -> None:
    """Write rows that already carry their ``position`` in the original single-file layout.

    The one task that writes the file sorts packed blocks of rows and turns them into lines a
    block at a time.  So it holds about 12 bytes a row instead of whole lines.
    """
    header = indexed.sparkSession.createDataFrame([(-1, [0], [None])], "block bigint, places array<int>, predictions array<double>")
    ordered = header.unionByName(_packed(indexed)).repartition(1).sortWithinPartitions("block")
    rows = ordered.select("block", F.inline(F.arrays_zip("places", "predictions")).alias("place", "prediction"))
    line = F.concat(
        (F.col("block") * _BLOCK + F.col("place")).cast("string"), F.lit(","), F.coalesce(F.col("prediction").cast("string"), F.lit(""))
    )
    rows.select(F.when(F.col("block") < 0, ",0").otherwise(line).alias("value")).write.text(new_version(path, "predictions"))


def read_original_layout(spark: SparkSession, path: str) -> DataFrame:
    """The single file read back as (position, prediction), header skipped."""
    return spark.read.schema(ORIGINAL_LAYOUT_SCHEMA).option("header", True).csv(newest_complete(spark, path, "predictions"))
