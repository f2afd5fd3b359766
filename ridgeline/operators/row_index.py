"""Number rows 0..n-1 in a given order, without gaps and without a one-task stage.

A window ``row_number()`` without a partition moves every row into one task.
Instead the rows are range-partitioned on the order key and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position in
partition).  The partitioned rows are staged once so that the per-partition counts
and the numbering see the same partitions; the counts become offsets over a table
with one row per partition, which is small by construction and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.stage import stage

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in 33 bits


def with_row_index(
    df: DataFrame,
    order_by: list[str] | str,
    name: str = "row_index",
    partitions: int | None = None,
    made: list[str] | None = None,
) -> DataFrame:
    """``df`` plus a gapless 0-based ``name`` column ascending with ``order_by``.

    Ties in ``order_by`` are numbered in an unspecified order; give a unique key.  The
    folder that the result is read from is added to ``made``, for the caller to release.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order_by).sortWithinPartitions(*order_by)
    tagged = stage(ranged.withColumn("_mid", F.monotonically_increasing_id()), "row-index", made)
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return indexed.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint").alias(name),
    )
