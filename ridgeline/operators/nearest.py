"""The few nearest rows of another table, by one number within a group.

Both tables are sorted together, once upwards and once downwards, and each wanted row learns how
many of the others come before it.  Its neighbours on either side are then the next few places of
that order, found by an equality join.  No group is gathered or paired with itself, so a group may
hold a third of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ridgeline.sources.stage import release, stage


def with_places(rows: DataFrame, order_by: list, counted: str, name: str, made: list[str]) -> DataFrame:
    """``rows`` plus ``name``: how many rows with a true ``counted`` come earlier in ``order_by``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            here = batch.column(counted).to_numpy(zero_copy_only=False).astype(np.int64)
            before = so_far + np.cumsum(here) - here
            so_far += int(here.sum())
            columns = [*batch.columns, pa.array(before), pa.array(np.full(len(here), part, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_before", "_part"])

    schema = StructType([*rows.schema.fields]).add("_before", LongType()).add("_part", LongType())
    ranged = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    placed = stage(ranged.mapInArrow(count, schema), "places", made)
    # One row per partition, so the window and the broadcast are small.
    sizes = placed.groupBy("_part").agg(F.count_if(F.col(counted)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").select(*rows.columns, (F.col("_before") + F.col("_offset")).alias(name))


def nearest(wanted: DataFrame, others: DataFrame, group: list[str], number: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows of ``others`` nearest to each row of ``wanted`` in the whole-number column ``number``.

    Rows compare only if equal in all ``group`` columns; of equally near ones the lower ``key``
    comes first.  Returns ``key`` of the wanted row, ``rank`` from 1, ``other_key`` and
    ``difference``.  ``key`` must be unique in each table.  Rows with a null in ``group`` or
    ``number`` have no neighbours.
    """
    made: list[str] = []
    columns = [*group, number, key]
    both = wanted.select(*columns, F.lit(False).alias("_other")).union(others.select(*columns, F.lit(True).alias("_other")))
    both = stage(both.dropna(subset=[*group, number]), "neighbours", made)
    found = None
    # Others with the same number come after a wanted row on the way up, and before it on the way down.
    for sign, first in ((1, F.col("_other")), (-1, ~F.col("_other"))):
        placed = with_places(both, [*group, F.col(number) * sign, first, key], "_other", "_place", made)
        places = placed.filter("_other").select("_place", *group, F.col(number).alias("_number"), F.col(key).alias("other_key"))
        sought = placed.filter("not _other").select(
            key, number, *group, F.explode(F.sequence("_place", F.col("_place") + (k - 1))).alias("_place")
        )
        met = sought.join(places, ["_place", *group]).select(key, F.abs(F.col(number) - F.col("_number")).alias("difference"), "other_key")
        found = met if found is None else found.union(met)
    best = found.groupBy(key).agg(F.slice(F.array_sort(F.collect_list(F.struct("difference", "other_key"))), 1, k).alias("best"))
    ranked = best.select(key, F.posexplode("best").alias("rank", "one"))
    result = stage(ranked.select(key, (F.col("rank") + 1).alias("rank"), "one.other_key", "one.difference"), "nearest")
    release(both.sparkSession, made)
    return result
