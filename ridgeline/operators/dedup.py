"""Keep the first row of each group of copies.

"First" is decided by an explicit order key, never by the physical order Spark
happens to read.  Rows are first dealt out into parts of bounded size.  The groups are
formed with a hash aggregate rather than a window: the aggregate combines copies within
a part before the shuffle, so a group that holds a third of all rows still sends one row
per part, and no task has to sort a hot group.  Grouping compares nulls as equal and text
byte for byte, so case, spaces and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order_by: list[str], carry: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in carry])


_BUCKETS = 200  # up to this many, Spark writes rows to a shuffle without gathering them in memory


def in_bounded_parts(df: DataFrame, group_by: list[str]) -> DataFrame:
    """``df`` in partitions of the size Spark advises for shuffles, with most copies of a row together.

    A scan task may hold any number of rows, since Parquet files are packed by their compressed
    size, and combining copies there keeps every distinct row of the task in memory.  Spark
    splits a bucket that is too large, so a group may hold any share of the rows.
    """
    bucket = f"{max(df.columns, key=len)}_bucket"  # no column has this name
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(F.lit(0), *group_by), F.lit(_BUCKETS)))
    return dealt.hint("rebalance", _BUCKETS, bucket).drop(bucket)


_FIXED_WIDTH = ("bigint", "int", "smallint", "tinyint", "double", "float", "boolean", "date", "timestamp")


def keep_first(df: DataFrame, group_by: list[str], order_by: list[str] | str) -> DataFrame:
    """One row per distinct ``group_by`` value: the row with the smallest ``order_by``.

    Columns outside ``group_by`` and ``order_by`` are carried from that row.  The
    output keeps the input's column order.  With one order column and fixed-width
    carried columns, ``min``/``min_by`` keep the aggregate a hash aggregate; other
    cases carry a struct, which Spark aggregates by sorting.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    group_by = list(group_by)
    carry = [c for c in df.columns if c not in group_by and c not in order_by]
    types = dict(df.dtypes)
    df = in_bounded_parts(df, group_by)
    if len(order_by) == 1 and all(types[c] in _FIXED_WIDTH for c in [*order_by, *carry]):
        key = order_by[0]
        aggs = [F.min(key).alias(key)] + [F.min_by(c, key).alias(c) for c in carry]
        return df.groupBy(*group_by).agg(*aggs).select(*df.columns)
    first = F.min(_order_struct(order_by, carry)).alias("_first")
    grouped = df.groupBy(*group_by).agg(first)
    return grouped.select(
        *[
            F.col(c) if c in group_by else F.col("_first").getField(c).alias(c)
            for c in df.columns
        ]
    )


def dedup_exact(df: DataFrame, key: str = "row_id", ignore: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows equal to an earlier row on every column but the key (and ``ignore``)."""
    group_by = [c for c in df.columns if c != key and c not in ignore]
    return keep_first(df, group_by, key)


def dedup_features(
    df: DataFrame, key: str = "row_id", label: str = "selling_price", ignore: tuple[str, ...] = ()
) -> DataFrame:
    """Among rows equal on everything but key and label, keep the first with its label."""
    group_by = [c for c in df.columns if c not in (key, label) and c not in ignore]
    return keep_first(df, group_by, key)


def copy_groups(
    df: DataFrame, key: str = "row_id", label: str = "selling_price", ignore: tuple[str, ...] = ()
) -> DataFrame:
    """Per group of rows equal on everything but key and label: its size and prices.

    Columns: first_key, n_rows, n_labels (distinct labels, a null counted as one),
    min_label, max_label and kept_label (the first row's label).  Rows of one group
    differ only in key and label, so exact deduplication keeps n_labels of them.
    """
    group_by = [c for c in df.columns if c not in (key, label) and c not in ignore]
    lab = F.col(label)
    return in_bounded_parts(df, group_by).groupBy(*group_by).agg(
        F.min(key).alias("first_key"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct(lab) + F.max(lab.isNull().cast("int"))).alias("n_labels"),
        F.min(lab).alias("min_label"),
        F.max(lab).alias("max_label"),
        F.min_by(lab, F.col(key)).alias("kept_label"),
    )
