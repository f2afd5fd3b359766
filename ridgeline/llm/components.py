"""Connected components of a link table, without gathering links or components anywhere.

Links are turned into stars around the smallest member by repeating two steps until
nothing changes: every node passes its smallest neighbour on to its larger neighbours, and
then to itself and its smaller neighbours.  Each step is a grouping with map-side
combining and a join; a node with very many links is split by Spark's skew handling,
because the minima are written out before they are joined.  Tasks are as many as the links
need, not as the cluster's default number of shuffle partitions, since a small table takes many
steps that would otherwise be mostly starting tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.stage import release, stage

_LINKS_PER_TASK = 200_000


def _relink(links: DataFrame, tasks: int, made: list[str]) -> DataFrame:
    """Links from each node's neighbours to its smallest neighbour (or itself, if smaller)."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest")).coalesce(tasks)
    lowest = stage(lowest, "lowest-neighbour", made)
    joined = links.join(lowest, "node")
    to_others = joined.select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    to_self = lowest.select("node", F.col("lowest").alias("other"))
    return to_others.union(to_self).filter("node > other").distinct()


def components(links: DataFrame, made: list[str]) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every linked node but the smallest ones.

    ``links`` has the bigint columns ``node`` and ``other``.  The folders that the result is
    read from are added to ``made``, for the caller to release.
    """
    spark = links.sparkSession
    stars = stage(links.filter("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct(), "links", made)
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(_spread("node", "other"))).first()
        if now == before or now[0] == 0:
            return stars.select("node", F.col("other").alias("component"))
        before = now
        tasks = now[0] // _LINKS_PER_TASK + 1
        old: list[str] = []
        both = stars.union(stars.select("other", "node"))
        larger = stage(_relink(both, tasks, old).coalesce(tasks), "large-star", old)
        stars = stage(_relink(larger, tasks, old).coalesce(tasks), "small-star", made)
        release(spark, old)


def joined_components(groups: DataFrame, links: DataFrame, made: list[str]) -> DataFrame:
    """``groups``, as ``components`` returns it, after adding ``links``.

    Only links between different groups matter, and each group counts as one node.
    """
    names = groups.select("node", "component")
    for side in ("node", "other"):
        named = names.select(F.col("node").alias(side), F.col("component").alias("_name"))
        links = links.join(named, side, "left").withColumn(side, F.coalesce("_name", side)).drop("_name")
    merged = components(links.select("node", "other"), made)
    renamed = merged.select(F.col("node").alias("component"), F.col("component").alias("_name"))
    moved = groups.join(renamed, "component", "left").select("node", F.coalesce("_name", "component").alias("component"))
    # A group's smallest member has no row of its own until it joins a lower one.
    return stage(moved.union(merged), "joined-groups", made)


def _spread(*names: str) -> Column:
    """A hash small enough to add up over any number of rows."""
    return F.shiftright(F.xxhash64(*names), 20).cast("decimal(38,0)")
