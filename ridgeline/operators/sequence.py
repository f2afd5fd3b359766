"""The previous row within a group, without putting a group into one task.

``lag`` over a window partitioned by the group key sends a whole group to one
task, which does not hold when one key owns a third of the rows.  Here the rows
are numbered 0..n-1 in (group, order) order with the distributed row index, and
each row is joined to the row numbered one below it: an equi-join on a unique
number, so no key is hot.  The pair is kept only when both rows are in the same
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.row_index import with_row_index


def with_previous(df: DataFrame, group_by: list[str], order_by: list[str], carry: list[str]) -> DataFrame:
    """``df`` plus ``previous_<c>`` for each ``c`` in ``carry``: the values of the
    row just before it in its group (by ``order_by``), null for a group's first row.

    ``order_by`` must order the rows of a group uniquely (add a key to break ties).
    """
    indexed = with_row_index(df, [*group_by, *order_by], name="_seq")
    before = indexed.select(
        (F.col("_seq") + 1).alias("_next"),
        *[F.col(c).alias(f"_g_{c}") for c in group_by],
        *[F.col(c).alias(f"previous_{c}") for c in carry],
    )
    joined = indexed.join(before, indexed["_seq"] == before["_next"], "left")
    same_group = F.lit(True)
    for c in group_by:
        same_group = same_group & indexed[c].eqNullSafe(joined[f"_g_{c}"])
    return joined.select(
        *[indexed[c] for c in df.columns],
        *[F.when(same_group, F.col(f"previous_{c}")).alias(f"previous_{c}") for c in carry],
    )
