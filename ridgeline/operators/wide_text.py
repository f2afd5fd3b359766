"""Ridge regression with one text column of any number of levels.

Such a column's indicators form a diagonal block of the normal equations, as every row has one
level: level j has ``n_j + alpha`` there and, beside it, the sums of all other features over its
rows.  Taking the block out (a Schur complement) leaves a small system for the other features,
and then each level's weight follows from its own sums.  The levels and their weights stay in
tables; only the small system reaches the driver.

The sums per level come from group-bys that Spark combines before shuffling, so a level with
a third of all rows costs no more than the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.products import entries
from ridgeline.sources.stage import stage


@dataclass(frozen=True)
class WideFit:
    weights: np.ndarray  # of the other features, in the order of the sums
    intercept: float
    level_weights: DataFrame  # level, weight
    squared_error: float  # summed over the rows that were fitted


def _level_sums(df: DataFrame, wide: str, numbers: list[Column], texts: list[str]) -> DataFrame:
    """Per ``level`` of ``wide``: rows ``n``, ``sums`` of the numbers, and ``counts`` of every level of ``texts``."""
    named = df.select(F.col(wide).alias("level"), *[c.alias(f"x{i}") for i, c in enumerate(numbers)], *[F.col(t).alias(f"t{i}") for i, t in enumerate(texts)])
    sums = [F.sum(f"x{i}").alias(f"x{i}") for i in range(len(numbers))]
    cells = named.groupBy("level", *[f"t{i}" for i in range(len(texts))]).agg(F.count(F.lit(1)).alias("n"), *sums)
    # Each cell counts once for the whole level and once for each of its other text levels.
    nothing = [F.lit(0.0).alias(f"x{i}") for i in range(len(numbers))]
    parts = [F.struct(F.lit(None).cast("string").alias("other"), "n", *[f"x{i}" for i in range(len(numbers))])]
    parts += [F.struct(F.concat(F.lit(f"{i}:"), f"t{i}").alias("other"), "n", *nothing) for i in range(len(texts))]
    dealt = cells.select("level", F.explode(F.array(*parts)).alias("part")).select("level", "part.*")
    dealt = dealt.groupBy("level", "other").agg(F.sum("n").alias("n"), *sums)
    whole = F.col("other").isNull()
    return dealt.groupBy("level").agg(
        F.sum(F.when(whole, F.col("n"))).alias("n"),
        F.array(*[F.sum(f"x{i}") for i in range(len(numbers))]).alias("sums"),
        F.collect_list(F.when(~whole, F.struct("other", "n"))).alias("counts"),
    )


def fit_wide_text(
    df: DataFrame,
    wide: str,
    numbers: list[Column],
    texts: dict[str, list[str]],
    products: np.ndarray,
    alpha: float,
    without: tuple[str, str] | None,
    made: list[str],
) -> WideFit:
    """Minimise ``sum((y - b - x.w - v[level])^2) + alpha * (|w|^2 + |v|^2)`` with ``b`` unpenalised.

    ``products`` are the sums of products of a one, ``numbers`` (the label last) and the
    levels of ``texts``, as ``product_sums`` makes them.  Label and numbers should be centred.
    ``without`` is the one (column, level) that has no indicator.
    """
    q = len(numbers) + 1
    p = len(products)
    names = [f"{i}:{level}" for i, levels in enumerate(texts.values()) for level in levels]
    per_level = stage(_level_sums(df, wide, numbers, list(texts)), "level-sums", made)

    def vectors(batch: pa.RecordBatch) -> np.ndarray:
        """A row per level: its number of rows, its sums, and its counts of the other text levels."""
        found = np.zeros((batch.num_rows, p))
        found[:, 0] = batch.column("n").to_numpy()
        found[:, 1:q] = batch.column("sums").flatten().to_numpy().reshape(-1, q - 1)
        counts = batch.column("counts")
        rows = np.repeat(np.arange(batch.num_rows), pc.list_value_length(counts).to_numpy())
        other, n = counts.flatten().flatten()
        found[rows, q + pc.index_in(other, value_set=pa.array(names, pa.string())).to_numpy()] = n.to_numpy()
        return found

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, (1 << 22) // p)
        for batch in batches:
            yield from (batch.slice(i, step) for i in range(0, batch.num_rows, step))

    def taken_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((p, p))
        for batch in slices(batches):
            v = vectors(batch)
            total += v.T @ (v / (v[:, :1] + alpha))
        at = np.flatnonzero(total)
        yield entries(at, total.ravel()[at])

    dropped = F.lit(False)
    if without and without[0] == wide:
        dropped = F.col("level") == F.lit(without[1])
    sums = per_level.filter(~dropped).mapInArrow(taken_out, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    schur = np.zeros(p * p)
    schur[sums["i"]] = sums["v"]
    left = products - schur.reshape(p, p)

    label = q - 1
    gone = names.index(f"{list(texts).index(without[0])}:{without[1]}") + q if without and without[0] in texts else None
    used = np.array([i for i in range(p) if i not in (label, gone)])
    penalty = np.full(len(used), float(alpha))
    penalty[0] = 0.0
    solved = np.zeros(p)
    solved[used] = np.linalg.solve(left[np.ix_(used, used)] + np.diag(penalty), left[used, label])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            v = vectors(batch)
            weight = (v[:, label] - v @ solved) / (v[:, 0] + alpha)
            yield pa.RecordBatch.from_arrays(
                [batch.column("level"), pa.array(weight), pa.array(v[:, label])], names=["level", "weight", "total"]
            )

    weights = per_level.mapInArrow(weigh, "level string, weight double, total double")
    weights = stage(weights.withColumn("weight", F.when(dropped, 0.0).otherwise(F.col("weight"))), "level-weights", made)
    # At the minimum the squared error follows from the weights and the sums alone.
    w = F.col("weight")
    explained = weights.agg(F.sum(w * F.col("total") + alpha * w * w)).first()[0]
    explained += solved @ products[:, label] + alpha * float(solved[1:] @ solved[1:])
    return WideFit(
        weights=np.delete(solved, label)[1:],
        intercept=float(solved[0]),
        level_weights=weights.select("level", "weight"),
        squared_error=max(float(products[label, label] - explained), 0.0),
    )
