"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Vectors are kept as whole numbers (``whole_steps``), so counts, sums and squared distances are
exact however the rows are partitioned.  The covariance matrix is never formed: the components
are its leading eigenvectors, found from products of the centred vectors with a block of
columns.  Each product is one pass in which every task adds up its rows with NumPy and passes on
one small matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.eigen import leading_eigenvectors
from ridgeline.sources.stage import release, stage


def whole_steps(vector: Column, steps: int, offset: int = 0) -> Column:
    """Every entry as ``offset`` plus its number of whole steps of ``1/steps``, rounded down.

    Null if the vector is null, or has an entry that is null, not finite, or too large to count.
    """
    counted = F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset)
    limit = float(2**62 // steps)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    return F.when(usable, counted)


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple, kind: str = "f8") -> np.ndarray:
    """The sum of ``part(rows)`` over blocks of the column ``vector``.

    One matrix leaves each task; they are added up in about as many tasks as the square root
    of their number, so few reach the driver.
    """
    size = shape[0]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += part(_rows(batch.column(0), size))
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_py(), kind).reshape(shape)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = vectors.select("vector").mapInArrow(first, "sums binary")
    fewer = parts.repartition(isqrt(vectors.rdd.getNumPartitions()) + 1).mapInArrow(second, "sums binary")
    return sum((np.frombuffer(r[0], kind).reshape(shape) for r in fewer.collect()), np.zeros(shape, kind))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Add whitened components to every row of ``vectors``, which has a ``vector`` of whole numbers.

    Rows without a vector are left out, and so are vectors of another length than most (of
    equally common lengths the longest counts).  The other columns stay, followed by ``n``, the number of
    vectors; ``deviation``, ``n`` squared times the squared distance from the mean, exact;
    ``whitened``, at most ``components`` numbers; ``explained``, the share of the total
    variance in each; and ``identity_error``, the largest difference between the covariance of
    ``whitened`` and the identity.  Components without variance can't be scaled and are left
    out: repeated copies of one vector have none.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    made: list[str] = []
    kept = stage(vectors.filter(F.col("vector").isNotNull()), "vectors", made)
    lengths = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (lengths["size"], lengths["count"]) if lengths else (0, 0)
    kept = kept.filter(F.size("vector") == size)

    sums = _added_up(kept, lambda x: x.sum(axis=0), (size,), "i8")
    # Centring takes away a whole number first, which is exact, and then the fraction that is left.
    origin = sums // max(n, 1)
    fraction = (sums - n * origin) / max(n, 1)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - origin) - fraction

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ block)

        return _added_up(kept, part, block.shape) / n

    values, directions = leading_eigenvectors(covariance_times, size, components) if n and size else (np.zeros(0), np.zeros((size, 0)))
    varying = values > 64 * size * np.finfo(float).eps * values.max(initial=0.0)
    values, scaled = values[varying], directions[:, varying] / np.sqrt(values[varying])

    def products(x: np.ndarray) -> np.ndarray:
        """Sums of products of the whitened components, and in the last column the variance."""
        x = centred(x)
        z = x @ scaled
        found = np.zeros((size, len(values) + 1))
        found[: len(values), :-1] = z.T @ z
        found[:, -1] = (x * x).sum(axis=0)
        return found

    checked = _added_up(kept, products, (size, len(values) + 1)) / max(n, 1)
    error = float(np.abs(checked[: len(values), :-1] - np.eye(len(values))).max(initial=0.0))
    explained = values / checked[:, -1].sum() if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("vector")
            z = centred(_rows(batch.column(at), size)) @ scaled
            bounds = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(z.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "whitened"])

    def exact(value) -> Column:
        return F.lit(int(value)).cast("decimal(38,0)")

    from_mean = F.zip_with("vector", F.array(*[exact(s) for s in sums]), lambda x, s: (x * exact(n) - s).cast("decimal(38,0)"))
    deviation = F.aggregate(from_mean, exact(0), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    carried = [c for c in vectors.columns if c not in ("n", "deviation", "whitened", "explained", "identity_error")]
    rows = kept.select(*carried, F.lit(n).cast("bigint").alias("n"), deviation.alias("deviation"))
    whole = rows.mapInArrow(project, rows.withColumn("whitened", F.array().cast("array<double>")).schema)
    share = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    found = stage(whole.withColumns({"explained": share, "identity_error": F.lit(error)}), "whitened")
    release(spark, made)
    return found
