"""Sums of products of all pairs of features: numbers, and one-hot levels of text columns.

These sums are all that a ridge fit needs.  Text levels are looked up inside the tasks instead of
becoming columns of the plan, and only products that occur leave a task, so the work per row
doesn't grow with the number of levels.  Sums of separate groups of rows can be added and
subtracted, which gives the fit of any combination of groups without another pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.ridge import Moments


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their counts."""
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, weights=np.concatenate(counts), minlength=len(found))


def entries(at: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(value, pa.float64())], names=["i", "v"])


def product_sums(
    df: DataFrame,
    numbers: list[Column],
    texts: dict[str, list[str]],
    shift: list[float],
    group: Column | None = None,
    groups: int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over the rows of each group of ``z z'``, and the smallest and largest value of every number.

    ``z`` is a one, then ``numbers - shift``, then a 0/1 indicator of each level in ``texts``
    (column name to levels).  ``group`` is a whole number below ``groups``.  A null number or
    a text outside its levels is an error.
    """
    q = len(numbers) + 1
    p = q + sum(len(v) for v in texts.values())
    starts = np.cumsum([q, *(len(v) for v in texts.values())])
    centre = np.array([0.0, *shift])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [pa.array(v, pa.string()) for v in texts.values()]
        dense = np.zeros((groups, q, p))
        lo, hi = np.full(q, np.inf), np.full(q, -np.inf)
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0)]
        for batch in batches:
            if not batch.num_rows:
                continue
            g = batch.column(0).to_numpy().astype(np.int64)
            x = np.column_stack([np.ones(len(g)), *(batch.column(a).to_numpy(zero_copy_only=False) for a in range(1, q))])
            if np.isnan(x).any():
                raise ValueError("features and label must not be null when fitting")
            lo, hi = np.minimum(lo, x.min(axis=0)), np.maximum(hi, x.max(axis=0))
            x = x - centre
            for h in np.unique(g):
                dense[h, :, :q] += x[g == h].T @ x[g == h]
            codes = []
            for c, (levels, start) in enumerate(zip(known, starts)):
                found = pc.index_in(batch.column(q + c), value_set=levels)
                if found.null_count:
                    raise ValueError(f"text feature {list(texts)[c]} has a value outside its levels")
                codes.append(found.to_numpy().astype(np.int64) + start)
                for a in range(q):
                    dense[:, a] += np.bincount(g * p + codes[-1], weights=x[:, a], minlength=groups * p).reshape(groups, p)
            for b, two in enumerate(codes):
                for one in codes[:b]:
                    pairs, n = np.unique((g * p + one) * p + two, return_counts=True)
                    keys.append(pairs)
                    counts.append(n)
            if len(keys) > 50:
                keys, counts = ([v] for v in _summed(keys, counts))
        at = np.flatnonzero(dense)
        h, rest = np.divmod(at, q * p)
        yield entries(h * p * p + rest, dense.ravel()[at])
        yield entries(*_summed(keys, counts))
        if np.isfinite(lo).all():
            bounds = -np.arange(1, q + 1)
            yield entries(np.tile(bounds, 2), np.concatenate([lo, hi]))

    columns = [F.lit(0) if group is None else group.cast("int"), *[c.cast("double") for c in numbers]]
    rows = df.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)], *[F.col(c).alias(f"t{i}") for i, c in enumerate(texts)])
    parts = rows.mapInArrow(partial, "i bigint, v double").groupBy("i")
    found = parts.agg(F.sum("v").alias("sum"), F.min("v").alias("lo"), F.max("v").alias("hi")).toPandas()
    bounds = found[found["i"] < 0].sort_values("i", ascending=False)
    sums = np.zeros(groups * p * p)
    inner = found[found["i"] >= 0]
    sums[inner["i"]] = inner["sum"]
    sums = sums.reshape(groups, p, p)
    upper = np.triu(sums)
    sums = upper + np.triu(sums, 1).transpose(0, 2, 1)
    levels = np.arange(q, p)
    sums[:, levels, levels] = sums[:, 0, levels]  # an indicator is its own square
    return sums, bounds["lo"].to_numpy()[1:], bounds["hi"].to_numpy()[1:]


def moments_of(sums: np.ndarray, shift: list[float], lo: np.ndarray, hi: np.ndarray) -> Moments:
    """Moments for a ridge fit from sums of one group, whose last number is the label."""
    n, q = int(sums[0, 0]), len(shift) + 1
    order = [*range(1, q - 1), *range(q, len(sums)), q - 1]
    if n == 0:
        k = len(order) - 1
        nan = np.full(k, np.nan)
        return Moments(0, nan, [None] * k, [None] * k, nan, np.zeros((k, k)), nan, None, None)
    means = sums[0] / n
    cov = (sums / n - np.outer(means, means))[np.ix_(order, order)]
    means = (means + [0.0, *shift, *[0.0] * (len(sums) - q)])[order]
    shares = sums[0, q:] / n
    deviations = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    return Moments(
        n=n,
        means=means[:-1],
        mins=[*lo[:-1], *np.floor(shares)],
        maxs=[*hi[:-1], *np.ceil(shares)],
        stddevs=deviations[:-1],
        cov=cov[:-1, :-1],
        cov_xy=cov[:-1, -1],
        mean_y=float(means[-1]),
        var_y=float(deviations[-1] ** 2),
    )
