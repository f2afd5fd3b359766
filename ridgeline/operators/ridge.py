"""Ridge regression with an unpenalised intercept, solved from one aggregate pass.

The minimiser of ``sum((y - b - x.w)^2) + alpha * sum(w^2)`` is
``w = (Xc'Xc + alpha I)^-1 Xc'yc`` on centred columns, with ``b = mean(y) - mean(x).w``.
``Xc'Xc = n * covar_pop(X)``, so a single global aggregate of ``covar_pop`` over
all feature pairs (partial aggregates per task, merged once) gives the normal
equations; only that small matrix reaches the driver, where it is solved.
``covar_pop`` updates co-moments incrementally, so columns with large offsets
(a model year, a Unix time) keep their digits, which a sum of raw products would
lose.  A feature that is constant over all rows is left out and gets weight 0,
its exact ridge solution.

Features may be given as affine images ``(x - shift) / scale`` of stored columns;
their co-moments follow from those of the stored columns, so standardising does
not need its own pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Counts, means, ranges and co-moments of feature columns and a label."""

    n: int
    means: np.ndarray
    mins: list
    maxs: list
    stddevs: np.ndarray
    cov: np.ndarray  # population covariance of the features
    cov_xy: np.ndarray  # population covariance of each feature with the label
    mean_y: float
    var_y: float


def _gram_partials(shift: np.ndarray):
    """Per partition, as (i, v) rows: row count, sums of shifted values, their
    pairwise products (upper triangle), and per-column minimum and maximum."""

    def gram(batches):
        import pandas as pd

        k = len(shift)
        n, total, cross = 0, np.zeros(k), np.zeros((k, k))
        lo, hi = np.full(k, np.inf), np.full(k, -np.inf)
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64)
            if np.isnan(x).any():
                raise ValueError("features and label must not be null when fitting")
            x = x - shift
            n += x.shape[0]
            total += x.sum(axis=0)
            cross += x.T @ x
            if x.shape[0]:
                lo, hi = np.minimum(lo, x.min(axis=0)), np.maximum(hi, x.max(axis=0))
        values = np.concatenate([[n], total, cross[np.triu_indices(k)], lo, hi])
        yield pd.DataFrame({"i": np.arange(values.size, dtype=np.int32), "v": values})

    return gram


def gram_sums(df: DataFrame, columns: list[Column], shift=None) -> dict:
    """Row count, sums, pairwise product sums, minima and maxima of ``columns - shift``.

    Each partition forms the Gram matrix of its rows with NumPy (vectorised, via
    Arrow batches) and emits it as a few hundred (index, value) rows; a group-by on
    the index adds them up, so the work per input row does not grow with the
    number of column pairs in the plan.  Nulls are an error.
    """
    k = len(columns)
    shift = np.zeros(k) if shift is None else np.asarray(shift, dtype=float)
    rows = df.select(*[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    parts = rows.mapInPandas(_gram_partials(shift), "i int, v double")
    reduced = parts.groupBy("i").agg(F.sum("v").alias("sum"), F.min("v").alias("min"), F.max("v").alias("max"))
    got = {r["i"]: r for r in reduced.collect()}
    n_q = k * (k + 1) // 2
    n = int(got[0]["sum"]) if got else 0
    cross = np.zeros((k, k))
    if n:
        cross[np.triu_indices(k)] = [got[1 + k + i]["sum"] for i in range(n_q)]
        cross = cross + np.triu(cross, 1).T
    return {
        "n": n,
        "shift": shift,
        "sums": np.array([got[1 + i]["sum"] for i in range(k)]) if n else np.zeros(k),
        "cross": cross,
        "lo": [float(got[1 + k + n_q + i]["min"] + shift[i]) for i in range(k)] if n else [None] * k,
        "hi": [float(got[1 + 2 * k + n_q + i]["max"] + shift[i]) for i in range(k)] if n else [None] * k,
    }


def moments(df: DataFrame, features: list[Column], label: Column, shift=None) -> Moments:
    """One pass over ``df`` computing everything a ridge fit needs.

    Values are shifted by ``shift`` (a point near the centre of the data: medians,
    or means from a first pass when not given) so that the sums keep their digits.
    Rows with a null feature or label are an error.
    """
    k = len(features) + 1
    cols = [f.cast("double") for f in features] + [label.cast("double")]
    if shift is None:
        centre = df.agg(*[F.avg(c) for c in cols]).first()
        shift = [v if v is not None else 0.0 for v in centre]
    g = gram_sums(df, cols, shift)
    n = g["n"]
    if n == 0:
        nan = np.full(k - 1, np.nan)
        return Moments(0, nan, [None] * (k - 1), [None] * (k - 1), nan, np.zeros((k - 1, k - 1)), nan, None, None)
    centred = g["sums"] / n
    cov = g["cross"] / n - np.outer(centred, centred)
    means = g["shift"] + centred
    variances = np.clip(np.diag(cov), 0.0, None)
    return Moments(
        n=n,
        means=means[:-1],
        mins=g["lo"][:-1],
        maxs=g["hi"][:-1],
        stddevs=np.sqrt(variances[:-1]),
        cov=cov[:-1, :-1],
        cov_xy=cov[:-1, -1],
        mean_y=float(means[-1]),
        var_y=float(variances[-1]),
    )


def solve_ridge(
    m: Moments, alpha: float, shifts: np.ndarray | None = None, scales: np.ndarray | None = None
) -> tuple[np.ndarray, float]:
    """Weights and intercept for features ``(x - shift) / scale`` of the moment columns.

    Constant features (min == max) get weight 0.  With no varying feature the model
    is the mean label.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    k = len(m.means)
    if m.n == 0:
        raise ValueError("cannot fit a model on zero rows")
    shifts = np.zeros(k) if shifts is None else np.asarray(shifts, dtype=float)
    scales = np.ones(k) if scales is None else np.asarray(scales, dtype=float)
    varying = np.array([m.mins[i] != m.maxs[i] for i in range(k)], dtype=bool)
    w = np.zeros(k)
    idx = np.flatnonzero(varying)
    if idx.size:
        s = scales[idx]
        gram = m.n * m.cov[np.ix_(idx, idx)] / np.outer(s, s)
        rhs = m.n * m.cov_xy[idx] / s
        w[idx] = np.linalg.solve(gram + alpha * np.eye(idx.size), rhs)
    feature_means = (m.means - shifts) / scales
    intercept = float(m.mean_y - feature_means[varying] @ w[varying]) if idx.size else float(m.mean_y)
    return w, intercept


def balanced_sum(terms: list[Column]) -> Column:
    """Add many columns as a balanced tree, so deep expressions do not overflow the stack."""
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def fit_metrics(df: DataFrame, label: Column, prediction: Column) -> dict:
    """n_rows, r2 and mse of predictions against labels, in one aggregate.

    r2 = 1 - SSE/SST.  With a constant label r2 is 1.0 for a perfect fit and 0.0
    otherwise; below two rows it is None, and with no rows mse is None as well.
    """
    # Project first so that the prediction is computed once per row, not once per use.
    pairs = df.select(label.alias("_y"), prediction.alias("_p"))
    y, err = F.col("_y"), F.col("_y") - F.col("_p")
    row = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(y).alias("vy"),
        F.min(y).alias("ylo"),
        F.max(y).alias("yhi"),
        F.count_if(err != F.lit(0.0)).alias("misses"),
    ).first()
    n = int(row["n"])
    if n == 0:
        return {"n_rows": 0, "r2": None, "mse": None}
    sse = float(row["sse"])
    mse = sse / n
    if n < 2:
        r2 = None
    elif row["ylo"] == row["yhi"]:
        r2 = 1.0 if row["misses"] == 0 else 0.0
    else:
        r2 = 1.0 - sse / (float(row["vy"]) * n)
    return {"n_rows": n, "r2": r2, "mse": mse}


def fit_ridge(df: DataFrame, features: list[str], label: str, alpha: float) -> tuple[dict[str, float], float]:
    """Ridge weights by column name and the intercept, fitted on the raw columns.

    Rows missing the label or any feature cannot enter the fit and are left out.
    """
    complete = df.dropna(subset=[*features, label])
    m = moments(complete, [F.col(c).cast("double") for c in features], F.col(label).cast("double"))
    w, b = solve_ridge(m, alpha)
    return {c: float(wi) for c, wi in zip(features, w)}, b


def linear_prediction(weights: dict[str, float], intercept: float) -> Column:
    """``intercept + sum(weight * column)`` as one column expression."""
    return balanced_sum([F.lit(float(intercept))] + [F.col(c) * F.lit(w) for c, w in weights.items()])
