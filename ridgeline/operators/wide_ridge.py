"""Ridge regression with one very wide one-hot factor, solved exactly on Spark.

One text column with many levels (every row has exactly one) turns into a block
of indicators whose normal-equation block is diagonal: level j contributes
``n_j + alpha`` on the diagonal and the per-level sums ``s_j`` of the dense
features in the cross block.  Eliminating that block (a Schur complement) leaves
a small dense system

    (A + P - sum_j s_j s_j' / (n_j + alpha)) w_d = b - sum_j s_j r_j / (n_j + alpha)

over the dense features and the unpenalised intercept, after which every level's
weight is ``(r_j - s_j . w_d) / (n_j + alpha)``.  The per-level sums come from one
group-by (map-side combined, so a level holding a third of the rows is cheap);
the per-level table is staged once, and the sums over it are one more pass;
level weights are computed by a projection of the per-level table.  Neither the vocabulary nor the design matrix
ever reaches the driver, and the solution is exact rather than iterative.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.ridge import balanced_sum, gram_sums
from ridgeline.sources.stage import stage


class VocabularyTooLarge(ValueError):
    pass


def fit_wide_ridge(
    df: DataFrame,
    dense: list[Column],
    factor: Column,
    label: Column,
    alpha: float,
    max_levels: int = 10_000_000,
) -> tuple[np.ndarray, float, DataFrame]:
    """Weights of ``dense``, the intercept, and a DataFrame ``(level, weight)`` of ``factor``.

    Minimises ``sum((y - b - x.w - v[level])^2) + alpha * (|w|^2 + |v|^2)`` with ``b``
    unpenalised.  A null factor value is a level of its own.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    p = len(dense) + 1  # the intercept is column 0
    cols = [F.lit(1.0)] + [c.cast("double") for c in dense]
    y = label.cast("double")
    rows = df.select(factor.alias("_level"), y.alias("_y"), *[c.alias(f"_x{a}") for a, c in enumerate(cols)])
    x = [F.col(f"_x{a}") for a in range(p)]

    # Dense block and right-hand side: uncentred sums of products, with the label last.
    glob = gram_sums(rows, [*x, F.col("_y")])

    # One row per level, staged once: it is read by the count, the Schur sums and the weights.
    per_level = stage(
        rows.groupBy("_level").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_y").alias("_r"),
            *[F.sum(x[a]).alias(f"_s{a}") for a in range(p)],
        ),
        "wide-levels",
    )
    n_levels = per_level.count()
    if n_levels > max_levels:
        raise VocabularyTooLarge(
            f"the wide factor has {n_levels} levels, more than max_levels={max_levels}"
        )

    # Sums over levels of s s' / d and s r / d, as products of columns scaled by 1/sqrt(d).
    d = F.col("_n") + F.lit(float(alpha))
    root = F.sqrt(d)
    s = [F.col(f"_s{a}") for a in range(p)]
    schur = gram_sums(per_level, [*[c / root for c in s], F.col("_r") / root])

    m = glob["cross"][:p, :p] - schur["cross"][:p, :p]
    rhs = glob["cross"][:p, p] - schur["cross"][:p, p]
    penalty = np.full(p, float(alpha))
    penalty[0] = 0.0
    w = np.linalg.solve(m + np.diag(penalty), rhs)

    fitted = balanced_sum([s[a] * F.lit(float(w[a])) for a in range(p)])
    weights = per_level.select(F.col("_level").alias("level"), ((F.col("_r") - fitted) / d).alias("weight"))
    return w[1:], float(w[0]), weights
