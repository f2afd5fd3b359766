"""Choose the ridge penalty by cross-validation, and keep a record of every run.

The rows are read once: the sums of products of each fold's features give the fit on all other
folds by subtraction, and the squared error on the fold itself.  So more penalties or folds cost
small dense solutions on the driver, not passes over the data.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.model import PriceModel
from ridgeline.operators.products import moments_of
from ridgeline.operators.row_index import with_row_index
from ridgeline.plans.jobs import model_for
from ridgeline.plans.training import TrainResult, feature_sums, solve_weights
from ridgeline.sources.model_store import save_model
from ridgeline.sources.stage import release, scratch_path
from ridgeline.sources.tables import table_path

RUNS_SCHEMA = "run string, started timestamp, alpha double, folds int, n_rows bigint, mse double"
ALPHAS = (5.0, 50.0, 506.0, 5000.0, 50000.0)


def _squared_error(model: PriceModel, sums: np.ndarray, shift: list[float]) -> float:
    """Summed over the rows behind ``sums``: the error is a weighted sum of the features, so its square needs no rows."""
    spec = model.spec
    weight = {(f.column, f.level): w for f, w in zip(model.features(), model.weights)}
    slopes = np.array([weight[c, None] / model.scales[c] for c in spec.numeric])
    at_shift = model.intercept + slopes @ (np.array(shift[:-1]) - [model.means[c] for c in spec.numeric])
    levels = [-weight.get((c, level), 0.0) for c in model.listed for level in model.levels[c]]
    error = np.array([shift[-1] - at_shift, *-slopes, 1.0, *levels])
    return max(float(error @ sums @ error), 0.0)


def search_alpha(result: TrainResult, alphas=ALPHAS, folds: int = 5) -> tuple[list[tuple[float, int, float]], PriceModel]:
    """``(alpha, n_rows, mse)`` of every penalty, and the model of all rows with the best one.

    A row's fold is its position among the training rows, in key order, modulo ``folds``.
    Scaling and levels are those of the trained model.  Of equally good penalties the first wins.
    """
    scaled = result.model
    if scaled.wide:
        raise ValueError(f"the levels of {scaled.wide} are too many to cross-validate; drop the column")
    made: list[str] = []
    indexed = with_row_index(result.clean, scaled.spec.key, "_position", made=made)
    sums, shift, lo, hi = feature_sums(indexed, scaled, F.col("_position") % folds, folds)
    release(indexed.sparkSession, made)
    total = sums.sum(axis=0)
    found = []
    for alpha in alphas:
        errors = 0.0
        for own in sums:
            if own[0, 0]:
                errors += _squared_error(solve_weights(scaled, moments_of(total - own, shift, lo, hi), alpha), own, shift)
        found.append((float(alpha), int(total[0, 0]), float(errors / total[0, 0])))
    best = min(found, key=lambda f: f[2])[0]
    model = solve_weights(scaled, moments_of(total, shift, lo, hi), best)
    return found, replace(model, spec=replace(scaled.spec, alpha=best))


def record_runs(spark: SparkSession, found: list[tuple[float, int, float]], folds: int, path: str) -> str:
    """Add a row per penalty to the table of runs at ``path``, which keeps earlier ones; returns the run's name."""
    run = uuid.uuid4().hex
    rows = spark.createDataFrame(found, "alpha double, n_rows bigint, mse double")
    rows = rows.select(F.lit(run).alias("run"), F.current_timestamp().alias("started"), "alpha", F.lit(folds).alias("folds"), "n_rows", "mse")
    rows.coalesce(1).write.mode("append").parquet(path)
    return run


def alpha_search(
    spark: SparkSession, tables_dir: str, runs_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Cross-validated error of every penalty; the best one's model is saved.

    Without paths, the table of runs and the model go to the shared checkpoint folder.
    """
    runs_path = runs_path or scratch_path(spark, "alpha-runs")
    _, result = model_for(spark, table_path(tables_dir, "train_listings"))
    found, model = search_alpha(result)
    run = record_runs(spark, found, 5, runs_path)
    save_model(spark, model, model_path or scratch_path(spark, "alpha-model"))
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path).filter(F.col("run") == run).select("alpha", "n_rows", "mse")
