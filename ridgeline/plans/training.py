"""The training job: deduplicate, parse, fill, standardise, encode, fit ridge, report.

Plan on Spark:

1. Deduplicate on raw text (one hash aggregate, map-side combined) and parse the
   unit columns; stage the result once in the shared checkpoint folder.  This is
   the only shuffle of the job.  ``name`` and ``torque`` are left out of the
   cleaned table the model is fitted on.
2. Exact medians and text levels: aggregate passes over the staged rows.
3. One pass sums the products of all pairs of features (NumPy over Arrow batches, added
   up by a small group-by): the scaler and the ridge normal equations together.  The
   features-by-features system is solved on the driver.
4. One pass of in-sample predictions gives r2 and mse.

One text feature may have any number of levels.  Its weights are then solved for on Spark
and kept as a table.

Only aggregates reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.units import parse_units
from ridgeline.model import PriceModel
from ridgeline.operators.dedup import dedup_features
from ridgeline.operators.features import fill_gaps, fit_levels, fit_medians, scaler_stats, standardise, truncate
from ridgeline.operators.products import moments_of, product_sums
from ridgeline.operators.ridge import Moments, balanced_sum, fit_metrics, moments, solve_ridge
from ridgeline.operators.wide_text import fit_wide_text
from ridgeline.sources.stage import release, stage
from ridgeline.spec import CAR_LISTINGS, ListingSpec


def drop_columns(df: DataFrame, names) -> DataFrame:
    """``df.drop`` that fails on a missing column instead of ignoring it."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing column(s): {', '.join(missing)}")
    return df.drop(*names)


def kept_rows(df: DataFrame, spec: ListingSpec = CAR_LISTINGS) -> DataFrame:
    """First row of each group equal on everything but key and label (raw text)."""
    return dedup_features(df, spec.key, spec.label, ignore=spec.passthrough)


def parsed_rows(df: DataFrame, spec: ListingSpec = CAR_LISTINGS) -> DataFrame:
    """Deduplicated rows with the unit columns parsed; every column kept."""
    return parse_units(kept_rows(df, spec), spec)


def clean_columns(base: DataFrame, spec: ListingSpec, medians: dict) -> list[Column]:
    """Columns of the cleaned table: gaps filled with medians, integer columns truncated.

    The label, the parsed unit columns and fractional columns become doubles once
    filled; columns of ``spec.integer`` are then truncated toward zero.  Whole-number
    columns outside ``spec.integer`` keep their type unless their median has a fraction.
    """
    fillable = set(spec.median_columns)
    out = []
    for c in base.columns:
        if c in spec.dropped or c in spec.passthrough:
            continue
        col = F.col(c)
        if c in fillable:
            kind = base.schema[c].dataType.typeName()
            fraction = medians.get(c) is not None and not float(medians[c]).is_integer()
            if c == spec.label or c in spec.integer or fraction or kind in ("double", "float", "decimal"):
                col = fill_gaps(col, medians.get(c))
                if c in spec.integer:
                    col = truncate(col)
            elif medians.get(c) is not None:
                col = F.coalesce(col, F.lit(medians[c]).cast(base.schema[c].dataType))
        out.append(col.alias(c))
    return out


@dataclass(frozen=True)
class TrainResult:
    model: PriceModel
    report: dict
    base: DataFrame  # deduplicated, parsed, staged rows before filling
    clean: DataFrame  # filled and truncated rows the model was fitted on
    staged: list[str] = field(default_factory=list)  # folders written for this result

    def release(self) -> None:
        """Remove the staged rows; ``base`` and ``clean`` cannot be read afterwards."""
        release(self.base.sparkSession, self.staged)

    def report_frame(self, spark) -> DataFrame:
        r = self.report
        return spark.createDataFrame(
            [(float(r["alpha"]), r["n_rows"], r["r2"], r["mse"])],
            "alpha double, n_rows bigint, r2 double, mse double",
        )


def fit_preprocessing(base: DataFrame, spec: ListingSpec) -> tuple[PriceModel, DataFrame]:
    """Medians and levels over the staged rows, as a model without weights, and the cleaned table they define."""
    found = fit_medians(base, list(spec.median_columns))
    medians = {c: m for c, (_, m) in found.items()}
    for c, (n, m) in found.items():
        if n == 0 and c != spec.label:
            raise ValueError(f"column {c} has no values to fit a median on")
    wide: list[str] = []
    levels = fit_levels(base, list(spec.categorical), spec.max_levels, wide)
    clean = base.select(*clean_columns(base, spec, medians))
    return PriceModel(spec=spec, medians=medians, means={}, scales={}, levels=levels, wide=next(iter(wide), None)), clean


def feature_sums(
    clean: DataFrame, template: PriceModel, group: Column | None = None, groups: int = 1
) -> tuple[np.ndarray, list[float], np.ndarray, np.ndarray]:
    """Sums of products of the cleaned numbers, the label and all listed levels, and what ``moments_of`` needs with them."""
    names = [*template.spec.numeric, template.spec.label]
    shift = [template.medians.get(c) or 0.0 for c in names]
    texts = {c: template.levels[c] for c in template.listed}
    sums, lo, hi = product_sums(clean, [F.col(c) for c in names], texts, shift, group, groups)
    return sums, shift, lo, hi


def fitted_scaler(template: PriceModel, m: Moments) -> PriceModel:
    """The template with the mean and scale of every numeric feature."""
    found = [scaler_stats(m.means[i], m.stddevs[i], m.mins[i], m.maxs[i]) for i in range(len(template.spec.numeric))]
    names = template.spec.numeric
    return replace(template, means={c: f[0] for c, f in zip(names, found)}, scales={c: f[1] for c, f in zip(names, found)})


def solve_weights(scaled: PriceModel, m: Moments, alpha: float) -> PriceModel:
    """The model with ridge weights from moments over its numbers and all listed levels."""
    every = [(c, None) for c in scaled.spec.numeric] + [(c, level) for c in scaled.listed for level in scaled.levels[c]]
    used = np.array([i for i, f in enumerate(every) if f != scaled.dropped_level], dtype=int)
    m = replace(
        m, means=m.means[used], mins=[m.mins[i] for i in used], maxs=[m.maxs[i] for i in used],
        stddevs=m.stddevs[used], cov=m.cov[np.ix_(used, used)], cov_xy=m.cov_xy[used],
    )
    levels = len(used) - len(scaled.spec.numeric)
    shifts = np.array([*(scaled.means[c] for c in scaled.spec.numeric), *[0.0] * levels])
    scales = np.array([*(scaled.scales[c] for c in scaled.spec.numeric), *[1.0] * levels])
    return scaled.with_weights(*solve_ridge(m, alpha, shifts, scales))


def fit_wide_model(
    clean: DataFrame, scaled: PriceModel, sums: np.ndarray, shift: list[float], m: Moments, made: list[str]
) -> tuple[PriceModel, dict]:
    """Weights of a model with a wide text feature, and its fit to the rows it was trained on."""
    spec, q = scaled.spec, len(shift) + 1
    centres = [*(scaled.means[c] for c in spec.numeric), m.mean_y]
    scales = [*(scaled.scales[c] for c in spec.numeric), 1.0]
    # The sums of products, as if the numbers had been centred and scaled first.
    change = np.eye(len(sums))
    change[range(1, q), range(1, q)] = 1 / np.array(scales)
    change[1:q, 0] = (np.array(shift) - centres) / scales
    numbers = [standardise(F.col(c), a, b) for c, a, b in zip([*spec.numeric, spec.label], centres, scales)]

    last, dropped = spec.categorical[-1], scaled.dropped_level
    if last == scaled.wide:
        dropped = (last, clean.agg(F.max(last)).first()[0])
    texts = {c: scaled.levels[c] for c in scaled.listed}
    fit = fit_wide_text(clean, scaled.wide, numbers, texts, change @ sums @ change.T, spec.alpha, dropped, made)
    every = [(c, None) for c in spec.numeric] + [(c, level) for c in scaled.listed for level in scaled.levels[c]]
    weights = [w for f, w in zip(every, fit.weights) if f != scaled.dropped_level]
    model = replace(scaled.with_weights(weights, fit.intercept + m.mean_y), level_weights=fit.level_weights)
    varied = m.var_y * m.n
    r2 = None if m.n < 2 else 1 - fit.squared_error / varied if varied > 0 else 1.0
    return model, {"n_rows": m.n, "r2": r2, "mse": fit.squared_error / m.n}


def train(df: DataFrame, spec: ListingSpec = CAR_LISTINGS) -> TrainResult:
    """Fit the whole model on raw listings and report its in-sample fit."""
    drop_columns(df, spec.dropped)  # fails early when a column to drop is missing
    unused = [c for c in spec.dropped if c not in spec.kept_for_reports]
    staged: list[str] = []
    base = stage(parsed_rows(df, spec).drop(*unused), "kept-rows", staged)
    template, clean = fit_preprocessing(base, spec)
    sums, shift, lo, hi = feature_sums(clean, template)
    m = moments_of(sums[0], shift, lo, hi)
    scaled = fitted_scaler(template, m)
    if scaled.wide:
        model, metrics = fit_wide_model(clean, scaled, sums[0], shift, m, staged)
    else:
        model = solve_weights(scaled, m, spec.alpha)
        metrics = fit_metrics(clean, F.col(spec.label).cast("double"), model.prediction(clean, cleaned=True))
    report = {"alpha": spec.alpha, **metrics}
    return TrainResult(model=model, report=report, base=base, clean=clean, staged=staged)


def refit_weights(rows: DataFrame, frozen: PriceModel, label: str) -> tuple[PriceModel, dict]:
    """New ridge weights on ``rows`` with the preprocessing of ``frozen`` unchanged.

    ``rows`` hold raw listing columns and a non-null label; they are transformed
    exactly as scoring does (unknown levels and bad unit text fail the job).
    """
    feats = frozen.feature_columns(rows)
    y = F.col(label).cast("double")
    made: list[str] = []
    staged = stage(rows.select(y.alias("_y"), *[c.alias(f"_f{i}") for i, c in enumerate(feats)]), "refit-rows", made)
    cols = [F.col(f"_f{i}") for i in range(len(feats))]
    m = moments(staged, cols, F.col("_y"))
    w, b = solve_ridge(m, frozen.spec.alpha)
    model = frozen.with_weights(w, b)
    pred = balanced_sum([F.lit(b)] + [c * F.lit(float(wi)) for c, wi in zip(cols, w)])
    metrics = fit_metrics(staged, F.col("_y"), pred)
    release(rows.sparkSession, made)
    return model, {"alpha": frozen.spec.alpha, **metrics}
