"""The price model's jobs and views of its state, as queries over the listing tables.

Each function takes ``(spark, tables_dir)`` with the ``train_listings`` and
``score_listings`` Parquet tables.  The model is trained once per session and
table (see ``jobs.model_for``) and saved as a state table; scoring queries load
that saved state and never fit.  Outputs that are files (prediction folders, the
state table) are written under the session's shared checkpoint folder and read
back, so the returned rows are exactly what a consumer of the files sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.units import parse_quantity
from ridgeline.model import PriceModel
from ridgeline.operators.dedup import keep_first
from ridgeline.operators.features import fill_gaps, truncate
from ridgeline.operators.ridge import fit_metrics, fit_ridge, linear_prediction
from ridgeline.plans.jobs import loaded_model, model_for, score_job
from ridgeline.plans.listing_reports import (
    ENGINE_VALUE_SQL,
    FIRST_OF_FEATURE_COPIES_SQL,
    MILEAGE_VALUE_SQL,
    POWER_VALUE_SQL,
)
from ridgeline.operators.wide_ridge import fit_wide_ridge
from ridgeline.plans.training import TrainResult, clean_columns, refit_weights
from ridgeline.sources.model_store import read_state, save_model
from ridgeline.sources.predictions import (
    read_original_layout,
    read_predictions_csv,
    write_original_layout,
    write_predictions_csv,
)
from ridgeline.sources.stage import scratch_path
from ridgeline.sources.tables import read_table, table_path
from ridgeline.spec import CAR_LISTINGS, LISTING_COLUMNS

SPEC = CAR_LISTINGS


def _trained(spark: SparkSession, tables_dir: str) -> TrainResult:
    return model_for(spark, table_path(tables_dir, "train_listings"), SPEC)[1]


def _model(spark: SparkSession, tables_dir: str) -> PriceModel:
    """The trained model as read back from its saved state."""
    return loaded_model(spark, table_path(tables_dir, "train_listings"), SPEC)


def _score(spark, d) -> DataFrame:
    return read_table(spark, d, "score_listings")


# Fitted state ------------------------------------------------------------------


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each numeric feature of the cleaned rows."""
    m = _trained(spark, tables_dir).model
    rows = [(c, m.means[c], m.scales[c]) for c in SPEC.numeric]
    return spark.createDataFrame(rows, "column_name string, mean double, scale double")


def onehot_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels of each text feature in code-point order, their indicator names, the dropped one."""
    m = _trained(spark, tables_dir).model
    dropped = m.dropped_level
    rows = []
    for i, c in enumerate(SPEC.categorical):
        for rank, level in enumerate(m.levels[c], start=1):
            rows.append((c, i, level, rank, f"x{i}_{level}", (c, level) == dropped))
    return spark.createDataFrame(
        rows,
        "column_name string, col_index int, level string, level_rank int, feature_name string, dropped boolean",
    )


def model_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole fitted state, read back from the saved model table."""
    path, _ = model_for(spark, table_path(tables_dir, "train_listings"), SPEC)
    return read_state(spark, path)


def ridge_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept (position 0) and one weight per feature in feature order."""
    m = _trained(spark, tables_dir).model
    rows = [(0, "intercept", m.intercept)] + [(f.position, f.name, w) for f, w in zip(m.features(), m.weights)]
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def weights_in_original_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights per raw unit (per km, per year ...) and the matching intercept."""
    m = _trained(spark, tables_dir).model
    rows, shift = [], 0.0
    for f, w in zip(m.features(), m.weights):
        if f.level is None:
            rows.append((f.name, w / m.scales[f.column]))
            shift += w * m.means[f.column] / m.scales[f.column]
        else:
            rows.append((f.name, w))
    rows.append(("intercept", m.intercept - shift))
    return spark.createDataFrame(rows, "feature string, weight_per_unit double")


# Training rows ------------------------------------------------------------------


def clean_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept, parsed, gap-filled and truncated training rows the model is fitted on."""
    return _trained(spark, tables_dir).clean


def split_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _trained(spark, tables_dir).clean
    return clean.select(SPEC.key, F.col(SPEC.label).cast("double").alias("label"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors of the cleaned rows: scaled numbers first, then indicators."""
    result = _trained(spark, tables_dir)
    clean, m = result.clean, result.model
    return clean.select(
        SPEC.key,
        F.col(SPEC.label).cast("double").alias("label"),
        F.array(*m.feature_columns(clean, cleaned=True)).alias("features"),
    )


def ridge_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _trained(spark, tables_dir)
    clean, m = result.clean, result.model
    label = F.col(SPEC.label).cast("double")
    return clean.select(SPEC.key, label.alias("label"), m.prediction(clean, cleaned=True).alias("prediction")).withColumn(
        "residual", F.col("label") - F.col("prediction")
    )


def _report(spark, report: dict) -> DataFrame:
    return spark.createDataFrame(
        [(float(report["alpha"]), report["n_rows"], report["r2"], report["mse"])],
        "alpha double, n_rows bigint, r2 double, mse double",
    )


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training listings, save the state, report alpha, n_rows, r2, mse."""
    return _report(spark, _trained(spark, tables_dir).report)


def training_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _trained(spark, tables_dir).report
    return spark.createDataFrame([(r["n_rows"], r["r2"], r["mse"])], "n_rows bigint, r2 double, mse double")


def cast_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """engine and seats of the kept rows filled with exact medians, then truncated toward zero."""
    result = _trained(spark, tables_dir)
    medians = result.model.medians
    engine = fill_gaps(F.col("engine"), medians["engine"])
    seats = fill_gaps(F.col("seats"), medians["seats"])
    return result.base.select(
        SPEC.key,
        engine.alias("engine_filled"),
        truncate(engine).alias("engine"),
        seats.alias("seats_filled"),
        truncate(seats).alias("seats"),
    )


# Applying the state to the score listings ----------------------------------------


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows' numeric features parsed and gap-filled with training medians."""
    m = _model(spark, tables_dir)
    score = _score(spark, tables_dir)
    cols = []
    for c in SPEC.numeric:
        col = F.col(c)
        if c in SPEC.units:
            col = parse_quantity(col, SPEC.units[c], c)
        cols.append(fill_gaps(col, m.medians.get(c)).alias(c))
    return score.select(SPEC.key, *cols)


def scaler_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows' numeric features filled, truncated and standardised with training statistics."""
    m = _model(spark, tables_dir)
    score = _score(spark, tables_dir)
    filled = m.filled(score)
    return score.select(
        SPEC.key,
        *[((filled[c].cast("double") - F.lit(m.means[c])) / F.lit(m.scales[c])).alias(c) for c in SPEC.numeric],
    )


def onehot_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (row_id, feature_name, value) row per score row and kept training level."""
    m = _model(spark, tables_dir)
    score = _score(spark, tables_dir)
    guarded = m.guarded()
    cells = [
        F.struct(F.lit(f.name).alias("feature_name"), (guarded[f.column] == F.lit(f.level)).cast("double").alias("value"))
        for f in m.features()
        if f.level is not None
    ]
    return score.select(SPEC.key, F.explode(F.when(m.known_levels(), F.array(*cells))).alias("c")).select(
        SPEC.key, "c.feature_name", "c.value"
    )


def feature_drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of each numeric feature, cleaned training rows against the score feed."""
    result = _trained(spark, tables_dir)
    m = result.model
    score = _score(spark, tables_dir)
    filled = m.filled(score)
    # Parse and fill once per row, then aggregate the projected columns.
    ready = score.select(*[filled[c].cast("double").alias(c) for c in SPEC.numeric])
    srow = ready.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(SPEC.numeric)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(SPEC.numeric)],
    ).first()
    trow = result.clean.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(SPEC.numeric)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(SPEC.numeric)],
    ).first()
    rows = []
    for i, c in enumerate(SPEC.numeric):
        tm, ts, sm, ss = trow[f"m{i}"], trow[f"s{i}"], srow[f"m{i}"], srow[f"s{i}"]
        z = None if tm is None or sm is None else (sm - tm) / (ts if ts else 1.0)
        rows.append((c, tm, ts, sm, ss, z))
    return spark.createDataFrame(
        rows,
        "column_name string, train_mean double, train_std double, score_mean double, score_std double, z_shift double",
    )


# Scoring ----------------------------------------------------------------------------


def _scored_folder(spark: SparkSession, tables_dir: str) -> str:
    """Run the scoring job from the saved model into a new folder; returns the folder."""
    model_path, _ = model_for(spark, table_path(tables_dir, "train_listings"), SPEC)
    out = scratch_path(spark, "predictions")
    score_job(spark, _score(spark, tables_dir), model_path, out, SPEC)
    return out


def score_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prediction per score row, written as a CSV folder by the scoring job and read back."""
    return read_predictions_csv(spark, _scored_folder(spark, tables_dir))


def export_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predictions as CSV files in key order, read back with their declared types."""
    out = scratch_path(spark, "predictions-in-order")
    write_predictions_csv(score_new_listings(spark, tables_dir), out, key=SPEC.key, in_order=True)
    return read_predictions_csv(spark, out)


def export_predictions_original_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions as the single ',0'-headed file of the original job, read back."""
    m = _model(spark, tables_dir)
    out = scratch_path(spark, "predictions-original")
    write_original_layout(m.score(_score(spark, tables_dir)), out, key=SPEC.key)
    return read_original_layout(spark, out)


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the trained model on score rows that carry a price (nothing deduplicated)."""
    m = _model(spark, tables_dir)
    priced = _score(spark, tables_dir).where(F.col(SPEC.label).isNotNull())
    metrics = fit_metrics(priced, F.col(SPEC.label).cast("double"), m.prediction(priced))
    return spark.createDataFrame(
        [(metrics["n_rows"], metrics["r2"], metrics["mse"])], "n_rows bigint, r2 double, mse double"
    )


def refit_model_frozen_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit only the weights on priced score rows, keeping the training preprocessing.

    The new weights are saved with the unchanged preprocessing as one complete
    model in a folder beside the trained model's (``<model>-refitted``).
    """
    model_path, _ = model_for(spark, table_path(tables_dir, "train_listings"), SPEC)
    frozen = _model(spark, tables_dir)
    priced = _score(spark, tables_dir).where(F.col(SPEC.label).isNotNull())
    listing = priced.select(SPEC.key, *LISTING_COLUMNS)
    group_by = [c for c in LISTING_COLUMNS if c != SPEC.label]
    rows = keep_first(listing, group_by, SPEC.key)
    refitted, report = refit_weights(rows, frozen, SPEC.label)
    save_model(spark, refitted, f"{model_path}-refitted")
    return _report(spark, report)


def minimum_slice_year_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge on raw year and km_driven of every priced training row; a price per score row."""
    priced = read_table(spark, tables_dir, "train_listings").where(F.col(SPEC.label).isNotNull())
    weights, b = fit_ridge(priced, ["year", "km_driven"], SPEC.label, SPEC.alpha)
    return _score(spark, tables_dir).select(SPEC.key, linear_prediction(weights, b).alias("prediction"))


def ridge_fit_wide_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price model with the variant name as an extra one-hot feature, solved exactly.

    Text features are name, fuel, seller_type, transmission, owner (x0_ to x4_);
    only owner's last level is dropped.  Scaling is that of the price model.
    """
    result = _trained(spark, tables_dir)
    m = result.model
    rows = result.base.select("name", *clean_columns(result.base, SPEC, m.medians))
    feats = m.features()
    w, b, name_weights = fit_wide_ridge(
        rows, m.feature_columns(rows, cleaned=True), F.col("name"), F.col(SPEC.label), SPEC.alpha
    )
    small = [("intercept", b)]
    for f, wi in zip(feats, w):
        if f.level is None:
            small.append((f.name, float(wi)))
        else:
            small.append((f"x{SPEC.categorical.index(f.column) + 1}_{f.level}", float(wi)))
    dense = spark.createDataFrame(small, "feature string, weight double")
    names = name_weights.select(F.concat(F.lit("x0_"), F.col("level")).alias("feature"), "weight")
    return dense.unionByName(names)


# Expected-result SQL (DuckDB) over views named like the tables. ------------------------

def _two_feature_ridge_sql(train_rows: str, alpha: float) -> str:
    """Closed-form ridge on year and km_driven with an unpenalised intercept: (b, w1, w2)."""
    return f"""
s AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
             var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS v12,
             covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2
      FROM (SELECT year::DOUBLE AS x1, km_driven::DOUBLE AS x2, selling_price::DOUBLE AS y FROM {train_rows})),
a AS (SELECT *, n * v11 + {alpha} AS a11, n * v12 AS a12, n * v22 + {alpha} AS a22,
             n * c1 AS b1, n * c2 AS b2 FROM s),
w AS (SELECT *, (a22 * b1 - a12 * b2) / (a11 * a22 - a12 * a12) AS w1,
                (a11 * b2 - a12 * b1) / (a11 * a22 - a12 * a12) AS w2 FROM a),
model AS (SELECT my - w1 * m1 - w2 * m2 AS b, w1, w2 FROM w)
"""


YEAR_KM_RIDGE_PREDICTIONS_SQL = (
    "WITH "
    + _two_feature_ridge_sql("train_listings WHERE selling_price IS NOT NULL", 506.0)
    + "SELECT row_id, b + w1 * year + w2 * km_driven AS prediction FROM score_listings, model"
)

_KEPT_ENGINE_SEATS_SQL = f"SELECT row_id, {ENGINE_VALUE_SQL} AS engine, seats FROM ({FIRST_OF_FEATURE_COPIES_SQL})"

FILLED_TRUNCATED_ENGINE_SEATS_SQL = f"""
WITH k AS ({_KEPT_ENGINE_SEATS_SQL}),
m AS (SELECT median(engine)::DOUBLE AS me, median(seats)::DOUBLE AS ms FROM k)
SELECT row_id, coalesce(engine, me) AS engine_filled, trunc(coalesce(engine, me))::BIGINT AS engine,
       coalesce(seats, ms) AS seats_filled, trunc(coalesce(seats, ms))::BIGINT AS seats
FROM k, m
"""

SCORE_ROWS_FILLED_WITH_TRAINING_MEDIANS_SQL = f"""
WITH k AS (SELECT year, km_driven, {MILEAGE_VALUE_SQL} AS mileage, {ENGINE_VALUE_SQL} AS engine,
                  {POWER_VALUE_SQL} AS max_power, seats FROM ({FIRST_OF_FEATURE_COPIES_SQL})),
m AS (SELECT median(year)::DOUBLE AS my, median(km_driven)::DOUBLE AS mk, median(mileage)::DOUBLE AS mm,
             median(engine)::DOUBLE AS me, median(max_power)::DOUBLE AS mp, median(seats)::DOUBLE AS ms FROM k),
s AS (SELECT row_id, year, km_driven, {MILEAGE_VALUE_SQL} AS mileage, {ENGINE_VALUE_SQL} AS engine,
             {POWER_VALUE_SQL} AS max_power, seats FROM score_listings)
SELECT row_id, coalesce(year::DOUBLE, my) AS year, coalesce(km_driven::DOUBLE, mk) AS km_driven,
       coalesce(mileage, mm) AS mileage, coalesce(engine, me) AS engine,
       coalesce(max_power, mp) AS max_power, coalesce(seats, ms) AS seats
FROM s, m
"""

_KEPT_PARSED_SQL = f"""
SELECT row_id, year, selling_price, km_driven, fuel, seller_type, transmission, owner,
       {MILEAGE_VALUE_SQL} AS mileage, {ENGINE_VALUE_SQL} AS engine, {POWER_VALUE_SQL} AS max_power, seats
FROM ({FIRST_OF_FEATURE_COPIES_SQL})
"""

_MEDIANS_SQL = """
SELECT median(selling_price)::DOUBLE AS m_selling_price, median(year)::DOUBLE AS m_year,
       median(km_driven)::DOUBLE AS m_km_driven, median(mileage)::DOUBLE AS m_mileage,
       median(engine)::DOUBLE AS m_engine, median(max_power)::DOUBLE AS m_max_power,
       median(seats)::DOUBLE AS m_seats
FROM k
"""

CLEANED_TRAINING_ROWS_SQL = f"""
WITH k AS ({_KEPT_PARSED_SQL}), m AS ({_MEDIANS_SQL})
SELECT row_id, year, coalesce(selling_price::DOUBLE, m_selling_price) AS selling_price, km_driven,
       fuel, seller_type, transmission, owner, coalesce(mileage, m_mileage) AS mileage,
       trunc(coalesce(engine, m_engine))::BIGINT AS engine, coalesce(max_power, m_max_power) AS max_power,
       trunc(coalesce(seats, m_seats))::BIGINT AS seats
FROM k, m
"""

FILLED_LABELS_SQL = f"SELECT row_id, selling_price AS label FROM ({CLEANED_TRAINING_ROWS_SQL})"

_FEATURES = ("year", "km_driven", "mileage", "engine", "max_power", "seats")

_SCALER_SQL = f"WITH c AS ({CLEANED_TRAINING_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, "
    f"CASE WHEN min({f}) = max({f}) THEN min({f})::DOUBLE ELSE avg({f}::DOUBLE) END AS mean, "
    f"CASE WHEN min({f}) = max({f}) THEN 1.0 ELSE stddev_pop({f}::DOUBLE) END AS scale FROM c"
    for f in _FEATURES
)

MEANS_AND_POPULATION_DEVIATIONS_SQL = _SCALER_SQL

_LEVELS_SQL = f"""
SELECT column_name, col_index::INTEGER AS col_index, level,
       row_number() OVER (PARTITION BY column_name ORDER BY level)::INTEGER AS level_rank,
       'x' || col_index || '_' || level AS feature_name,
       column_name = 'owner' AND level = max(level) OVER (PARTITION BY column_name) AS dropped
FROM (SELECT DISTINCT 'fuel' AS column_name, 0 AS col_index, fuel AS level FROM k
      UNION SELECT DISTINCT 'seller_type', 1, seller_type FROM k
      UNION SELECT DISTINCT 'transmission', 2, transmission FROM k
      UNION SELECT DISTINCT 'owner', 3, owner FROM k)
"""

TEXT_LEVELS_SQL = f"WITH k AS ({FIRST_OF_FEATURE_COPIES_SQL})\n" + _LEVELS_SQL

SCORE_INDICATORS_SQL = f"""
WITH k AS ({FIRST_OF_FEATURE_COPIES_SQL}), levels AS ({_LEVELS_SQL}),
cells AS (SELECT row_id, 'fuel' AS column_name, fuel AS value FROM score_listings
          UNION ALL SELECT row_id, 'seller_type', seller_type FROM score_listings
          UNION ALL SELECT row_id, 'transmission', transmission FROM score_listings
          UNION ALL SELECT row_id, 'owner', owner FROM score_listings)
SELECT c.row_id, l.feature_name, CASE WHEN c.value = l.level THEN 1.0 ELSE 0.0 END AS value
FROM cells c JOIN levels l ON c.column_name = l.column_name
WHERE NOT l.dropped
"""

STANDARDISED_SCORE_FEATURES_SQL = f"""
WITH k AS ({_KEPT_PARSED_SQL}), m AS ({_MEDIANS_SQL}),
sc AS ({_SCALER_SQL}),
st AS (SELECT {", ".join(f"max(CASE WHEN column_name = '{f}' THEN mean END) AS mu_{f}, max(CASE WHEN column_name = '{f}' THEN scale END) AS sd_{f}" for f in _FEATURES)} FROM sc),
s AS (SELECT row_id, coalesce(year::DOUBLE, m_year) AS year, coalesce(km_driven::DOUBLE, m_km_driven) AS km_driven,
             coalesce({MILEAGE_VALUE_SQL}, m_mileage) AS mileage,
             trunc(coalesce({ENGINE_VALUE_SQL}, m_engine)) AS engine,
             coalesce({POWER_VALUE_SQL}, m_max_power) AS max_power,
             trunc(coalesce(seats, m_seats)) AS seats
      FROM score_listings, m)
SELECT row_id, {", ".join(f"({f} - mu_{f}) / sd_{f} AS {f}" for f in _FEATURES)}
FROM s, st
"""


def residuals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training residuals per level of each text feature, to see where the model is biased.

    Columns: column_name, level, n_rows, mean_residual (label - prediction) and
    rmse, over the cleaned training rows.
    """
    result = _trained(spark, tables_dir)
    clean, m = result.clean, result.model
    residual = (F.col(SPEC.label).cast("double") - m.prediction(clean, cleaned=True)).alias("residual")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in SPEC.categorical])
    long = clean.select(residual, F.explode(cells).alias("cell"))
    return long.groupBy("cell.column_name", "cell.level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
    )


def holdout_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the full price model and of the year/km ridge on the same priced score rows.

    One row per model ('full', 'year_km'): n_rows, r2 and mse, with the edge cases of
    ``fit_metrics``.  Shows what unit parsing, gap filling and encoding add over the
    two raw columns.
    """
    m = _model(spark, tables_dir)
    priced = _score(spark, tables_dir).where(F.col(SPEC.label).isNotNull())
    label = F.col(SPEC.label).cast("double")
    full = fit_metrics(priced, label, m.prediction(priced))
    train = read_table(spark, tables_dir, "train_listings").where(F.col(SPEC.label).isNotNull())
    weights, b = fit_ridge(train, ["year", "km_driven"], SPEC.label, SPEC.alpha)
    slice_ = fit_metrics(priced, label, linear_prediction(weights, b))
    rows = [(name, r["n_rows"], r["r2"], r["mse"]) for name, r in (("full", full), ("year_km", slice_))]
    return spark.createDataFrame(rows, "model string, n_rows bigint, r2 double, mse double")


def score_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows the trained model cannot score, with the reason (first failing column).

    Finds in one narrow pass what would otherwise stop a scoring job at its first bad
    row: unit text the parse rules reject, or a text value that is not a training
    level (a missing one included).
    """
    from ridgeline.plans.export_reports import row_problem

    m = _model(spark, tables_dir)
    problem = row_problem(m)
    return _score(spark, tables_dir).select(SPEC.key, problem.alias("problem")).where(F.col("problem").isNotNull())
