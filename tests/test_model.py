import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridgeline.model import PriceModel
from ridgeline.operators.features import fit_levels
from ridgeline.plans.training import train
from ridgeline.sources.model_store import latest_version, load_model, read_state, save_model
from ridgeline.spec import ListingSpec, UnitRule

SMALL = ListingSpec(
    passthrough=(),
    dropped=("name",),
    units={"power": UnitRule((" bhp", "bhp"), empty_is_null=True)},
    numeric=("x", "power", "seats"),
    categorical=("fuel", "transmission"),
    integer=("seats",),
)
SCHEMA = "row_id bigint, name string, selling_price bigint, x double, power string, seats double, fuel string, transmission string"


def _rows(spark):
    rows = [
        (0, "a", 100, 1.0, "74 bhp", 5.0, "Petrol", "Manual"),
        (1, "a", 100, 1.0, "74 bhp", 5.0, "Petrol", "Manual"),  # exact repeat
        (2, "b", 200, 2.0, "80 bhp", 6.0, "Petrol", "Automatic"),
        (3, "c", 330, 3.0, None, None, "Diesel", "Manual"),
        (4, "c", 999, 3.0, None, None, "Diesel", "Manual"),  # same car, other price
        (5, "d", None, 10.0, " bhp", 7.0, "Diesel", "Automatic"),
        (6, "e", 150, 4.0, "90 bhp", 4.0, "Petrol", "Manual"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_train_fills_truncates_and_encodes(spark):
    result = train(_rows(spark), SMALL)
    m = result.model
    assert result.report["n_rows"] == 5
    assert m.medians == {"selling_price": 175.0, "x": 3.0, "power": 80.0, "seats": 5.5}
    clean = {r["row_id"]: r for r in result.clean.collect()}
    assert clean[3]["seats"] == 5 and clean[3]["power"] == 80.0 and clean[5]["selling_price"] == 175.0
    assert [f.name for f in m.features()] == ["x", "power", "seats", "x0_Diesel", "x0_Petrol", "x1_Automatic"]
    assert m.dropped_level == ("transmission", "Manual")
    assert m.means["seats"] == pytest.approx(sum([5, 6, 5, 7, 4]) / 5)


def test_levels_and_unseen_levels(spark):
    df = spark.createDataFrame([("Petrol", "Manual"), ("Petrol", "Automatic"), ("Diesel", "Manual")], "fuel string, transmission string")
    assert fit_levels(df, ["fuel", "transmission"]) == {"fuel": ["Diesel", "Petrol"], "transmission": ["Automatic", "Manual"]}
    model = PriceModel(spec=ListingSpec(numeric=(), units={}, categorical=("fuel", "transmission"), integer=()),
                       medians={}, means={}, scales={}, levels=fit_levels(df, ["fuel", "transmission"]))
    assert [f.name for f in model.features()] == ["x0_Diesel", "x0_Petrol", "x1_Automatic"]
    encoded = df.select(model.feature_columns(df)[0].alias("d"), model.feature_columns(df)[2].alias("a")).collect()
    assert [tuple(r) for r in encoded] == [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0)]
    for bad in [("LPG", "Manual"), (None, "Manual")]:
        unseen = spark.createDataFrame([bad], "fuel string, transmission string")
        with pytest.raises(PySparkException):
            unseen.select(model.guarded()["fuel"]).collect()


def test_constant_column_scales_by_one(spark):
    df = _rows(spark).withColumn("x", F.lit(7.0))
    m = train(df, SMALL).model
    assert m.means["x"] == 7.0 and m.scales["x"] == 1.0
    assert m.weights[0] == 0.0


def test_saved_state_scores_identically(spark, scratch):
    result = train(_rows(spark), SMALL)
    version = save_model(spark, result.model, scratch)
    assert latest_version(spark, scratch) == version
    loaded = load_model(spark, scratch, SMALL)
    score = _rows(spark)
    a = {r["row_id"]: r["prediction"] for r in result.model.score(score).collect()}
    b = {r["row_id"]: r["prediction"] for r in loaded.score(score.repartition(3)).collect()}
    assert a == b and len(a) == 7
    kinds = {r["kind"] for r in read_state(spark, scratch).collect()}
    assert kinds == {"median", "mean", "scale", "level", "weight", "intercept"}


def test_incomplete_version_is_never_read(spark, scratch):
    result = train(_rows(spark), SMALL)
    save_model(spark, result.model, scratch)
    good = latest_version(spark, scratch)
    # A later save that stopped before committing leaves a folder without _SUCCESS.
    spark.createDataFrame([("weight", 1, "x", None, 9.0)], "kind string, position int, column string, level string, value double") \
        .write.parquet(f"{scratch}/model-99999999999999999999-partial")
    import os
    os.remove(f"{scratch}/model-99999999999999999999-partial/_SUCCESS")
    assert latest_version(spark, scratch) == good


def test_scoring_is_one_narrow_projection(spark, scratch):
    m = train(_rows(spark), SMALL).model
    path = f"{scratch}/rows"
    _rows(spark).write.parquet(path)
    plan = m.score(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_spec_from_column_types(spark, sf001):
    train = spark.read.parquet(f"{sf001}/train_listings.parquet")
    spec = ListingSpec.for_table(train)
    assert spec.numeric == ("year", "km_driven", "mileage", "engine", "max_power", "seats")
    assert spec.categorical == ("fuel", "seller_type", "transmission", "owner")


def test_too_many_levels_is_a_clear_error(spark):
    df = spark.range(50).select((F.col("id") % 20).cast("string").alias("a"), F.lit("x").alias("b"))
    with pytest.raises(ValueError, match="max_levels"):
        fit_levels(df, ["a", "b"], max_levels=10)
    assert fit_levels(df, ["a", "b"], max_levels=20)["b"] == ["x"]


def test_training_does_not_depend_on_partitioning_or_order(spark):
    df = _rows(spark)
    a = train(df, SMALL).model
    b = train(df.orderBy(F.col("row_id").desc()).repartition(3), SMALL).model
    assert a.levels == b.levels and a.medians == b.medians
    assert list(a.weights) == pytest.approx(list(b.weights), rel=1e-9, abs=1e-9)
    assert a.intercept == pytest.approx(b.intercept, rel=1e-12)


def test_gaps_in_whole_numbers_are_filled_with_the_exact_median(spark):
    rows = [(i, "a", 100 * i, 1.0 * i, "80 bhp", 5.0, "Petrol", "Manual", y) for i, y in enumerate([2014, 2015, None, 2010, 2020])]
    df = spark.createDataFrame(rows, SCHEMA + ", year bigint")
    spec = ListingSpec(**{**SMALL.__dict__, "numeric": (*SMALL.numeric, "year")})
    result = train(df, spec)
    assert result.model.medians["year"] == 2014.5
    assert {r["row_id"]: r["year"] for r in result.clean.collect()}[2] == 2014.5
