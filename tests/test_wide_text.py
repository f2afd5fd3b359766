import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridgeline.plans.price_variants import price_with_variant_names
from ridgeline.plans.training import train
from ridgeline.plans.jobs import train_job
from ridgeline.sources.model_store import load_model, save_model
from ridgeline.spec import ListingSpec

SPEC = dict(dropped=(), kept_for_reports=(), units={}, numeric=("x", "year"), integer=(), max_levels=6)
SCHEMA = "row_id bigint, selling_price double, x double, year bigint, fuel string, town string, maker string"


def rows_of(spark, n=400):
    """Made up for the test: one town has a third of the rows; fuel depends on the town."""
    rng = np.random.default_rng(5)
    town = np.where(rng.random(n) < 0.33, 7, rng.integers(0, 60, n))
    x, year = rng.normal(50, 20, n), rng.integers(1990, 2024, n)
    price = 1e5 + 300 * x + 50 * (year - 2000) + 900 * town + rng.normal(0, 500, n)
    rows = [
        (i, float(price[i]), None if i == 3 else float(x[i]), None if i % 40 == 5 else int(year[i]), "abc"[(town[i] + i % 2) % 3], f"t{town[i]}", "mnop"[i % 4])
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def solved_by_hand(rows, spec):
    """Predictions, r2 and mse of the rows from a dense solution."""
    table = rows.orderBy("row_id").toPandas()
    columns = []
    for c in spec.numeric:
        v = table[c].astype(float)
        v = v.fillna(v.median())
        columns.append((v - v.mean()) / v.std(ddof=0))
    for c in spec.categorical:
        levels = sorted(set(table[c]))
        columns += [(table[c] == level).astype(float) for level in (levels[:-1] if c == spec.categorical[-1] else levels)]
    x, y = np.column_stack(columns), table["selling_price"].to_numpy()
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + spec.alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    predicted = y.mean() + centred @ w
    error = ((y - predicted) ** 2).mean()
    return predicted, 1 - error / y.var(), error


@pytest.mark.parametrize("texts", [("town", "fuel", "maker"), ("fuel", "town"), ("fuel", "maker", "town"), ("town",)])
def test_any_number_of_levels_equals_a_dense_solution(spark, scratch, texts):
    spec = ListingSpec(**SPEC, categorical=texts, alpha=3.0)
    rows = rows_of(spark).select("row_id", "selling_price", "x", "year", *texts)
    result = train_job(spark, rows.repartition(4), scratch, spec, keep_staged=False)
    predicted, r2, mse = solved_by_hand(rows, spec)
    assert result.model.wide == "town" and result.report["n_rows"] == 400
    assert result.report["r2"] == pytest.approx(r2, rel=1e-9) and result.report["mse"] == pytest.approx(mse, rel=1e-9)
    loaded = load_model(spark, scratch)  # all that is left: the staged rows and weights are gone
    got = [r["prediction"] for r in loaded.score(rows).orderBy("row_id").collect()]
    assert np.allclose(got, predicted, rtol=1e-10)


def test_unknown_values_of_a_wide_feature(spark):
    rows = rows_of(spark)
    strange = rows.limit(2).withColumn("town", F.when(F.col("row_id") == 0, "elsewhere"))
    for open_text in ((), ("town",)):
        spec = ListingSpec(**SPEC, categorical=("town", "fuel", "maker"), open_text=open_text)
        model = train(rows, spec).model
        if open_text:
            assert [r["prediction"] for r in model.score(strange).collect()] == [None, None]
        else:
            with pytest.raises(PySparkException, match="unseen level in town"):
                model.score(strange).collect()


def test_a_save_that_stops_between_its_tables_leaves_the_old_model(spark, scratch):
    spec = ListingSpec(**SPEC, categorical=("town", "fuel", "maker"))
    rows = rows_of(spark)
    model = train(rows, spec).model
    save_model(spark, model, scratch)
    before = load_model(spark, scratch).score(rows).orderBy("row_id").collect()
    model.level_weights.withColumn("weight", F.lit(0.0)).write.parquet(f"{scratch}/levels-99999999999999999999-stopped")
    assert load_model(spark, scratch).score(rows).orderBy("row_id").collect() == before
    assert len([d for d in os.listdir(scratch) if d.startswith("model-")]) == 1


def test_fifty_thousand_levels(spark):
    n = F.col("id") % 50_000
    rows = spark.range(150_000).select(
        F.col("id").alias("row_id"), (n % 100 * 10.0 + F.col("id") % 7).alias("selling_price"), (F.col("id") % 7).cast("double").alias("x"),
        (F.col("id") % 11).alias("year"), F.concat(F.lit("ad "), n.cast("string")).alias("town"),
    )
    result = train(rows, ListingSpec(**{**SPEC, "max_levels": 1000}, categorical=("town",), alpha=0.001))
    assert result.model.level_weights.count() == 50_000
    assert result.report["r2"] > 0.999


def test_two_wide_features_are_a_clear_error(spark):
    rows = rows_of(spark).withColumn("maker", F.col("row_id").cast("string"))
    with pytest.raises(ValueError, match="only one may"):
        train(rows, ListingSpec(**SPEC, categorical=("town", "fuel", "maker")))


def test_prices_by_variant_name(spark, sf001):
    found = {r["row_id"]: r["prediction"] for r in price_with_variant_names(spark, sf001).collect()}
    train_names = {r[0] for r in spark.read.parquet(f"{sf001}/train_listings.parquet").select("name").distinct().collect()}
    score = spark.read.parquet(f"{sf001}/score_listings.parquet").select("row_id", "name").collect()
    assert len(found) == len(score)
    assert all((found[r["row_id"]] is None) == (r["name"] not in train_names) for r in score)
