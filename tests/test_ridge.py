import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators.ridge import fit_metrics, fit_ridge, linear_prediction, moments, solve_ridge
from ridgeline.operators.wide_ridge import VocabularyTooLarge, fit_wide_ridge


def closed_form(x, y, alpha):
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, y.mean() - x.mean(axis=0) @ w


def test_hand_case_and_metrics(spark):
    df = spark.createDataFrame([(-1.0, 1.0), (0.0, 2.0), (1.0, 3.0)], "x double, y double")
    w, b = fit_ridge(df, ["x"], "y", 2.0)
    assert w["x"] == pytest.approx(0.5) and b == pytest.approx(2.0)
    m = fit_metrics(df, F.col("y"), linear_prediction(w, b))
    assert m["n_rows"] == 3 and m["mse"] == pytest.approx(1 / 6) and m["r2"] == pytest.approx(0.75)


def test_large_offsets_and_constant_columns(spark):
    df = spark.createDataFrame([(-1.0 + 1e9, 7.0, 1.0), (1e9, 7.0, 2.0), (1.0 + 1e9, 7.0, 3.0)], "x double, z double, y double")
    w, b = fit_ridge(df, ["x", "z"], "y", 2.0)
    assert w["x"] == pytest.approx(0.5, rel=1e-12) and w["z"] == 0.0
    preds = [r[0] for r in df.select(linear_prediction(w, b)).collect()]
    assert preds == pytest.approx([1.5, 2.0, 2.5], rel=1e-12)


def test_constant_label(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, y double")
    w, b = fit_ridge(df, ["x"], "y", 506.0)
    assert w["x"] == 0.0 and b == 7.0
    assert fit_metrics(df, F.col("y"), linear_prediction(w, b))["r2"] == 1.0
    one = spark.createDataFrame([(1.0, 7.0)], "x double, y double")
    assert fit_metrics(one, F.col("y"), F.lit(7.0))["r2"] is None
    empty = one.where("x > 5")
    assert fit_metrics(empty, F.col("y"), F.lit(7.0)) == {"n_rows": 0, "r2": None, "mse": None}


def test_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(1990, 2026, 3000), rng.exponential(60000, 3000), rng.normal(18, 3, 3000)])
    y = 40000 * (x[:, 0] - 2000) - 0.9 * x[:, 1] + 5000 * x[:, 2] + rng.normal(0, 1e5, 3000)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    w, b = fit_ridge(df.repartition(7), ["a", "b", "c"], "y", 506.0)
    ew, eb = closed_form(x, y, 506.0)
    assert [w["a"], w["b"], w["c"]] == pytest.approx(list(ew), rel=1e-9)
    assert b == pytest.approx(eb, rel=1e-9)


def test_scaled_features_from_raw_moments(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(50, 10, size=(500, 2))
    y = x @ np.array([3.0, -2.0]) + rng.normal(size=500)
    df = spark.createDataFrame([(float(a), float(c), float(t)) for (a, c), t in zip(x, y)], "a double, c double, y double")
    m = moments(df, [F.col("a"), F.col("c")], F.col("y"))
    mu, sd = x.mean(axis=0), x.std(axis=0)
    w, b = solve_ridge(m, 506.0, mu, sd)
    ew, eb = closed_form((x - mu) / sd, y, 506.0)
    assert list(w) == pytest.approx(list(ew), rel=1e-9) and b == pytest.approx(eb, rel=1e-9)


def test_wide_factor_matches_dense_solution(spark):
    rng = np.random.default_rng(11)
    n, levels = 2000, 60
    lvl = rng.zipf(1.5, n) % levels  # skewed popularity
    dense = rng.normal(size=(n, 2))
    y = dense @ np.array([2.0, -1.0]) + (lvl * 0.3) + rng.normal(size=n) + 100
    df = spark.createDataFrame(
        [(f"L{int(l)}", float(a), float(c), float(t)) for l, (a, c), t in zip(lvl, dense, y)],
        "name string, a double, c double, y double",
    )
    w, b, per_level = fit_wide_ridge(df, [F.col("a"), F.col("c")], F.col("name"), F.col("y"), 5.0)
    names = sorted(set(f"L{int(l)}" for l in lvl))
    onehot = np.array([[1.0 if f"L{int(l)}" == nm else 0.0 for nm in names] for l in lvl])
    design = np.column_stack([np.ones(n), dense, onehot])
    penalty = np.diag([0.0] + [5.0] * (design.shape[1] - 1))
    exact = np.linalg.solve(design.T @ design + penalty, design.T @ y)
    assert b == pytest.approx(exact[0], rel=1e-8)
    assert list(w) == pytest.approx(list(exact[1:3]), rel=1e-8)
    got = {r["level"]: r["weight"] for r in per_level.collect()}
    assert [got[nm] for nm in names] == pytest.approx(list(exact[3:]), rel=1e-7, abs=1e-9)
    with pytest.raises(VocabularyTooLarge):
        fit_wide_ridge(df, [F.col("a")], F.col("name"), F.col("y"), 5.0, max_levels=10)


def test_agrees_with_mllib_normal_solver(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rng = np.random.default_rng(21)
    x = rng.normal(size=(2000, 3)) * [3.0, 1.0, 0.5]
    y = x @ np.array([4.0, -2.0, 1.0]) + rng.normal(size=2000) * 2 + 10
    xc, yc = x - x.mean(axis=0), y - y.mean()
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(xc, yc)], "a double, b double, c double, y double")
    w, b = fit_ridge(df, ["a", "b", "c"], "y", 506.0)
    # MLlib minimises the mean loss and scales the label by its deviation: convert alpha.
    reg = 506.0 * float(yc.std()) / len(yc)
    assembled = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    lr = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=reg,
                          elasticNetParam=0.0, standardization=False).fit(assembled)
    assert [w["a"], w["b"], w["c"]] == pytest.approx(list(lr.coefficients), rel=1e-9)
    assert b == pytest.approx(lr.intercept, abs=1e-9)
