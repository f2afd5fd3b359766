import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators.quantiles import Summary, approx_quantiles, exact_medians, exact_medians_by_time


def _frame(spark, columns):
    n = max(len(v) for v in columns.values())
    rows = [tuple(columns[c][i] if i < len(columns[c]) else None for c in columns) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))


def test_hand_cases(spark):
    df = _frame(spark, {"x": [1.0, 2.0, 3.0, 10.0, None], "seats": [5.0, 6.0, None], "none": [None]})
    got = exact_medians(df, ["x", "seats", "none"])
    assert got["x"] == (4, 2.5)
    assert got["seats"] == (2, 5.5)
    assert got["none"] == (0, None)
    nan = _frame(spark, {"x": [1.0, 2.0, 3.0, 10.0, float("nan")]})
    assert exact_medians(nan, ["x"])["x"] == (4, 2.5)


@pytest.mark.parametrize("n", [1, 2, 7, 5000, 5001])
def test_matches_numpy_when_brackets_must_narrow(spark, n):
    rng = np.random.default_rng(n)
    values = {
        "unique": rng.normal(size=n),
        "skewed": np.floor(rng.exponential(1000, size=n)),
        "two_valued": rng.integers(0, 2, size=n).astype(float),
    }
    df = spark.createDataFrame([tuple(float(v[i]) for v in values.values()) for i in range(n)],
                               ", ".join(f"{c} double" for c in values)).repartition(6)
    got = exact_medians(df, list(values), max_collect=64, sketch_size=32)
    for c, v in values.items():
        assert got[c] == (n, float(np.median(v)))


def test_hot_value(spark):
    # A third of the rows share one value.
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise(F.col("id") * 1.0).alias("x"))
    expected = float(np.median([7.0 if i % 3 == 0 else float(i) for i in range(30000)]))
    assert exact_medians(df, ["x"], max_collect=100)["x"] == (30000, expected)


def test_approx_quantiles_rank_error(spark):
    df = spark.range(100000).select(((F.col("id") * 7919) % 100000).cast("double").alias("x"))
    got = approx_quantiles(df, ["x"], [0.1, 0.5, 0.9])["x"]
    for q, v in zip([0.1, 0.5, 0.9], got):
        assert abs(v - q * 100000) <= 0.01 * 100000


def test_rough_proposals_stay_exact(spark):
    rng = np.random.default_rng(7)
    values = rng.lognormal(10, 2, size=40001)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    assert exact_medians(df, ["x"], max_collect=200, sketch_size=32)["x"] == (40001, float(np.median(values)))


def test_sparse_column(spark):
    # 30,000 rows, of which only 5 carry a value of the sparse column.
    df = spark.range(30000).select(
        F.when(F.col("id") % 6000 == 0, F.col("id") * 1.0).alias("sparse"), (F.col("id") * 1.0).alias("dense")
    )
    got = exact_medians(df, ["sparse", "dense"], max_collect=100, sketch_size=32)
    assert got["sparse"] == (5, 12000.0)
    assert got["dense"] == (30000, 14999.5)


def test_approx_quantiles_of_a_sparse_column(spark):
    df = spark.range(30000).select(F.when(F.col("id") % 6000 == 0, F.col("id") * 1.0).alias("sparse"))
    assert approx_quantiles(df, ["sparse"], [0.5])["sparse"][0] is not None


def test_approx_quantiles_of_a_large_table(spark):
    n = 1_500_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("x"))
    probabilities = [0.0, 0.01, 0.5, 0.99, 1.0]
    got = approx_quantiles(df, ["x"], probabilities)["x"]
    assert all(abs(v - q * n) <= 0.005 * n for q, v in zip(probabilities, got, strict=True))
    assert approx_quantiles(df.limit(0), ["x"], [0.5])["x"] == [None]


def test_medians_of_overlapping_spans_are_those_of_their_rows(spark):
    rows = [(i % 3, 3 + i % 2, float(i * 37 % 101) if i % 5 else None, 4) for i in range(400)] + [(2, 3, None, 9)]
    df = spark.createDataFrame(rows, "a int, b int, x double, y int")
    for max_collect in (50_000, 20):  # with 20, some medians need further passes
        found = exact_medians_by_time(df, ["x", "y"], "a", "b", [0, 1, 2, 3], max_collect=max_collect)
        for t in range(4):
            own = [r for r in rows if r[0] <= t < r[1]]
            x = [r[2] for r in own if r[2] is not None]
            assert found[t]["x"] == Summary(len(x), min(x), max(x), float(np.median(x)))
            assert found[t]["y"] == Summary(len(own), 4, max(r[3] for r in own), 4.0)
