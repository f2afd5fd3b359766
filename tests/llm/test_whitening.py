import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm.eigen import leading_eigenvectors
from ridgeline.llm.queries import whitened_embeddings
from ridgeline.llm.whitening import whiten, whole_steps

SCHEMA = "vec_id bigint, whitened string, embedding array<float>"


@pytest.mark.parametrize("size, wanted", [(64, 32), (300, 12), (3, 32), (1, 1)])
def test_leading_eigenvectors_equal_a_dense_solution(size, wanted):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((2 * size, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows
    values, vectors = leading_eigenvectors(lambda block: matrix @ block, size, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * expected[0]


def whitened_by_hand(rows, components):
    """Deviations, shares and components (up to their sign) from whole numbers and a dense solver."""
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) for c in row] for row in rows], dtype=object)
    n, gap = len(x), len(x) * x - x.sum(axis=0)
    centred = gap.astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, int((values > 1e-9).sum()))
    return (gap * gap).sum(axis=1), values[:kept] / values.sum(), centred @ vectors[:, :kept] / np.sqrt(values[:kept])


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(7)
    good = [[float(v) for v in row] for row in rng.normal(3, [0.1, 0.5, 1, 2, 4], (60, 5))] * 2  # each twice
    good = [row[:4] + [row[0]] for row in good]  # one entry repeats another: only four components vary
    # Made up for the test: vectors that can't be used, and one of another length.
    odd = [None, [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [], [1.0]]
    rows = [(i, "theirs", v) for i, v in enumerate(good)] + [(None, None, v) for v in odd]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = whiten(table.select("vec_id", "whitened", whole_steps(F.col("embedding"), 64, 10**6).alias("vector")), 4)
    found = found.orderBy("vec_id").toPandas()
    deviations, explained, components = whitened_by_hand(good, 4)
    assert found["vec_id"].tolist() == list(range(120))
    assert set(found["n"]) == {120}
    assert [int(d) for d in found["deviation"]] == list(deviations)
    assert np.allclose(found["explained"][0], explained)
    got = np.array(found["whitened"].tolist())
    assert np.allclose(got * np.sign((got * components).sum(axis=0)), components, atol=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, None, [1.0, 2.0]), (2, None, [1.0, 2.0])], SCHEMA)
    for table, rows in ((same, 2), (same.limit(0), 0), (same.limit(1), 1)):
        found = whiten(table.select("vec_id", whole_steps(F.col("embedding"), 64).alias("vector"))).collect()
        assert [(r["deviation"], r["whitened"]) for r in found] == [(0, [])] * rows


def test_embeddings_report(spark, odd_dir):
    found = whitened_embeddings(spark, odd_dir)
    usable = spark.read.parquet(f"{odd_dir}/embeddings.parquet").filter(whole_steps(F.col("embedding"), 64).isNotNull())
    each = found.groupBy("component").agg(F.count("*").alias("n"), F.avg("whitened").alias("m"), F.var_pop("whitened").alias("v")).collect()
    assert sorted(r["component"] for r in each) == list(range(1, 33))
    for r in each:
        assert r["n"] == usable.count()
        assert abs(r["m"]) < 1e-9 and abs(r["v"] - 1) < 1e-9
