import numpy as np
import pytest

from ridgeline.plans.alpha_search import ALPHAS, alpha_search
from ridgeline.plans.jobs import model_for
from ridgeline.sources.model_store import load_model


def errors_by_hand(spark, sf_dir, alpha):
    """Mean squared error over five folds, with every row predicted by a dense fit on the others."""
    _, result = model_for(spark, f"{sf_dir}/train_listings.parquet")
    m = result.model
    columns = m.feature_columns(result.clean, cleaned=True)
    rows = result.clean.select("row_id", "selling_price", *[c.alias(f"f{i}") for i, c in enumerate(columns)])
    data = rows.orderBy("row_id").toPandas().to_numpy(dtype=float)
    y, x, fold = data[:, 1], data[:, 2:], np.arange(len(data)) % 5
    total = 0.0
    for f in range(5):
        seen, own = fold != f, fold == f
        centre = x[seen].mean(axis=0)
        c = x[seen] - centre
        w = np.linalg.solve(c.T @ c + alpha * np.eye(x.shape[1]), c.T @ (y[seen] - y[seen].mean()))
        total += ((y[own] - y[seen].mean() - (x[own] - centre) @ w) ** 2).sum()
    return len(data), total / len(data)


def test_every_row_is_predicted_by_fits_that_did_not_see_it(spark, sf001, scratch):
    found = {r["alpha"]: (r["n_rows"], r["mse"]) for r in alpha_search(spark, sf001, f"{scratch}/runs", f"{scratch}/model").collect()}
    assert set(found) == set(ALPHAS)
    for alpha, (n_rows, mse) in found.items():
        expected = errors_by_hand(spark, sf001, alpha)
        assert n_rows == expected[0] and mse == pytest.approx(expected[1], rel=1e-8)
    best = load_model(spark, f"{scratch}/model")
    assert best.spec.alpha == min(found, key=lambda a: found[a][1])
    assert alpha_search(spark, sf001, f"{scratch}/runs", f"{scratch}/model").count() == len(ALPHAS)
    assert spark.read.parquet(f"{scratch}/runs").count() == 2 * len(ALPHAS)  # the earlier run is still there
