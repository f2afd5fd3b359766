"""Reports without expected-result SQL, checked against brute-force computations in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.plans import export_reports as er
from ridgeline.plans import listing_reports as lr
from ridgeline.plans import model_reports as mr
from ridgeline.spec import CAR_LISTINGS as SPEC

NUMERIC = list(SPEC.numeric)
TEXT = list(SPEC.categorical)


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return mr.clean_training_rows(spark, sf001).toPandas().sort_values("row_id")


def _design(rows, levels, means=None, scales=None, dropped=True, text=TEXT):
    x = rows[NUMERIC].to_numpy(dtype=float)
    if means is None:
        means, scales = x.mean(axis=0), x.std(axis=0)
        scales = np.where(scales == 0, 1.0, scales)
    blocks, names = [(x - means) / scales], list(NUMERIC)
    for i, c in enumerate(text):
        for level in levels[c]:
            if dropped and c == text[-1] and level == levels[c][-1]:
                continue
            blocks.append((rows[c].to_numpy() == level).astype(float)[:, None])
            names.append(f"x{i}_{level}")
    return np.hstack(blocks), names, means, scales


def _ridge(x, y, alpha):
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, y.mean() - x.mean(axis=0) @ w


def test_training_report_matches_numpy(spark, sf001, clean_rows):
    levels = {c: sorted(clean_rows[c].unique()) for c in TEXT}
    x, names, _, _ = _design(clean_rows, levels)
    y = clean_rows["selling_price"].to_numpy(dtype=float)
    w, b = _ridge(x, y, 506.0)
    fit = {r["feature"]: r["weight"] for r in mr.ridge_fit(spark, sf001).collect()}
    assert fit["intercept"] == pytest.approx(b, rel=1e-9)
    assert [fit[n] for n in names] == pytest.approx(list(w), rel=1e-7, abs=1e-6)
    p = x @ w + b
    report = mr.train_price_model(spark, sf001).collect()[0]
    sse = ((y - p) ** 2).sum()
    assert report["n_rows"] == len(y)
    assert report["mse"] == pytest.approx(sse / len(y), rel=1e-9)
    assert report["r2"] == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    preds = mr.ridge_predict(spark, sf001).toPandas().sort_values("row_id")
    assert preds["prediction"].to_numpy() == pytest.approx(p, rel=1e-9)
    assert (preds["label"] - preds["prediction"]).to_numpy() == pytest.approx(preds["residual"].to_numpy())


def test_assembled_vectors(spark, sf001, clean_rows):
    levels = {c: sorted(clean_rows[c].unique()) for c in TEXT}
    x, _, _, _ = _design(clean_rows, levels)
    got = mr.assemble_features(spark, sf001).toPandas().sort_values("row_id")
    assert np.vstack(got["features"].to_numpy()) == pytest.approx(x, rel=1e-9, abs=1e-12)


def test_weights_in_original_units_reproduce_predictions(spark, sf001, clean_rows):
    per_unit = {r["feature"]: r["weight_per_unit"] for r in mr.weights_in_original_units(spark, sf001).collect()}
    total = np.full(len(clean_rows), per_unit["intercept"])
    for c in NUMERIC:
        total += per_unit[c] * clean_rows[c].to_numpy(dtype=float)
    for i, c in enumerate(TEXT):
        for level in clean_rows[c].unique():
            total += per_unit.get(f"x{i}_{level}", 0.0) * (clean_rows[c].to_numpy() == level)
    preds = mr.ridge_predict(spark, sf001).toPandas().sort_values("row_id")["prediction"].to_numpy()
    assert total == pytest.approx(preds, rel=1e-9)


def test_wide_vocabulary_fit_is_exact(spark, sf001, clean_rows):
    names_by_row = (
        lr.dedup_features(spark, sf001).select("row_id", "name").toPandas().set_index("row_id").loc[clean_rows["row_id"]]
    )
    rows = clean_rows.assign(name=names_by_row["name"].to_numpy())
    text = ["name"] + TEXT
    levels = {c: sorted(rows[c].unique()) for c in text}
    means = rows[NUMERIC].to_numpy(dtype=float).mean(axis=0)
    scales = rows[NUMERIC].to_numpy(dtype=float).std(axis=0)
    x, names, _, _ = _design(rows, levels, means, scales, text=text)
    w, b = _ridge(x, rows["selling_price"].to_numpy(dtype=float), 506.0)
    got = {r["feature"]: r["weight"] for r in mr.ridge_fit_wide_vocabulary(spark, sf001).collect()}
    assert len(got) == len(names) + 1
    assert got["intercept"] == pytest.approx(b, rel=1e-3)
    biggest = np.abs(w).max()
    assert max(abs(got[n] - wi) for n, wi in zip(names, w)) <= 1e-3 * biggest


def test_holdout_metrics_and_refit(spark, sf001):
    scores = mr.score_new_listings(spark, sf001).toPandas().set_index("row_id")
    score = spark.read.parquet(f"{sf001}/score_listings.parquet").toPandas().set_index("row_id")
    priced = score[score["selling_price"].notna()]
    y = priced["selling_price"].to_numpy(dtype=float)
    p = scores.loc[priced.index, "prediction"].to_numpy()
    got = mr.holdout_metrics(spark, sf001).collect()[0]
    sse = ((y - p) ** 2).sum()
    assert got["n_rows"] == len(y) and got["mse"] == pytest.approx(sse / len(y), rel=1e-9)
    assert got["r2"] == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    refit = mr.refit_model_frozen_preprocessing(spark, sf001).collect()[0]
    listing = [c for c in score.columns if c not in ("ad_id", "listed_at", "received_at")]
    kept = priced.reset_index().sort_values("row_id").drop_duplicates(
        subset=[c for c in listing if c not in ("row_id", "selling_price")], keep="first"
    )
    assert refit["n_rows"] == len(kept) and refit["alpha"] == 506.0
    assert 0.0 < refit["r2"] <= 1.0


def test_approximate_reports_within_stated_error(spark, sf001):
    train = spark.read.parquet(f"{sf001}/train_listings.parquet").toPandas()
    prices = np.sort(train["selling_price"].dropna().to_numpy())
    n = len(prices)
    got = [(r["q"], r["value"]) for r in lr.approx_price_quantiles(spark, sf001).orderBy("q").collect()]
    assert [q for q, _ in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        lo, hi = np.searchsorted(prices, v, "left") + 1, np.searchsorted(prices, v, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    distinct = {r["table_name"]: r["approx_distinct"] for r in lr.approx_distinct_names(spark, sf001).collect()}
    exact = train["name"].nunique()
    assert abs(distinct["train_listings"] - exact) <= 0.05 * exact
    medians = {r["column_name"]: r["approx_median"] for r in lr.approx_feature_medians(spark, sf001).collect()}
    exact_medians = {r["column_name"]: r for r in lr.median_fit(spark, sf001).collect()}
    for c, r in exact_medians.items():
        assert (medians[c] is None) == (r["n_values"] == 0)


def test_export_checks_agree_with_the_rules(spark, sf001):
    summary = er.ingest_file_summary(spark, sf001).collect()
    for r in summary:
        assert r["n_lines"] == 1 + r["n_rows"] + r["n_field_count"] + r["n_bad_number"] + r["n_blank"]
        assert r["header_ok"]
    ingested = er.ingest_listing_csv(spark, sf001).toPandas()
    assert sum(r["n_rows"] for r in summary) == len(ingested)
    unseen = {(r["column_name"], r["value"]): r["n_rows"] for r in er.unseen_level_check(spark, sf001).collect()}
    train = spark.read.parquet(f"{sf001}/train_listings.parquet").toPandas()
    for c in TEXT:
        known = set(train[c])
        counts = ingested[c].value_counts(dropna=False)
        for value, n in counts.items():
            value = None if value is None or (isinstance(value, float) and np.isnan(value)) else value
            if value not in known:
                assert unseen[(c, value)] == n
            else:
                assert (c, value) not in unseen
    scan = er.csv_scan(spark, sf001).toPandas().sort_values(["file_name", "line_no"])
    assert scan["file_order"].tolist() == list(range(len(scan)))


def test_residuals_by_level(spark, sf001):
    preds = mr.ridge_predict(spark, sf001).toPandas().set_index("row_id")
    clean = mr.clean_training_rows(spark, sf001).toPandas().set_index("row_id")
    got = {(r["column_name"], r["level"]): r for r in mr.residuals_by_level(spark, sf001).collect()}
    for c in TEXT:
        for level, rows in clean.groupby(c):
            res = preds.loc[rows.index, "residual"].to_numpy()
            r = got[(c, level)]
            assert r["n_rows"] == len(res)
            assert r["mean_residual"] == pytest.approx(res.mean(), rel=1e-6, abs=1e-6)
            assert r["rmse"] == pytest.approx(np.sqrt((res ** 2).mean()), rel=1e-9)


def test_arrival_delay_profile(spark, sf001):
    from ridgeline.plans import feed_reports as fr

    feed = spark.read.parquet(f"{sf001}/score_listings.parquet").toPandas()
    feed["delay"] = (feed["received_at"] - feed["listed_at"]).dt.total_seconds()
    feed["day"] = feed["listed_at"].dt.date
    got = {r["day"]: r for r in fr.arrival_delay_profile(spark, sf001).collect()}
    assert set(got) == set(feed["day"])
    for day, rows in feed.groupby("day"):
        r, d = got[day], np.sort(rows["delay"].to_numpy())
        assert r["n_rows"] == len(d) and r["n_late"] == int((d > fr.LATE_AFTER_SECONDS).sum())
        assert r["max_delay_s"] == pytest.approx(d.max(), abs=1e-3)
        for q, v in ((0.5, r["delay_p50_s"]), (0.9, r["delay_p90_s"])):
            rank = np.searchsorted(d, v - 1e-6, "left") + 1
            assert abs(rank - q * len(d)) <= 0.01 * len(d) + 1


def test_holdout_comparison_and_score_problems(spark, sf001):
    got = {r["model"]: r for r in mr.holdout_model_comparison(spark, sf001).collect()}
    holdout = mr.holdout_metrics(spark, sf001).collect()[0]
    assert got["full"]["n_rows"] == holdout["n_rows"] == got["year_km"]["n_rows"]
    assert got["full"]["mse"] == pytest.approx(holdout["mse"], rel=1e-12)
    assert mr.score_problems(spark, sf001).count() == 0


def test_score_problems_name_the_first_bad_column(spark, sf001, scratch):
    score = spark.read.parquet(f"{sf001}/score_listings.parquet")
    # Made-up dirt for the test: unseen fuel and unit text the rules reject.
    from pyspark.sql import functions as F

    dirty = score.withColumn("fuel", F.when(F.col("row_id") % 2 == 0, F.lit("Electric")).otherwise(F.col("fuel"))) \
                 .withColumn("engine", F.when(F.col("row_id") % 3 == 0, F.lit("1248 cc")).otherwise(F.col("engine")))
    import shutil

    shutil.copy(f"{sf001}/train_listings.parquet", f"{scratch}/train_listings.parquet")
    dirty.write.parquet(f"{scratch}/score_listings.parquet")
    got = {r["row_id"]: r["problem"] for r in mr.score_problems(spark, scratch).collect()}
    for r in score.select("row_id").collect():
        i = r["row_id"]
        expected = "unparsable engine" if i % 3 == 0 else ("unseen fuel level" if i % 2 == 0 else None)
        assert got.get(i) == expected


def test_feature_drift_summary(spark, sf001):
    clean = mr.clean_training_rows(spark, sf001).toPandas()
    filled = mr.median_impute(spark, sf001).toPandas()
    for c in ("engine", "seats"):
        filled[c] = np.trunc(filled[c])
    got = {r["column_name"]: r for r in mr.feature_drift_summary(spark, sf001).collect()}
    for c in NUMERIC:
        t, s = clean[c].to_numpy(dtype=float), filled[c].to_numpy(dtype=float)
        r = got[c]
        assert r["train_mean"] == pytest.approx(t.mean(), rel=1e-9)
        assert r["train_std"] == pytest.approx(t.std(), rel=1e-9)
        assert r["score_mean"] == pytest.approx(s.mean(), rel=1e-9)
        assert r["score_std"] == pytest.approx(s.std(), rel=1e-9)
        assert r["z_shift"] == pytest.approx((s.mean() - t.mean()) / (t.std() or 1.0), rel=1e-6, abs=1e-12)


def _changed_tables(spark, sf001, scratch, train=lambda df: df, score=lambda df: df):
    """Copies of the listing tables, altered for the test."""
    for name, change in (("train_listings", train), ("score_listings", score)):
        change(spark.read.parquet(f"{sf001}/{name}.parquet").limit(300)).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_unit_text_that_does_not_parse_fails_the_gap_report(spark, sf001, scratch):
    tables = _changed_tables(spark, sf001, scratch, score=lambda df: df.withColumn("engine", F.lit("1248 cc")))
    with pytest.raises(Exception, match="1248 cc"):
        lr.null_profile_drift(spark, tables).collect()


def test_unseen_level_of_a_feature_without_indicators_fails(spark, sf001, scratch):
    tables = _changed_tables(
        spark, sf001, scratch,
        lambda df: df.withColumn("owner", F.lit("First Owner")), lambda df: df.withColumn("owner", F.lit("Nobody")),
    )
    with pytest.raises(Exception, match="Nobody"):
        mr.onehot_apply(spark, tables).collect()
    with pytest.raises(Exception, match="Nobody"):
        mr.refit_model_frozen_preprocessing(spark, tables).collect()


def test_an_added_number_column_is_numeric(spark, sf001, scratch):
    tables = _changed_tables(spark, sf001, scratch, lambda df: df.withColumn("doors", F.lit(4)))
    assert {r["column_name"]: r["role"] for r in lr.feature_types(spark, tables).collect()}["doors"] == "numeric"
