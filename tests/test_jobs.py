import os

from pyspark.sql import functions as F

from ridgeline.plans.jobs import forget_trained_models, loaded_model, model_for, score_job, train_job
from ridgeline.sources.model_store import latest_version, load_model
from ridgeline.sources.predictions import read_predictions_csv


def test_one_training_per_table_and_session(spark, sf001):
    forget_trained_models()
    table = f"{sf001}/train_listings.parquet"
    path_a, result_a = model_for(spark, table)
    path_b, result_b = model_for(spark, table)
    assert path_a == path_b and result_a is result_b
    assert latest_version(spark, path_a)
    assert loaded_model(spark, table).weights == result_a.model.weights


def test_released_staging_leaves_the_saved_model(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/train_listings.parquet")
    result = train_job(spark, rows, f"{scratch}/model", keep_staged=False)
    assert result.staged == []
    version = latest_version(spark, f"{scratch}/model")
    assert os.path.exists(version.replace("file:", "") + "/_SUCCESS")


def test_added_columns_become_features_of_the_saved_model(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/train_listings.parquet")
    rows = rows.withColumns({"doors": F.col("row_id") % 3 + 2, "colour": F.when(F.col("row_id") % 2 == 0, "red").otherwise("blue")})
    result = train_job(spark, rows, f"{scratch}/model")
    loaded = load_model(spark, f"{scratch}/model")
    assert loaded == result.model
    names = {(f.column, f.level) for f in loaded.features()}
    assert ("doors", None) in names and ("colour", "blue") in names
    score_job(spark, rows, f"{scratch}/model", f"{scratch}/predictions")
    expected = {r["row_id"]: r["prediction"] for r in result.model.score(rows).collect()}
    got = {r["row_id"]: r["prediction"] for r in read_predictions_csv(spark, f"{scratch}/predictions").collect()}
    assert got == expected


def test_release_removes_only_the_staged_folders(spark, sf001, scratch):
    from ridgeline.plans.training import train

    keep = os.path.join(scratch, "unrelated")
    os.makedirs(keep)
    result = train(spark.read.parquet(f"{sf001}/train_listings.parquet"))
    staged = [p.replace("file:", "") for p in result.staged]
    assert staged and all(os.path.exists(p) for p in staged)
    result.release()
    assert not any(os.path.exists(p) for p in staged) and os.path.exists(keep)


def test_a_new_file_inside_a_partition_trains_again(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/train_listings.parquet")
    table = f"{scratch}/train"
    rows.where("row_id < 900").write.parquet(f"{table}/part=1")
    before, _ = model_for(spark, table)
    assert model_for(spark, table)[0] == before
    rows.where("row_id >= 900").write.mode("append").parquet(f"{table}/part=1")
    assert model_for(spark, table)[0] != before
