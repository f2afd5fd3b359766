import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridgeline.operators.dedup import dedup_features
from ridgeline.plans.training import train
from ridgeline.sources import csv_lines
from ridgeline.sources.model_store import save_model
from ridgeline.streaming import jobs
from ridgeline.streaming.sinks import BatchTable, MergedTable


def _split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, one per slice of ``order``."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(f"{folder}/slice={k:03d}")


def _feed(folder, upto, source):
    os.makedirs(folder, exist_ok=True)
    for k in range(1, upto + 1):
        target = f"{folder}/slice-{k:03d}.parquet"
        if not os.path.exists(target):
            part = [f for f in os.listdir(f"{source}/slice={k:03d}") if f.endswith(".parquet")][0]
            os.link(f"{source}/slice={k:03d}/{part}", target)


def test_scoring_stream_survives_restarts(spark, sf001, scratch):
    train_df = spark.read.parquet(f"{sf001}/train_listings.parquet")
    model = train(train_df).model
    model_path = f"{scratch}/model"
    save_model(spark, model, model_path)
    score = spark.read.parquet(f"{sf001}/score_listings.parquet")
    _split_into_files(score, f"{scratch}/slices", 4, "received_at")
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    for upto in (1, 3, 3, 4):  # stop after each run; the third run finds nothing new
        _feed(feed, upto, f"{scratch}/slices")
        jobs.score_stream(spark, feed, model_path, out, ck)
    got = spark.read.parquet(out)
    assert got.count() == score.count() == got.select("row_id").distinct().count()
    expected = {r["row_id"]: r["prediction"] for r in model.score(score).collect()}
    assert {r["row_id"]: r["prediction"] for r in got.collect()} == expected


def test_dedup_stream_lets_a_late_lower_row_id_win(spark, sf001, scratch):
    train_df = spark.read.parquet(f"{sf001}/train_listings.parquet")
    _split_into_files(train_df, f"{scratch}/slices", 3, F.col("row_id").desc())
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    for upto in (1, 2, 3):
        _feed(feed, upto, f"{scratch}/slices")
        jobs.dedup_stream(spark, feed, out, ck)
    got = jobs.read_dedup(spark, out, train_df.columns)
    expected = dedup_features(train_df)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_ingest_stream_in_any_order(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/listing_csv_lines.parquet")
    _split_into_files(lines, f"{scratch}/slices", 3, F.xxhash64("file_name", "line_no"))
    feed, rows, rejected, ck = f"{scratch}/feed", f"{scratch}/rows", f"{scratch}/q", f"{scratch}/ck"
    for upto in (2, 3):
        _feed(feed, upto, f"{scratch}/slices")
        jobs.ingest_stream(spark, feed, rows, rejected, ck)
    classified = csv_lines.classify_lines(lines)
    got = BatchTable(rows).read(spark).drop("batch_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, csv_lines.typed_rows(classified).collect()))
    q = BatchTable(rejected).read(spark).drop("batch_id")
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, csv_lines.quarantine(classified).collect()))


def test_hourly_summary_and_quality_counts(spark, sf001, scratch):
    model = train(spark.read.parquet(f"{sf001}/train_listings.parquet")).model
    model_path = f"{scratch}/model"
    save_model(spark, model, model_path)
    score = spark.read.parquet(f"{sf001}/score_listings.parquet")
    _split_into_files(score, f"{scratch}/slices", 3, "received_at")
    feed = f"{scratch}/feed"
    for upto in (2, 3):
        _feed(feed, upto, f"{scratch}/slices")
        jobs.hourly_prediction_stream(spark, feed, model_path, f"{scratch}/hourly", f"{scratch}/ck1")
        jobs.quality_stream(spark, feed, f"{scratch}/quality", f"{scratch}/ck2")
    summary = jobs.read_hourly_summary(spark, f"{scratch}/hourly")
    assert summary.agg(F.sum("n_listings")).first()[0] == score.count()
    expected = (
        score.select(F.window("listed_at", "1 hour").start.alias("w"), "ad_id", model.prediction(score).alias("p"))
        .groupBy("w").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ad_id").alias("a"), F.avg("p").alias("m"))
    )
    exp = {r["w"]: (r["n"], r["a"], round(r["m"], 4)) for r in expected.collect()}
    got = {r["window_start"]: (r["n_listings"], r["n_ads"], round(r["mean_prediction"], 4)) for r in summary.collect()}
    assert got == exp
    quality = {r["column_name"]: r for r in jobs.read_quality(spark, f"{scratch}/quality").collect()}
    assert quality["torque"]["n_rows"] == score.count()
    assert quality["torque"]["n_null"] == score.where("torque is null").count()
    assert quality["max_power"]["n_null"] >= score.where("max_power is null").count()


def test_latest_prediction_per_ad(spark, sf001, scratch):
    model = train(spark.read.parquet(f"{sf001}/train_listings.parquet")).model
    model_path = f"{scratch}/model"
    save_model(spark, model, model_path)
    score = spark.read.parquet(f"{sf001}/score_listings.parquet")
    _split_into_files(score, f"{scratch}/slices", 3, F.col("received_at").desc())
    feed = f"{scratch}/feed"
    for upto in (1, 3):
        _feed(feed, upto, f"{scratch}/slices")
        jobs.latest_prediction_stream(spark, feed, model_path, f"{scratch}/latest", f"{scratch}/ck")
    got = jobs.read_latest_predictions(spark, f"{scratch}/latest")
    assert got.count() == score.select("ad_id").distinct().count()
    best = score.groupBy("ad_id").agg(F.max(F.struct("listed_at", "row_id")).alias("b"))
    assert sorted((r["ad_id"], r["b"]["row_id"]) for r in best.collect()) == sorted(
        (r["ad_id"], r["row_id"]) for r in got.collect()
    )


def test_replayed_batch_replaces_its_earlier_attempt(spark, scratch):
    table = BatchTable(f"{scratch}/t")
    table.write(spark.range(5).toDF("x"), 0)
    table.write(spark.range(3).toDF("x"), 1)  # an attempt that stopped part way
    table.write(spark.range(3, 7).toDF("x"), 1)  # the replay of the same batch
    got = sorted(r["x"] for r in table.read(spark).collect())
    assert got == [0, 1, 2, 3, 3, 4, 4, 5, 6]


def test_merged_table_keeps_one_row_per_key_after_a_replay(spark, scratch):
    table = MergedTable(f"{scratch}/t", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    batches = [[(1, 5), (2, 1)], [(2, 7), (3, 0)], [(1, 4)]]
    for n, rows in [*enumerate(batches), (2, batches[2]), (1, batches[1])]:
        table.write(spark.createDataFrame(rows, "k int, v int"), n)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, 5), (2, 7), (3, 0)]
    assert len(os.listdir(f"{scratch}/t")) == 2


def test_continuous_trigger_returns_a_running_query(spark, sf001, scratch):
    model = train(spark.read.parquet(f"{sf001}/train_listings.parquet")).model
    save_model(spark, model, f"{scratch}/model")
    query = jobs.score_stream(
        spark, f"{sf001}/score_listings.parquet", f"{scratch}/model", f"{scratch}/out", f"{scratch}/ck",
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{scratch}/out").count() == 1080
