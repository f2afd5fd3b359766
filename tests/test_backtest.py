from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridgeline.plans.backtest import kept_spans, monthly_retrain_backtest
from ridgeline.plans.training import train
from ridgeline.spec import LISTING_COLUMNS


def test_each_month_is_priced_by_what_was_sold_before(spark, sf001):
    found = monthly_retrain_backtest(spark, sf001).orderBy("month").collect()
    score = spark.read.parquet(f"{sf001}/score_listings.parquet").filter("selling_price is not null")
    months = score.groupBy(F.date_format("received_at", "yyyy-MM").alias("m")).count().orderBy("m").collect()
    assert [(r["month"], r["n_rows"]) for r in found] == [tuple(r) for r in months]
    assert found[0]["mse_fixed"] == found[0]["mse_retrained"]

    # The last month again, with the training set put together by hand.
    last = datetime.strptime(found[-1]["month"], "%Y-%m")
    columns = ["row_id", *LISTING_COLUMNS]
    listings = spark.read.parquet(f"{sf001}/train_listings.parquet").select(*columns)
    later = listings.agg(F.max("row_id") + 1).first()[0]
    earlier = score.filter(F.col("received_at") < F.lit(last)).select(*columns).withColumn("row_id", F.col("row_id") + later)
    rows = listings.union(earlier)
    result = train(rows)
    test = score.filter(F.col("received_at") >= F.lit(last))
    miss = F.col("selling_price") - result.model.prediction(test)
    assert found[-1]["n_train"] == result.report["n_rows"]
    assert found[-1]["mse_retrained"] == pytest.approx(test.select(F.avg(miss * miss)).first()[0], rel=1e-8)


def test_a_copy_with_a_lower_number_takes_over_when_it_arrives(spark):
    rows = [(5, "a", 100, 1), (3, "a", 200, 2), (4, "a", 300, 3), (1, "b", 10, 0), (0, "b", 20, 0), (9, "b", 30, 2), (7, None, 1, 2)]
    df = spark.createDataFrame(rows, "row_id bigint, name string, selling_price bigint, _since int")
    found = sorted(tuple(r) for r in kept_spans(df, 4).select("row_id", "selling_price", "_since", "_until").collect())
    assert found == [(0, 20, 0, 4), (3, 200, 2, 4), (5, 100, 1, 2), (7, 1, 2, 4)]


def test_more_months_take_no_more_passes(spark, sf001, scratch):
    score = spark.read.parquet(f"{sf001}/score_listings.parquet")
    jobs = []
    for months in (2, 6):
        tables = f"{scratch}/{months}"
        spark.read.parquet(f"{sf001}/train_listings.parquet").write.parquet(f"{tables}/train_listings.parquet")
        score.where(F.month("received_at") <= months).write.parquet(f"{tables}/score_listings.parquet")
        spark.sparkContext.setJobGroup(tables, "")
        assert monthly_retrain_backtest(spark, tables).count() == months
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(tables)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] < jobs[0] + 8
