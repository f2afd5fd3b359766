"""The physical plans keep the properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from ridgeline.operators.dedup import dedup_features
from ridgeline.sources import csv_lines
from ridgeline.streaming.jobs import read_hourly_summary
from ridgeline.streaming.sinks import BatchTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_one_hash_aggregate_shuffle(spark, sf001):
    plan = _plan(dedup_features(spark.read.parquet(f"{sf001}/train_listings.parquet")))
    assert "SortAggregate" not in plan and "Window" not in plan
    assert plan.count("HashAggregate") == 2  # partial before the shuffle, final after
    # The scan's rows are dealt out into bounded parts before copies are combined.
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("REBALANCE") == 1
    assert plan.rindex("HashAggregate") < plan.index("REBALANCE")


def test_hourly_summary_adds_up_ads_in_bounded_parts(spark, scratch):
    partials = spark.range(10).selectExpr("timestamp_seconds(id * 3600) window_start", "string(id) ad_id", "1L n", "double(id) total")
    BatchTable(scratch).write(partials, 0)
    plan = _plan(read_hourly_summary(spark, scratch))
    assert plan.count("REBALANCE") == 1 and plan.rindex("HashAggregate") < plan.index("REBALANCE")


def test_csv_parsing_happens_once_below_the_status_filter(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/listing_csv_lines.parquet")
    plan = _plan(csv_lines.typed_rows(csv_lines.classify_lines(lines)))
    assert plan.count("regexp_extract_all") == 1
    assert "Generate inline" in plan and "Exchange" not in plan


def test_projections_reach_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/train_listings.parquet").select("row_id", "mileage")
    plan = _plan(df.where(F.col("mileage").isNotNull()))
    assert "ReadSchema: struct<row_id:bigint,mileage:string>" in plan
    assert "PushedFilters: [IsNotNull(mileage)]" in plan
