from pyspark.sql import functions as F

from ridgeline.operators.dedup import copy_groups, dedup_exact, dedup_features
from ridgeline.operators.row_index import with_row_index

SCHEMA = "row_id bigint, name string, max_power string, selling_price bigint"
ROWS = [
    (0, "a", "74 bhp", 200),
    (1, "a", "74 bhp", 200),
    (2, "a", "74 bhp", 100),
    (3, "a", "74.0 bhp", 200),
    (4, "b", None, 300),
    (5, "b", None, 400),
]


def _ids(df):
    return sorted(r["row_id"] for r in df.select("row_id").collect())


def test_hand_case(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _ids(dedup_exact(df)) == [0, 2, 3, 4, 5]
    kept = dedup_features(df)
    assert _ids(kept) == [0, 3, 4]
    assert kept.columns == df.columns
    prices = {r["row_id"]: r["selling_price"] for r in kept.collect()}
    assert prices == {0: 200, 3: 200, 4: 300}
    index = {r["row_id"]: r["row_index"] for r in with_row_index(kept.select("row_id"), "row_id").collect()}
    assert index == {0: 0, 3: 1, 4: 2}


def test_first_wins_whatever_the_input_order_and_partitioning(spark):
    rows = list(reversed(ROWS)) + [(9, "b", None, None), (-1, "b", None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    kept = {r["row_id"]: r["selling_price"] for r in dedup_features(df).collect()}
    assert kept == {0: 200, 3: 200, -1: None}
    assert _ids(dedup_features(dedup_exact(df))) == _ids(dedup_features(df))
    assert _ids(dedup_features(dedup_features(df))) == _ids(dedup_features(df))


def test_hot_group_and_case_sensitivity(spark):
    # One group holds most rows; text differing in case or spaces is another group.
    hot = spark.range(0, 20000).select(F.col("id").alias("row_id"), F.lit("Velta").alias("name"),
                                        F.lit("74 bhp").alias("max_power"), (F.col("id") % 7).alias("selling_price"))
    odd = spark.createDataFrame([(-5, "velta", "74 bhp", 1), (-4, "Velta ", "74 bhp", 1)], SCHEMA)
    df = hot.unionByName(odd)
    assert _ids(dedup_features(df)) == [-5, -4, 0]
    groups = {r["first_key"]: r for r in copy_groups(df).collect()}
    assert groups[0]["n_rows"] == 20000 and groups[0]["n_labels"] == 7 and groups[0]["kept_label"] == 0


def test_copy_groups_count_null_price_as_a_value(spark):
    df = spark.createDataFrame([(1, "x", "1", None), (2, "x", "1", 5), (3, "x", "1", 5)], SCHEMA)
    g = copy_groups(df).collect()[0]
    assert (g["n_rows"], g["n_labels"], g["min_label"], g["max_label"], g["kept_label"]) == (3, 2, 5, 5, None)


def test_no_task_gathers_all_distinct_rows_of_a_scan(spark, scratch):
    # A scan task may hold any number of rows, so they are dealt out before copies are combined.
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    for grouped in (dedup_exact(df), dedup_features(df), copy_groups(df)):
        plan = grouped._jdf.queryExecution().sparkPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("REBALANCE") :]
