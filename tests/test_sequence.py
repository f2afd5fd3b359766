from pyspark.sql import functions as F

from ridgeline.operators.sequence import with_previous


def test_previous_row_with_a_hot_group(spark):
    # A third of the rows belong to one group; ties in the order are broken by the key.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        (F.col("id") % 50).alias("t"),
        F.col("id").alias("k"),
        (F.col("id") * 2).alias("v"),
    ).repartition(7)
    got = {r["k"]: r["previous_v"] for r in with_previous(df, ["g"], ["t", "k"], ["v"]).collect()}
    rows = sorted(df.collect(), key=lambda r: (r["g"], r["t"], r["k"]))
    expected, last = {}, None
    for r in rows:
        expected[r["k"]] = last["v"] if last is not None and last["g"] == r["g"] else None
        last = r
    assert got == expected
