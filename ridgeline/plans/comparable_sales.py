"""Sold cars to hold against a predicted price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.names import plain_name
from ridgeline.operators.nearest import nearest
from ridgeline.plans.training import kept_rows
from ridgeline.sources.stage import release, stage
from ridgeline.sources.tables import read_table


def comparable_sales(spark: SparkSession, tables_dir: str, count: int = 5) -> DataFrame:
    """For every score listing the sold cars of the same name and year with the nearest odometer reading.

    Names match whatever their case, white space and Unicode form.  A listing without such a
    car has no row; one with fewer than ``count`` has all of them.
    """
    made: list[str] = []
    columns = ["row_id", plain_name(F.col("name")).alias("name"), "year", "km_driven"]
    sold = kept_rows(read_table(spark, tables_dir, "train_listings")).filter("selling_price is not null")
    sold = stage(sold.select(*columns, "selling_price"), "sold-cars", made)
    listings = read_table(spark, tables_dir, "score_listings").select(*columns)
    found = nearest(listings, sold, ["name", "year"], "km_driven", "row_id", count)
    prices = sold.select(F.col("row_id").alias("other_key"), F.col("selling_price").alias("sold_price"))
    result = found.join(prices, "other_key").select(
        "row_id", "rank", F.col("other_key").alias("sold_row_id"), "sold_price", F.col("difference").alias("km_difference")
    )
    result = stage(result, "comparable-sales")
    release(spark, made)
    return result
