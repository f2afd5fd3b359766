"""Reports on the score feed itself: re-posted ads and how late rows arrive.

Each function takes ``(spark, tables_dir)`` with the ``score_listings`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.sequence import with_previous
from ridgeline.sources.tables import read_table


def repost_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every posting of an ad after its first: what changed since the posting before.

    Postings of one ad are ordered by listed_at, then row_id.  Columns: ad_id, row_id,
    previous_row_id, days_between (fractional days between the two listed_at),
    price_change and km_change (null when either price is missing).
    """
    feed = read_table(spark, tables_dir, "score_listings").select(
        "ad_id", "row_id", "listed_at", "selling_price", "km_driven"
    )
    paired = with_previous(feed, ["ad_id"], ["listed_at", "row_id"], ["row_id", "listed_at", "selling_price", "km_driven"])
    micros = F.unix_micros("listed_at") - F.unix_micros("previous_listed_at")
    return paired.where(F.col("previous_row_id").isNotNull()).select(
        "ad_id",
        "row_id",
        "previous_row_id",
        (micros / F.lit(86_400_000_000.0)).alias("days_between"),
        (F.col("selling_price") - F.col("previous_selling_price")).alias("price_change"),
        (F.col("km_driven") - F.col("previous_km_driven")).alias("km_change"),
    )


# Delays above this many seconds count as late arrivals.
LATE_AFTER_SECONDS = 3600


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of listed_at: rows, late rows, and delay quantiles in seconds.

    The delay is received_at - listed_at.  Quantiles come from percentile_approx
    (rank error at most n / 10,000 per day), so a busy day costs no more than a
    sketch per task; n_rows, n_late and max_delay_s are exact.
    """
    feed = read_table(spark, tables_dir, "score_listings")
    delay = F.col("received_at").cast("double") - F.col("listed_at").cast("double")
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    # The UTC day from epoch seconds, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("listed_at") / F.lit(86400)).cast("int"))
    per_day = feed.groupBy(utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(float(LATE_AFTER_SECONDS))).alias("n_late"),
        F.percentile_approx(delay, probs, 10_000).alias("_q"),
        F.max(delay).alias("max_delay_s"),
    )
    return per_day.select(
        "day",
        "n_rows",
        "n_late",
        F.col("_q")[0].alias("delay_p50_s"),
        F.col("_q")[1].alias("delay_p90_s"),
        F.col("_q")[2].alias("delay_p99_s"),
        "max_delay_s",
    )


REPOST_CHANGES_SQL = """
SELECT * FROM (
  SELECT ad_id, row_id,
         lag(row_id) OVER w AS previous_row_id,
         (epoch_us(listed_at) - epoch_us(lag(listed_at) OVER w)) / 86400000000.0 AS days_between,
         selling_price - lag(selling_price) OVER w AS price_change,
         km_driven - lag(km_driven) OVER w AS km_change
  FROM score_listings
  WINDOW w AS (PARTITION BY ad_id ORDER BY listed_at, row_id)
) WHERE previous_row_id IS NOT NULL
"""
