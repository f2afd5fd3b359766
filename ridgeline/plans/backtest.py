"""Would retraining have paid off?  Replay the feed of priced listings month by month.

The original model and those of all months are trained together.  A row is part of the training set from the month after it
was received until a copy with a lower number replaces it, so each kept row has one span of months.
One pass sums the products of all pairs of features per span; the sums of the spans that cover a
month give its ridge fit.  A gap has an indicator of its own there, which turns into the median of
the month when the sums are added up.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.units import parse_units
from ridgeline.model import PriceModel
from ridgeline.operators.dedup import keep_first
from ridgeline.operators.features import fit_levels, truncate
from ridgeline.operators.products import moments_of, product_sums
from ridgeline.operators.quantiles import exact_medians_by_time
from ridgeline.plans.training import fitted_scaler, solve_weights
from ridgeline.sources.stage import release, stage
from ridgeline.sources.tables import read_table
from ridgeline.spec import CAR_LISTINGS, LISTING_COLUMNS, ListingSpec

_AFTER_TRAINING_ROWS = 1 << 62  # added to the feed's row numbers, so that training rows come first


def utc_month(moment: Column) -> Column:
    """The UTC calendar month as ``YYYY-MM``, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / F.lit(86400)).cast("int")), "yyyy-MM")


def kept_spans(rows: DataFrame, end: int, spec: ListingSpec = CAR_LISTINGS) -> DataFrame:
    """The rows that are the first of their copies at some time, with ``_until`` when that ends (``end``: never).

    A row is there from its whole number ``_since`` on.  Copies are equal on everything but key and label.
    """
    group_by = [c for c in spec.dedup_columns(rows.columns, with_label=False) if c != "_since"]
    first = keep_first(rows, [*group_by, "_since"], spec.key)  # leaves a row per time at most
    first = first.withColumn("_hash", F.xxhash64(*group_by))  # makes sorting cheap
    in_time = Window.partitionBy("_hash", *group_by).orderBy("_since")
    lowest = F.min(spec.key).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    kept = first.withColumn("_lowest", lowest).where(F.col("_lowest").isNull() | (F.col(spec.key) < F.col("_lowest")))
    return kept.withColumn("_until", F.coalesce(F.lead("_since").over(in_time), F.lit(end))).drop("_lowest", "_hash")


def train_each(spans: DataFrame, times: list[int], spec: ListingSpec = CAR_LISTINGS) -> dict[int, tuple[PriceModel, int]]:
    """For each of ``times``, the model trained on the rows there at that time, and their number.

    ``spans`` are parsed rows with ``_since`` and ``_until``, whole numbers up to the last time plus one.
    """
    names = [*spec.numeric, spec.label]
    found = exact_medians_by_time(spans, names, "_since", "_until", times)
    for c in names:
        if any(found[t][c].n == 0 for t in times):
            raise ValueError(f"column {c} has no values to fit a median on")
    levels = fit_levels(spans, list(spec.categorical), spec.max_levels)

    def number(c: str, value: float) -> float:
        return float(int(value)) if c in spec.integer else float(value)

    # A one, the numbers with gaps filled by the last median, an indicator of each one's gaps, levels.
    k, end = len(names), times[-1] + 1
    shift = [number(c, found[times[-1]][c].median) for c in names]
    known = [(truncate(F.col(c)) if c in spec.integer else F.col(c)).cast("double") for c in names]
    numbers = [*(F.coalesce(x, F.lit(s)) for x, s in zip(known, shift)), *(x.isNull() for x in known)]
    span = F.col("_since") * end + F.col("_until") - 1
    sums, _, _ = product_sums(spans, numbers, levels, [*shift, *[0.0] * k], span, end * end)

    models = {}
    for t in times:
        own = sum(sums[a * end + b - 1] for a in range(t + 1) for b in range(t + 1, end + 1))
        fill = np.eye(len(own))
        fill[range(1, k + 1), range(k + 1, 2 * k + 1)] = [number(c, found[t][c].median) - s for c, s in zip(names, shift)]
        there = own[0, 2 * k + 1 :] > 0  # levels that occur at that time
        used = [*range(k + 1), *(2 * k + 1 + np.flatnonzero(there))]
        lo, hi = (np.array([number(c, getattr(found[t][c], end_of)) for c in names]) for end_of in ("lo", "hi"))
        m = moments_of((fill @ own @ fill.T)[np.ix_(used, used)], shift, lo, hi)
        each = iter(there)
        template = PriceModel(
            spec=spec, medians={c: found[t][c].median for c in spec.median_columns}, means={}, scales={},
            levels={c: [level for level in values if next(each)] for c, values in levels.items()},
        )
        models[t] = solve_weights(fitted_scaler(template, m), m, spec.alpha), m.n
    return models


def monthly_retrain_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the feed, the error of the original model and of one retrained on all that was sold before it.

    A retrained model sees the training listings and then the priced feed rows received in
    earlier months; of rows that describe the same car the first counts.  Only sums, counts and
    errors are gathered.
    """
    spec = CAR_LISTINGS
    made: list[str] = []
    columns = [spec.key, *LISTING_COLUMNS]
    sold = read_table(spark, tables_dir, "score_listings").filter(F.col(spec.label).isNotNull())
    sold = stage(sold.select(*columns, utc_month(F.col("received_at")).alias("month")), "sold-listings", made)
    months = sorted(r["month"] for r in sold.select("month").distinct().collect())

    # The original model is that of the first month, when nothing had been sold.
    models: dict[int, tuple[PriceModel, int]] = {}
    if months:
        before = read_table(spark, tables_dir, "train_listings").select(*columns, F.lit(0).alias("_since"))
        since = F.array_position(F.array(*map(F.lit, months)), F.col("month")).cast("int")  # from 1: the month after
        earlier = sold.filter(F.col("month") < months[-1]).withColumn(spec.key, F.col(spec.key) + _AFTER_TRAINING_ROWS)
        spans = kept_spans(before.unionByName(earlier.select(*columns, since.alias("_since"))), len(months), spec)
        spans = stage(parse_units(spans.drop(*spec.dropped), spec), "kept-spans", made)
        models = train_each(spans, list(range(len(months))), spec)

    label = F.col(spec.label).cast("double")
    misses = []
    for i, month in enumerate(months):
        test = sold.filter(F.col("month") == month)
        errors = {"fixed": label - models[0][0].prediction(test), "retrained": label - models[i][0].prediction(test)}
        misses.append(test.select("month", *[e.alias(c) for c, e in errors.items()]))
    report = []
    if misses:
        squares = [F.avg(F.col(c) * F.col(c)).alias(c) for c in ("fixed", "retrained")]
        found = reduce(DataFrame.unionByName, misses).groupBy("month").agg(F.count(F.lit(1)).alias("n"), *squares).collect()
        report = [(r["month"], r["n"], models[months.index(r["month"])][1], r["fixed"], r["retrained"]) for r in sorted(found)]
    release(spark, made)
    return spark.createDataFrame(report, "month string, n_rows bigint, n_train bigint, mse_fixed double, mse_retrained double")
