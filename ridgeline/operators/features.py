"""Fitting and applying the feature state: medians, scaler and one-hot levels.

Fitting runs whole-table aggregates (partial per task, merged once); applying the
fitted state is a projection with the state inlined as literals, so it never
shuffles and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.quantiles import exact_medians
from ridgeline.sources.stage import release, stage


def fit_medians(df: DataFrame, columns: list[str], max_collect: int = 50_000) -> dict[str, tuple[int, float | None]]:
    """Exact median and count of non-null values per column."""
    return exact_medians(df, columns, max_collect=max_collect)


def fit_levels(
    df: DataFrame, columns: list[str], max_levels: int = 1000, wide: list[str] | None = None
) -> dict[str, list[str]]:
    """Distinct values of each text column, ascending by Unicode code point.

    Text compared byte for byte (UTF-8 order is code-point order).  One grouped
    pass, combined map-side; at most ``max_levels`` levels per column reach the
    driver.  A null value is an error.  So are more levels than that, unless ``wide`` is
    given: then the one column with more is left out of the result and added to it.
    """
    if not columns:
        return {}
    cells = F.explode(
        F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("level")) for i, c in enumerate(columns)])
    ).alias("cell")
    made: list[str] = []
    distinct = stage(df.select(cells).select("cell.i", "cell.level").distinct(), "text-levels", made)
    sizes = {columns[r["i"]]: r for r in distinct.groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.count("level").alias("known")).collect()}
    for c, r in sizes.items():
        if r["known"] < r["n"]:
            raise ValueError(f"text feature {c} has missing values; text has no median to fill them")
    large = [c for c, r in sizes.items() if r["n"] > max_levels]
    if len(large) > (wide is not None):
        raise ValueError(
            f"text feature {' and '.join(large)} has more than max_levels={max_levels} levels"
            + ("; only one may, so drop all but one of them or raise max_levels" if wide is not None else "")
        )
    small = [i for i, c in enumerate(columns) if c not in large]
    levels: dict[str, list[str]] = {columns[i]: [] for i in small}
    for r in distinct.filter(F.col("i").isin(small)).collect():
        levels[columns[r["i"]]].append(r["level"])
    if large:
        wide.extend(large)
    release(df.sparkSession, made)
    return {c: sorted(v) for c, v in levels.items()}


def fill_gaps(col: Column, median: float | None) -> Column:
    """The column as double, nulls replaced by the median (if there is one)."""
    x = col.cast("double")
    return x if median is None else F.coalesce(x, F.lit(float(median)))


def truncate(col: Column) -> Column:
    """Whole number toward zero, as a bigint."""
    return col.cast("long")


def standardise(col: Column, mean: float, scale: float) -> Column:
    return (col.cast("double") - F.lit(float(mean))) / F.lit(float(scale))


def guard_levels(col: Column, name: str, levels: list[str]) -> Column:
    """The value itself when it is a known level; otherwise the job fails, naming it.

    A null is not a level and fails as well.
    """
    message = F.concat(
        F.lit(f"unseen level in {name}: '"), F.coalesce(col, F.lit("<null>")), F.lit("'")
    )
    return F.when(col.isin(*levels), col).otherwise(F.raise_error(message).cast("string"))


def known_level(col: Column, levels: list[str]) -> Column:
    """The value itself when it is a known level, else null."""
    return F.when(col.isin(*levels), col)


def indicator(col: Column, level: str) -> Column:
    return (col == F.lit(level)).cast("double")


def scaler_stats(mean: float, stddev: float, lo, hi) -> tuple[float, float]:
    """Mean and scale as a standard scaler stores them.

    A constant column keeps its exact value as the mean and gets scale 1.
    """
    if lo == hi:
        return float(lo), 1.0
    return float(mean), float(stddev) if stddev > 0 else 1.0


def columns_by_type(df: DataFrame, exclude=(), parsed=()) -> tuple[list[str], list[str]]:
    """Route columns to the scaler or the encoder by type, in table order.

    Text columns are encoded, every other column is scaled (a boolean counts as a
    number); ``parsed`` names text columns that become numbers once their units are
    read, and ``exclude`` names the key, label and dropped columns.
    """
    numeric, text = [], []
    for name, kind in df.dtypes:
        if name in exclude:
            continue
        if kind == "string" and name not in parsed:
            text.append(name)
        else:
            numeric.append(name)
    return numeric, text
