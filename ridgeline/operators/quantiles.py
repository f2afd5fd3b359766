"""Exact and approximate medians and quantiles of numeric columns.

``F.median`` is exact but merges a value-to-count map of the whole column into one
task, which does not hold for a nearly unique column at scale.  ``exact_medians``
instead narrows a bracket around the middle ranks and verifies every bracket with
exact counts, so the result never depends on an estimate being right.  Brackets
are proposed by KLL sketches of every value, whose size doesn't depend on the number of
rows; they are merged in two steps, so no task reads one per partition.  Only values
inside the final bracket, grouped with their counts and bounded by ``max_collect``,
reach the driver.  Every pass is an aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values(name: str) -> Column:
    """The column as double, NaN turned into a gap."""
    x = F.col(name).cast("double")
    return F.when(~F.isnan(x), x)


@dataclass
class _Bracket:
    n: int
    k1: int  # 1-based ranks of the middle value(s)
    k2: int
    lo: float
    hi: float
    below: int  # values strictly below lo
    n_in: int  # values within [lo, hi]
    margin: float
    median: float | None = None
    done: bool = False
    few_values: bool = False  # few enough distinct values in the bracket to collect


_MERGE_GROUPS = 64


def _rank_error(sketch_size: int) -> float:
    """Largest error of a sketch's ranks, as a share of all values, in 99 of 100 cases."""
    return 2.296 / sketch_size**0.9021


@dataclass(frozen=True)
class _Sketched:
    n: int
    lo: float | None
    hi: float | None
    quantiles: list[float] | None  # None without values


@dataclass(frozen=True)
class Summary:
    n: int
    lo: float | None
    hi: float | None
    median: float | None  # None without values


def _sketch_by_time(
    df: DataFrame, values: list[Column], probabilities: list[list[float]], sketch_size: int, since: Column, until: Column
) -> dict[int, list[_Sketched]]:
    """Exact count and range and approximate quantiles of each of ``values``, in one pass over all rows.

    A row counts at every whole number from ``since`` to before ``until``; times without rows are left out.
    """
    each = range(len(values))
    ready = df.select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("part"), since.alias("since"), until.alias("until"),
        *[v.alias(f"v{i}") for i, v in enumerate(values)],
    )
    parts = ready.groupBy("part", "since", "until").agg(
        *[F.kll_sketch_agg_double(f"v{i}", sketch_size).alias(f"s{i}") for i in each],
        *[F.count(f"v{i}").alias(f"n{i}") for i in each],
        *[F.min(f"v{i}").alias(f"lo{i}") for i in each],
        *[F.max(f"v{i}").alias(f"hi{i}") for i in each],
    )
    merged = parts.withColumn("time", F.explode(F.sequence("since", F.col("until") - 1))).groupBy("time").agg(
        *[F.kll_merge_agg_double(f"s{i}", sketch_size).alias(f"s{i}") for i in each],
        *[F.sum(f"n{i}").alias(f"n{i}") for i in each],
        *[F.min(f"lo{i}").alias(f"lo{i}") for i in each],
        *[F.max(f"hi{i}").alias(f"hi{i}") for i in each],
    )
    rows = merged.select("*", *[
        F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", F.array(*map(F.lit, probabilities[i])))).alias(f"q{i}")
        for i in each
    ]).drop(*[f"s{i}" for i in each]).collect()
    return {r["time"]: [_Sketched(r[f"n{i}"], r[f"lo{i}"], r[f"hi{i}"], r[f"q{i}"]) for i in each] for r in rows}


def _sketch(df: DataFrame, values: list[Column], probabilities: list[list[float]], sketch_size: int) -> list[_Sketched]:
    """``_sketch_by_time`` for all rows together."""
    found = _sketch_by_time(df, values, probabilities, sketch_size, F.lit(0), F.lit(1))
    return found.get(0) or [_Sketched(0, None, None, None)] * len(values)


def exact_medians(
    df: DataFrame,
    columns: list[str],
    max_collect: int = 50_000,
    sketch_size: int = 2_000,
    max_rounds: int = 30,
) -> dict[str, tuple[int, float | None]]:
    """Exact median of each column, ignoring nulls and NaN.

    Returns ``{column: (n_values, median)}``; for an even count the median is the
    mean of the two middle values, and it is None for a column without values.

    The first pass counts each column and proposes a bracket around the
    middle from its sketch; the second collects, per column, the number of
    values below the bracket and the distinct values inside it with their
    counts, from which the middle ranks are read off exactly.  Only when a
    bracket holds too many distinct values (or the sketch missed) are brackets
    narrowed further, each step verified by exact counts.  Call it on a staged
    or persisted DataFrame: it makes several passes.
    """
    columns = list(columns)
    margin = 2 * _rank_error(sketch_size)
    middle = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    sketched = _sketch(df, [_values(c) for c in columns], [middle] * len(columns), sketch_size)
    brackets: dict[str, _Bracket] = {}
    proposals: dict[str, tuple[float, float]] = {}
    for c, found in zip(columns, sketched, strict=True):
        n = found.n
        b = _Bracket(
            n=n,
            k1=(n + 1) // 2,
            k2=n // 2 + 1,
            lo=found.lo,
            hi=found.hi,
            below=0,
            n_in=n,
            margin=margin,
        )
        if n == 0:
            b.done = True
        elif b.lo == b.hi:
            b.median, b.done = float(b.lo), True
        else:
            proposals[c] = (found.quantiles[0], found.quantiles[1])
        brackets[c] = b

    pending = {c: brackets[c] for c in proposals}
    if pending and _select_with_counts(df, pending, proposals, max_collect):
        return {c: (b.n, b.median) for c, b in brackets.items()}

    for _ in range(max_rounds):
        active = [
            c
            for c, b in brackets.items()
            if not (b.done or b.few_values) and b.n_in > max_collect
        ]
        if not active:
            break
        _narrow(df, {c: brackets[c] for c in active}, max_collect, sketch_size)

    pending = [c for c, b in brackets.items() if not b.done]
    if pending:
        _select_in_brackets(df, {c: brackets[c] for c in pending}, max_collect)
    return {c: (b.n, b.median) for c, b in brackets.items()}


def exact_medians_by_time(
    df: DataFrame, columns: list[str], since: str, until: str, times: list[int], max_collect: int = 50_000, sketch_size: int = 2_000
) -> dict[int, dict[str, Summary]]:
    """For each of ``times``, count, range and exact median of each column over the rows with ``since <= time < until``.

    Two passes serve all times: sketches propose a bracket around every middle, then the values
    inside a column's brackets are counted per span of time.  Where those are too many or a
    sketch missed, the medians of that time are found by ``exact_medians``.
    """
    there = {t: (F.col(since) <= t) & (F.col(until) > t) for t in times}
    cells = [(t, c) for t in times for c in columns]
    margin = 2 * _rank_error(sketch_size)
    middle = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    by_time = _sketch_by_time(
        df, [_values(c) for c in columns], [middle] * len(columns), sketch_size, F.col(since), F.col(until)
    )
    none = [_Sketched(0, None, None, None)] * len(columns)
    sketched = {(t, c): s for t in times for c, s in zip(columns, by_time.get(t, none))}

    known = [c for c in columns if any(sketched[t, c].n for t in times)]
    bounds = {c: [f(sketched[t, c].quantiles[i] for t in times if sketched[t, c].n) for i, f in enumerate((min, max))] for c in known}
    inside = []
    for i, c in enumerate(known):
        v, (lo, hi) = _values(c), bounds[c]
        inside.append(F.when(v <= hi, F.struct(F.lit(i).alias("c"), F.when(v >= lo, v).alias("v"))))
    bound = (max_collect + 1) * len(columns)
    rows = []
    if known:
        cell = df.select(since, until, F.explode(F.array(*inside)).alias("cell")).where(F.col("cell").isNotNull())
        rows = cell.groupBy(since, until, F.col("cell.c").alias("c"), F.col("cell.v").alias("v")).count().limit(bound + 1).collect()
    counts: dict[str, list[tuple]] = {c: [] for c in columns}
    for r in rows:
        counts[known[r["c"]]].append((r["v"], r["count"], r[since], r[until]))

    found: dict[int, dict[str, Summary]] = {t: {} for t in times}
    for t, c in cells:
        s, median = sketched[t, c], None
        if s.n:
            own = [(v, n) for v, n, a, b in counts[c] if a <= t < b]
            below = sum(n for v, n in own if v is None)
            own = sorted((v, n) for v, n in own if v is not None)
            ranks = (s.n + 1) // 2 - below, s.n // 2 + 1 - below
            if len(rows) <= bound and ranks[0] > 0 and ranks[1] <= sum(n for _, n in own):
                median = (_value_at(own, ranks[0]) + _value_at(own, ranks[1])) / 2.0
            else:
                median = exact_medians(df.where(there[t]), [c], max_collect, sketch_size)[c][1]
        found[t][c] = Summary(s.n, s.lo, s.hi, median)
    return found


def _select_with_counts(
    df: DataFrame, pending: dict[str, _Bracket], proposals: dict[str, tuple[float, float]], max_collect: int
) -> bool:
    """One pass: values below each proposed bracket, and (value, count) inside it.

    Sets the medians and returns True when every bracket could be collected and
    holds the middle ranks; otherwise leaves the brackets as they were.
    """
    names = list(pending)
    cells = []
    for i, c in enumerate(names):
        lo, hi = proposals[c]
        v = _values(c)
        cells.append(
            F.when(v < F.lit(lo), F.struct(F.lit(i).alias("c"), F.lit(None).cast("double").alias("v")))
            .when(v <= F.lit(hi), F.struct(F.lit(i).alias("c"), v.alias("v")))
        )
    long = df.select(F.explode(F.array(*cells)).alias("cell")).where(F.col("cell").isNotNull())
    counted = long.groupBy(F.col("cell.c").alias("c"), F.col("cell.v").alias("v")).count()
    bound = (max_collect + 1) * len(names)
    rows = counted.limit(bound + 1).collect()
    if len(rows) > bound:
        return False
    below: dict[int, int] = {}
    inside: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        if r["v"] is None:
            below[r["c"]] = r["count"]
        else:
            inside.setdefault(r["c"], []).append((r["v"], r["count"]))
    chosen = {}
    for i, c in enumerate(names):
        b = pending[c]
        n_below = below.get(i, 0)
        values = sorted(inside.get(i, []))
        n_inside = sum(count for _, count in values)
        if not (n_below < b.k1 and b.k2 <= n_below + n_inside):
            return False
        chosen[c] = (_value_at(values, b.k1 - n_below) + _value_at(values, b.k2 - n_below)) / 2.0
    for c, median in chosen.items():
        pending[c].median, pending[c].done = median, True
    return True


def _narrow(df: DataFrame, active: dict[str, _Bracket], max_collect: int, sketch_size: int) -> None:
    """One round: propose a tighter bracket per column from a sketch, then verify it exactly."""
    inside, ranks = [], []
    for c, b in active.items():
        v = _values(c)
        inside.append(F.when((v >= F.lit(b.lo)) & (v <= F.lit(b.hi)), v))
        ranks.append([max(0.0, (b.k1 - b.below) / b.n_in - b.margin), min(1.0, (b.k2 - b.below) / b.n_in + b.margin)])
    found = _sketch(df, inside, ranks, sketch_size)
    bounds = {c: (f.quantiles[0], f.quantiles[1]) for c, f in zip(active, found, strict=True)}

    checks = []
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        v = _values(c)
        checks += [
            F.count_if(v < F.lit(lo)).alias(f"below{i}"),
            F.count_if(v <= F.lit(hi)).alias(f"upto{i}"),
            F.approx_count_distinct(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), v)).alias(f"d{i}"),
        ]
    row = df.agg(*checks).first()
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        b = active[c]
        below, upto = int(row[f"below{i}"]), int(row[f"upto{i}"])
        if below < b.k1 and b.k2 <= upto:
            b.lo, b.hi, b.below, b.n_in = lo, hi, below, upto - below
            if lo == hi:
                b.median, b.done = float(lo), True
            elif row[f"d{i}"] <= max_collect // 2:
                # Few distinct values remain: they can be collected with their counts.
                b.few_values = True
        else:
            # The sketch missed: widen the margin and try again from the same bracket.
            b.margin *= 4


def _select_in_brackets(df: DataFrame, pending: dict[str, _Bracket], max_collect: int) -> None:
    """Collect the (value, count) pairs inside each bracket and pick the middle exactly."""
    names = list(pending)
    cells = []
    for i, c in enumerate(names):
        b = pending[c]
        v = _values(c)
        cells.append(
            F.when(
                (v >= F.lit(b.lo)) & (v <= F.lit(b.hi)),
                F.struct(F.lit(i).alias("c"), v.alias("v")),
            )
        )
    long = df.select(F.explode(F.array(*cells)).alias("cell")).where(F.col("cell").isNotNull())
    counted = long.groupBy(F.col("cell.c").alias("c"), F.col("cell.v").alias("v")).count()
    bound = max_collect * len(names)
    rows = counted.limit(bound + 1).collect()
    if len(rows) > bound:
        raise RuntimeError("median bracket holds more distinct values than max_collect")
    per_column: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        per_column.setdefault(r["c"], []).append((r["v"], r["count"]))
    for i, c in enumerate(names):
        b = pending[c]
        values = sorted(per_column.get(i, []))
        b.median = (_value_at(values, b.k1 - b.below) + _value_at(values, b.k2 - b.below)) / 2.0
        b.done = True


def _value_at(values: list[tuple[float, int]], rank: int) -> float:
    seen = 0
    for value, count in values:
        seen += count
        if seen >= rank:
            return float(value)
    raise RuntimeError("rank outside the verified median bracket")


def approx_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], sketch_size: int = 2_000
) -> dict[str, list[float | None]]:
    """Approximate quantiles of several columns, from sketches of every value in one pass.

    Ranks are off by at most about 0.25% of the values for the default size.  Every
    answer is a value of the column; a column without values has none.
    """
    found = _sketch(df, [_values(c) for c in columns], [[float(p) for p in probabilities]] * len(columns), sketch_size)
    return {c: f.quantiles or [None] * len(probabilities) for c, f in zip(columns, found, strict=True)}
