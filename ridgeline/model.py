"""The fitted price model: feature state plus ridge weights, and how it scores rows.

Scoring is one narrow projection: parse units, fill gaps with the training
medians, truncate the integer columns, standardise, turn each text value into the
weight of its level and add everything up.  Unknown text levels and unit text
that does not parse fail the job.  The state is a handful of numbers, inlined as
literals, so nothing is broadcast or joined.  One text feature may have any number of levels;
their weights are a table that scoring joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.units import parse_quantity
from ridgeline.operators.features import fill_gaps, guard_levels, indicator, known_level, standardise, truncate
from ridgeline.operators.ridge import balanced_sum
from ridgeline.spec import CAR_LISTINGS, ListingSpec


@dataclass(frozen=True)
class Feature:
    position: int  # from 1, in the order of the fitted weights
    name: str  # the numeric column, or x<i>_<level> for an indicator
    column: str
    level: str | None


@dataclass(frozen=True)
class PriceModel:
    spec: ListingSpec
    medians: dict[str, float | None]
    means: dict[str, float]
    scales: dict[str, float]
    levels: dict[str, list[str]]
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    # The text feature with too many levels to list, and its table of (level, weight).
    wide: str | None = None
    level_weights: DataFrame | None = field(default=None, compare=False)

    @property
    def listed(self) -> tuple[str, ...]:
        """Text features whose levels the model lists."""
        return tuple(c for c in self.spec.categorical if c != self.wide)

    @property
    def dropped_level(self) -> tuple[str, str] | None:
        """Only the last level of the last text feature has no indicator.

        If that is the wide feature, its table holds that level with weight 0.
        """
        for c in reversed(self.spec.categorical):
            if c == self.wide:
                return None
            if self.levels.get(c):
                return c, self.levels[c][-1]
        return None

    def features(self) -> list[Feature]:
        out = [Feature(i + 1, c, c, None) for i, c in enumerate(self.spec.numeric)]
        dropped = self.dropped_level
        for i, c in enumerate(self.spec.categorical):
            for level in self.levels.get(c, []) if c != self.wide else []:
                if (c, level) != dropped:
                    out.append(Feature(len(out) + 1, f"x{i}_{level}", c, level))
        return out

    def with_weights(self, weights, intercept: float) -> "PriceModel":
        return replace(self, weights=tuple(float(w) for w in weights), intercept=float(intercept))

    # Column expressions -------------------------------------------------------

    def filled(self, df: DataFrame, cleaned: bool = False) -> dict[str, Column]:
        """Numeric features parsed, gap-filled and truncated, before scaling.

        ``cleaned=True`` takes rows that are already parsed, filled and truncated.
        """
        if cleaned:
            return {c: F.col(c) for c in self.spec.numeric}
        out = {}
        for c in self.spec.numeric:
            col = F.col(c)
            if c in self.spec.units:
                col = parse_quantity(col, self.spec.units[c], c)
            col = fill_gaps(col, self.medians.get(c))
            if c in self.spec.integer:
                col = truncate(col)
            out[c] = col
        return out

    def guarded(self) -> dict[str, Column]:
        """Each listed text feature's value; an unknown one is an error, or null if the spec leaves the feature open."""
        return {
            c: known_level(F.col(c), self.levels[c]) if c in self.spec.open_text else guard_levels(F.col(c), c, self.levels[c])
            for c in self.listed
        }

    def known_levels(self) -> Column:
        """True; a text value outside the training levels fails the job."""
        return reduce(Column.__and__, [value.isNotNull() for value in self.guarded().values()], F.lit(True))

    def feature_columns(self, df: DataFrame, cleaned: bool = False) -> list[Column]:
        """The model's feature vector as columns: scaled numbers, then indicators."""
        filled = self.filled(df, cleaned)
        guarded = self.guarded()
        cols = []
        for f in self.features():
            if f.level is None:
                cols.append(standardise(filled[f.column], self.means[f.column], self.scales[f.column]))
            else:
                cols.append(indicator(guarded[f.column], f.level))
        if cols:
            # A text feature with one level may have no indicator; its values are still checked.
            cols[0] = F.when(self.known_levels(), cols[0])
        return cols

    def prediction(self, df: DataFrame, cleaned: bool = False) -> Column:
        """b + x.w; each text column adds the weight of its level (0 for the dropped one).

        Not for a model with a wide feature, which ``score`` looks up in a table.
        """
        if self.wide:
            raise ValueError(f"the weights of {self.wide} are a table; use score()")
        return self._listed_prediction(df, cleaned)

    def _listed_prediction(self, df: DataFrame, cleaned: bool = False) -> Column:
        filled = self.filled(df, cleaned)
        guarded = self.guarded()
        terms = [F.lit(self.intercept)]
        per_level: dict[str, list[tuple[str, float]]] = {c: [] for c in self.listed}
        for f, w in zip(self.features(), self.weights):
            if f.level is None:
                z = standardise(filled[f.column], self.means[f.column], self.scales[f.column])
                terms.append(z * F.lit(w))
            else:
                per_level[f.column].append((f.level, w))
        for c in self.listed:
            value = guarded[c]
            contribution = F.lit(0.0)
            if per_level[c]:
                expr = None
                for level, w in per_level[c]:
                    expr = (F.when if expr is None else expr.when)(value == F.lit(level), F.lit(w))
                contribution = expr.otherwise(F.lit(0.0))
            # The guard must run even when every level of the column has weight 0.
            terms.append(F.when(value.isNotNull(), contribution))
        return balanced_sum(terms)

    def score(self, df: DataFrame) -> DataFrame:
        """One prediction per input row: (key, prediction).

        The weight of a wide feature's value is joined on.  Spark broadcasts the table of
        weights if it is small and otherwise splits the partitions of very common values.
        """
        if not self.wide:
            return df.select(F.col(self.spec.key), self.prediction(df).alias("prediction"))
        rows = df.select(self.spec.key, F.col(self.wide).alias("level"), self._listed_prediction(df).alias("rest"))
        weight = F.col("weight")
        if self.wide not in self.spec.open_text:
            message = F.concat(F.lit(f"unseen level in {self.wide}: '"), F.coalesce("level", F.lit("<null>")), F.lit("'"))
            weight = F.coalesce(weight, F.raise_error(message).cast("double"))
        return rows.join(self.level_weights, "level", "left").select(self.spec.key, (F.col("rest") + weight).alias("prediction"))

    # State as rows ------------------------------------------------------------

    def state_rows(self) -> list[tuple]:
        """(kind, position, column, level, value) rows of the whole fitted state."""
        rows = []
        for i, c in enumerate(self.spec.median_columns):
            rows.append(("median", i, c, None, self.medians.get(c)))
        for i, c in enumerate(self.spec.numeric):
            rows.append(("mean", i + 1, c, None, self.means[c]))
            rows.append(("scale", i + 1, c, None, self.scales[c]))
        dropped = self.dropped_level
        for c in self.listed:
            for rank, level in enumerate(self.levels[c], start=1):
                rows.append(("level", rank, c, level, 1.0 if (c, level) == dropped else 0.0))
        for f, w in zip(self.features(), self.weights):
            rows.append(("weight", f.position, f.column, f.level, w))
        rows.append(("intercept", 0, None, None, self.intercept))
        return rows

    @classmethod
    def from_state_rows(
        cls, rows, spec: ListingSpec = CAR_LISTINGS, wide: str | None = None, level_weights: DataFrame | None = None
    ) -> "PriceModel":
        medians, means, scales = {}, {}, {}
        levels: dict[str, list[tuple[int, str]]] = {c: [] for c in spec.categorical}
        weights: list[tuple[int, float]] = []
        intercept = None
        for kind, position, column, level, value in rows:
            if kind == "median":
                medians[column] = value
            elif kind == "mean":
                means[column] = value
            elif kind == "scale":
                scales[column] = value
            elif kind == "level":
                levels.setdefault(column, []).append((position, level))
            elif kind == "weight":
                weights.append((position, value))
            elif kind == "intercept":
                intercept = value
        missing = [c for c in spec.numeric if c not in means or c not in scales]
        if missing or intercept is None:
            raise ValueError(f"model state is incomplete: missing {missing or 'intercept'}")
        model = cls(
            spec=spec,
            medians=medians,
            means=means,
            scales=scales,
            levels={c: [lv for _, lv in sorted(v)] for c, v in levels.items() if c != wide},
            wide=wide,
            level_weights=level_weights,
        )
        ordered = [w for _, w in sorted(weights)]
        if len(ordered) != len(model.features()):
            raise ValueError("model state has a different number of weights than features")
        return model.with_weights(ordered, intercept)
