"""Description of a listings table and of the price model trained on it.

A ``ListingSpec`` names the roles of the columns: the order key that decides which
of two equal rows is "first", the label, columns dropped before fitting, columns
parsed out of unit-suffixed text, numeric and text features, and the ridge penalty.
``CAR_LISTINGS`` is the preset for the used-car listing tables.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class UnitRule:
    """How to read a number out of unit-suffixed text.

    ``strip_sets`` are applied in turn, each removing every trailing character that
    belongs to the set (a character set, not a suffix).  ``empty_is_null`` makes an
    empty remainder a gap instead of an error.
    """

    strip_sets: tuple[str, ...]
    empty_is_null: bool = False


# Unit rules of the car listings: the characters removed from the end of the text.
MILEAGE_RULE = UnitRule(strip_sets=(" kmpl", " km/kg"))
ENGINE_RULE = UnitRule(strip_sets=(" CC",))
MAX_POWER_RULE = UnitRule(strip_sets=(" bhp", "bhp"), empty_is_null=True)


@dataclass(frozen=True)
class ListingSpec:
    key: str = "row_id"
    label: str = "selling_price"
    # Columns that are neither compared when deduplicating nor used as features.
    passthrough: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ("name", "torque")
    # Dropped columns that reports still read from the deduplicated rows (the
    # variant name, for the wide fit); the other dropped columns are not staged.
    kept_for_reports: tuple[str, ...] = ("name",)
    units: dict[str, UnitRule] = field(
        default_factory=lambda: {
            "mileage": MILEAGE_RULE,
            "engine": ENGINE_RULE,
            "max_power": MAX_POWER_RULE,
        }
    )
    numeric: tuple[str, ...] = ("year", "km_driven", "mileage", "engine", "max_power", "seats")
    categorical: tuple[str, ...] = ("fuel", "seller_type", "transmission", "owner")
    integer: tuple[str, ...] = ("engine", "seats")
    alpha: float = 506.0
    # Levels of a text feature that are kept as indicators.  One text feature may have more;
    # its weights are a table beside the model.
    max_levels: int = 1000
    # Text features in which a value unknown to the model gives a null prediction instead of an error.
    open_text: tuple[str, ...] = ()

    @property
    def median_columns(self) -> tuple[str, ...]:
        """Columns whose exact median is fitted: the label, then the numeric features."""
        return (self.label,) + tuple(self.numeric)

    @classmethod
    def for_table(cls, df, **settings) -> "ListingSpec":
        """A spec whose numeric and text features are routed by the column types of ``df``.

        Every column that is not the key, the label, passed through or dropped is a
        feature: text columns are encoded, the others (and unit columns) scaled.
        """
        from ridgeline.operators.features import columns_by_type

        base = cls(**settings)
        exclude = {base.key, base.label, *base.passthrough, *base.dropped}
        numeric, text = columns_by_type(df, exclude=exclude, parsed=tuple(base.units))
        return cls(**{**settings, "numeric": tuple(numeric), "categorical": tuple(text)})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ListingSpec":
        values = {k: tuple(v) if isinstance(v, list) else v for k, v in json.loads(text).items()}
        rules = {c: UnitRule(tuple(r["strip_sets"]), r["empty_is_null"]) for c, r in values["units"].items()}
        return cls(**{**values, "units": rules})

    def dedup_columns(self, columns: list[str], with_label: bool) -> list[str]:
        """Columns compared when deciding that two rows are copies, in table order."""
        skip = {self.key, *self.passthrough}
        if not with_label:
            skip.add(self.label)
        return [c for c in columns if c not in skip]


CAR_LISTINGS = ListingSpec()

# Columns of the score feed that describe the posting, not the car.
SCORE_FEED_COLUMNS = ("ad_id", "listed_at", "received_at")

# The thirteen listing columns, in the order of the export header.
LISTING_COLUMNS = (
    "name",
    "year",
    "selling_price",
    "km_driven",
    "fuel",
    "seller_type",
    "transmission",
    "owner",
    "mileage",
    "engine",
    "max_power",
    "torque",
    "seats",
)
