"""Numbers out of unit-suffixed text, as JVM-side column expressions.

``'23.4 kmpl'`` becomes ``23.4``: every trailing character of a strip set is removed
(a set of characters, as Python's ``str.rstrip`` does, not a suffix), one set after
the other, and the rest must be a plain decimal number.  Units are never converted.
``'nan'`` in any case is a gap.  Any other text is an error for the whole job, or a
null when the caller asks for ``errors="null"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.spec import UnitRule

# A plain decimal number: optional leading spaces and sign, digits with an optional
# point and fraction.  Exponents, underscores, hex and 'inf' are not accepted.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Python's float() reads these as NaN; they count as a gap.
NAN_PATTERN = r"^ *[+-]?[nN][aA][nN]\z"

VALUE, GAP, ERROR = "value", "null", "error"


def strip_units(col: Column, rule: UnitRule) -> Column:
    """Remove the rule's trailing characters, set after set."""
    out = col
    for chars in rule.strip_sets:
        out = F.rtrim(out, F.lit(chars))
    return out


def quantity_status(col: Column, rule: UnitRule) -> Column:
    """'value', 'null' (a gap) or 'error' for each text value under ``rule``."""
    rest = strip_units(col, rule)
    status = (
        F.when(col.isNull(), F.lit(GAP))
        .when(rest.rlike(NAN_PATTERN), F.lit(GAP))
        .when(rest.rlike(DECIMAL_PATTERN), F.lit(VALUE))
    )
    if rule.empty_is_null:
        status = status.when(rest == F.lit(""), F.lit(GAP))
    return status.otherwise(F.lit(ERROR))


def parse_quantity(col: Column, rule: UnitRule, name: str, errors: str = "raise") -> Column:
    """The number in ``col`` as a double under ``rule``.

    ``errors="raise"`` fails the job on text the rule rejects, naming the column and
    the value; ``errors="null"`` turns it into a null instead.
    """
    if errors not in ("raise", "null"):
        raise ValueError(f"errors must be 'raise' or 'null', not {errors!r}")
    rest = strip_units(col, rule)
    parsed = (
        F.when(col.isNull(), F.lit(None).cast("double"))
        .when(rest.rlike(NAN_PATTERN), F.lit(None).cast("double"))
        .when(rest.rlike(DECIMAL_PATTERN), F.ltrim(rest).cast("double"))
    )
    if rule.empty_is_null:
        parsed = parsed.when(rest == F.lit(""), F.lit(None).cast("double"))
    if errors == "null":
        return parsed.otherwise(F.lit(None).cast("double"))
    message = F.concat(F.lit(f"cannot parse {name} value '"), col, F.lit("'"))
    return parsed.otherwise(F.raise_error(message).cast("double"))


def parse_units(df, spec, errors: str = "raise"):
    """Replace every unit column of ``spec`` that ``df`` has by its parsed double."""
    out = df
    for name, rule in spec.units.items():
        if name in df.columns:
            out = out.withColumn(name, parse_quantity(F.col(name), rule, name, errors))
    return out
