"""Read torque and engine speed out of free text such as ``11.5@ 4,500(kgm@ rpm)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEWTON_METRES_PER_KGM = 9.80665


def _numbers(text: Column) -> Column:
    """All numbers in the text; commas between digits are ignored, and a minus is no sign."""
    plain = F.regexp_replace(text, "(?<=[0-9]),(?=[0-9])", "")
    return F.transform(F.regexp_extract_all(plain, F.lit("[0-9]+(?:\\.[0-9]+)?"), F.lit(0)), lambda n: n.cast("double"))


def torque_nm(text: Column) -> Column:
    """The first number in newton metres: it counts as kgm if that unit occurs before any Nm.

    Null without a number.
    """
    lower = F.lower(text)
    kgm, nm = F.instr(lower, "kgm"), F.instr(lower, "nm")
    in_kgm = (kgm > 0) & ((nm == 0) | (kgm < nm))
    return F.get(_numbers(text), F.lit(0)) * F.when(in_kgm, NEWTON_METRES_PER_KGM).otherwise(1.0)


def torque_rpm(text: Column) -> Column:
    """The greatest number after the first; null without one."""
    numbers = _numbers(text)
    return F.array_max(F.slice(numbers, F.lit(2), F.greatest(F.size(numbers), F.lit(1))))
