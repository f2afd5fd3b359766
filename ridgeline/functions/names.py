"""Compare names however they were typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain(name: str | None) -> str | None:
    """The name without differences in case, in how accents are encoded, and in white space."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", " ".join(name.split())).casefold())


def plain_name(name: Column) -> Column:
    """``plain`` for a column; Spark has no function for Unicode forms."""

    @F.pandas_udf("string")
    def convert(names: pd.Series) -> pd.Series:
        return names.map(plain, na_action="ignore")

    return convert(name)
