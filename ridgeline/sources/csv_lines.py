"""Read listing CSV exports that arrive as a table of physical lines.

Input rows are ``(file_name, line_no, line)``.  Every line is read on its own, with
JVM-side regular expressions and higher-order functions, so parsing is a narrow
projection: no shuffle, no Python, any partitioning of the lines.

Reading rules, those of a pandas ``read_csv`` with default options:

* one trailing carriage return is not data; a line empty after that is blank;
* line 1 of each file is the header;
* fields split at commas; a field that starts with a double quote runs to its
  closing quote and may hold commas, a doubled quote inside is one quote;
* the usual missing-value tokens (below) become nulls, in every column;
* lines with fewer fields than the header get nulls; a line with more fields or
  with an unclosed quote is rejected (``field_count``); a line whose whole-number
  or decimal column does not parse is rejected (``bad_number``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.spec import LISTING_COLUMNS

# The header line every export file starts with.
EXPORT_HEADER = ",".join(LISTING_COLUMNS)

# Field values read as missing, as pandas' read_csv does by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# One CSV field: quoted (doubled quotes inside), unquoted, or empty.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
WELL_FORMED_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_AT = rf"(?<=^|,)({_FIELD})(?=,|\z)"

# Whole numbers: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal numbers: optional sign, digits with optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_VALUES = ("True", "False", "true", "false", "TRUE", "FALSE")

# Types of the listing columns in the typed table; the rest stay text.
LISTING_TYPES = {"year": "bigint", "selling_price": "bigint", "km_driven": "bigint", "seats": "double"}

ROW, HEADER, BLANK, FIELD_COUNT, BAD_NUMBER = "row", "header", "blank", "field_count", "bad_number"


def line_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """array<string> of the line's fields, unquoted, missing-value tokens as nulls."""
    raw = F.regexp_extract_all(text, F.lit(_FIELD_AT), 1)

    def unquote(f: Column) -> Column:
        inner = F.when(
            f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f)
        return F.when(inner.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(inner)

    return F.transform(raw, unquote)


def typed_value(text: Column, kind: str) -> Column:
    """The text as ``kind`` (bigint or double); null when it does not parse."""
    if kind == "bigint":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if kind == "double":
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return text


def classify_lines(lines: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Each line with its status, its fields as text and as typed values.

    Columns: file_name, line_no, line, text, status (row, header, blank,
    field_count or bad_number), then ``<column>`` text fields and ``<column>_typed``
    values for the typed columns.
    """
    text = line_text(F.col("line"))
    # The regular expressions run inside a generator: a later filter on the status
    # cannot be pushed below it, so each line is split once, not once per use.
    parsed = F.struct(
        text.alias("text"),
        text.rlike(WELL_FORMED_LINE).alias("_well_formed"),
        split_fields(text).alias("_fields"),
    )
    n = len(columns)
    base = lines.select("file_name", "line_no", "line", F.inline(F.array(parsed)))
    cells = [F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(columns)]
    with_cells = base.select("*", F.size("_fields").alias("_n_fields"), *cells)
    typed = {c: typed_value(F.col(c), k) for c, k in LISTING_TYPES.items() if c in columns}
    bad_number = F.lit(False)
    for c, v in typed.items():
        bad_number = bad_number | (F.col(c).isNotNull() & v.isNull())
    status = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("text") == "", F.lit(BLANK))
        .when(~F.col("_well_formed") | (F.col("_n_fields") > n), F.lit(FIELD_COUNT))
        .when(bad_number, F.lit(BAD_NUMBER))
        .otherwise(F.lit(ROW))
    )
    return with_cells.select(
        "file_name",
        "line_no",
        "line",
        "text",
        status.alias("status"),
        *columns,
        *[v.alias(f"{c}_typed") for c, v in typed.items()],
    )


def typed_rows(classified: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Ingested rows: file_name, line_no and the listing columns with their types."""
    return classified.where(F.col("status") == ROW).select(
        "file_name",
        "line_no",
        *[F.col(f"{c}_typed").alias(c) if c in LISTING_TYPES else F.col(c) for c in columns],
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected data lines with the reason: file_name, line_no, line, reason."""
    return classified.where(F.col("status").isin(FIELD_COUNT, BAD_NUMBER)).select(
        "file_name", "line_no", F.col("text").alias("line"), F.col("status").alias("reason")
    )


def text_rows(classified: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Data lines as text fields: every line but the header, blanks and field_count lines."""
    return classified.where(F.col("status").isin(ROW, BAD_NUMBER)).select("file_name", "line_no", *columns)


def header_problems(lines: DataFrame, limit: int = 10) -> list[str]:
    """Files whose line 1 is not the expected header (at most ``limit`` of them)."""
    bad = lines.where((F.col("line_no") == 1) & (line_text(F.col("line")) != F.lit(EXPORT_HEADER)))
    return [r["file_name"] for r in bad.select("file_name").limit(limit).collect()]


def check_headers(lines: DataFrame) -> None:
    """Fail when any file's header differs from the 13 expected names."""
    bad = header_problems(lines)
    if bad:
        raise ValueError(f"export files with an unexpected header: {', '.join(bad)}")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, ingested rows, rejected lines by reason, blank lines, header check."""
    status = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(status == ROW).alias("n_rows"),
        F.count_if(status == FIELD_COUNT).alias("n_field_count"),
        F.count_if(status == BAD_NUMBER).alias("n_bad_number"),
        F.count_if(status == BLANK).alias("n_blank"),
        F.coalesce(F.max(F.when(status == HEADER, F.col("text") == F.lit(EXPORT_HEADER))), F.lit(False)).alias(
            "header_ok"
        ),
    )


def infer_types(classified: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Per file and column: the narrowest of bigint, double, boolean, string.

    A column with only nulls is double, as pandas makes it; so are all columns of a
    file without data lines.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])
    ).alias("cell")
    is_data = F.col("status").isin(ROW, BAD_NUMBER).alias("is_data")
    long = classified.select("file_name", is_data, cells).select("file_name", "is_data", "cell.column_name", "cell.v")
    v = F.when(F.col("is_data"), F.col("v"))
    agg = long.groupBy("file_name", "column_name").agg(
        F.count_if(F.col("is_data") & v.isNull()).alias("n_null"),
        F.count(v).alias("n_values"),
        F.count_if(v.rlike(INTEGER_PATTERN)).alias("n_int"),
        F.count_if(v.rlike(DECIMAL_PATTERN)).alias("n_dec"),
        F.count_if(v.isin(*BOOLEAN_VALUES)).alias("n_bool"),
    )
    n = F.col("n_values")
    kind = (
        F.when(n == 0, F.lit("double"))
        .when(F.col("n_int") == n, F.lit("bigint"))
        .when(F.col("n_dec") == n, F.lit("double"))
        .when(F.col("n_bool") == n, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return agg.select("file_name", "column_name", kind.alias("inferred_type"), "n_null")
