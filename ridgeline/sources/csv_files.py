"""Read CSV export files from storage as ``(file_name, line_no, line)`` rows.

Files are read with Spark's text source, split only at line feeds so that a
carriage return stays part of its line, as in the export-lines table.  Line
numbers are restored without sorting and without putting a file into one task: Spark
reads a file in blocks, and a line's number is its position in its block plus the
lines of the file's earlier blocks.  The table of blocks is joined on file and block,
so a large file is spread over as many keys as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.row_index import with_row_index
from ridgeline.sources.stage import stage


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line of the text files at ``path`` (a folder or a glob)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    # Written once, so that positions are the same each time they are read.
    tagged = stage(tagged, "export-lines")
    blocks = tagged.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # The blocks of one file.
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return tagged.join(stage(blocks, "line-blocks"), ["file_name", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line"
    )


def _kind_of(n_values, n_int, n_dec, n_bool) -> str:
    if n_values == 0:
        return "double"
    if n_int == n_values:
        return "bigint"
    if n_dec == n_values:
        return "double"
    if n_bool == n_values:
        return "boolean"
    return "string"


def read_csv(spark: SparkSession, path: str, schema: dict[str, str] | None = None, order_key: str = "row_id") -> DataFrame:
    """Read headed CSV files into a typed DataFrame, keeping file order in ``order_key``.

    Reading rules are those of ``sources.csv_lines`` (quotes, doubled quotes, the
    missing-value tokens, one trailing carriage return, blank lines skipped, short
    lines padded with nulls).  Every file must start with the same header.  Column
    types are inferred over all files after nulling missing tokens: bigint, then
    double, then boolean, else string; a column with only nulls is double.  Pass
    ``schema`` ({column: type}) to skip the inference pass.  A line with more
    fields than the header or an unclosed quote is an error, as is a value that
    does not fit a given type.  Rows are numbered 0..n-1 in (file, line) order.
    """
    from ridgeline.sources import csv_lines

    lines = read_export_lines(spark, path)
    headers = lines.where(F.col("line_no") == 1).select(csv_lines.line_text(F.col("line")).alias("h")).distinct()
    found = [r["h"] for r in headers.limit(2).collect()]
    if len(found) != 1:
        raise ValueError("CSV files must all start with the same header line")
    columns = [f.strip('"') for f in found[0].split(",")]
    data = lines.where((F.col("line_no") > 1) & (csv_lines.line_text(F.col("line")) != ""))
    text = csv_lines.line_text(F.col("line"))
    split = data.select(
        "file_name",
        "line_no",
        text.rlike(csv_lines.WELL_FORMED_LINE).alias("_ok"),
        csv_lines.split_fields(text).alias("_f"),
    )
    bad = (~F.col("_ok")) | (F.size("_f") > len(columns))
    guarded = F.when(bad, F.raise_error(F.concat(F.lit("malformed CSV line "), F.col("file_name"), F.lit(":"),
                                                 F.col("line_no").cast("string"))))
    cells = split.select(
        "file_name", "line_no", guarded.alias("_guard"),
        *[F.get(F.col("_f"), i).alias(c) for i, c in enumerate(columns)],
    )
    if schema is None:
        row = cells.agg(
            F.max("_guard"),
            *[
                agg
                for i, c in enumerate(columns)
                for agg in (
                    F.count(c).alias(f"n{i}"),
                    F.count_if(F.col(c).rlike(csv_lines.INTEGER_PATTERN)).alias(f"i{i}"),
                    F.count_if(F.col(c).rlike(csv_lines.DECIMAL_PATTERN)).alias(f"d{i}"),
                    F.count_if(F.col(c).isin(*csv_lines.BOOLEAN_VALUES)).alias(f"b{i}"),
                )
            ],
        ).first()
        schema = {c: _kind_of(row[f"n{i}"], row[f"i{i}"], row[f"d{i}"], row[f"b{i}"]) for i, c in enumerate(columns)}
    typed = []
    for c in columns:
        kind = schema.get(c, "string")
        if kind == "string":
            typed.append(F.col(c))
            continue
        value = F.lower(F.col(c)) == F.lit("true") if kind == "boolean" else csv_lines.typed_value(F.col(c), kind)
        message = F.concat(F.lit(f"value of {c} is not {kind}: '"), F.col(c), F.lit("'"))
        typed.append(F.when(F.col(c).isNull() | value.isNotNull(), value).otherwise(F.raise_error(message)).cast(kind).alias(c))
    # The guard sits in a filter so that it runs for every line even when no column needs it.
    checked = cells.where(F.col("_guard").isNull()).select("file_name", "line_no", *typed)
    numbered = with_row_index(checked, ["file_name", "line_no"], name=order_key)
    return numbered.select(order_key, *columns)
