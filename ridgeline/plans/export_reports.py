"""Queries over the raw CSV exports, and the jobs that train and score from CSV files.

The reports take ``(spark, tables_dir)`` with the ``listing_csv_lines`` table; the
file-based jobs take the files' path.  Lines are parsed with the narrow projection
of ``sources.csv_lines``; per-file summaries group by file name with map-side
partial aggregation.  Only header problems and small model state reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.units import ERROR, quantity_status
from ridgeline.operators.dedup import keep_first
from ridgeline.operators.row_index import with_row_index
from ridgeline.plans.jobs import model_for, train_job
from ridgeline.sources import csv_lines
from ridgeline.sources.csv_files import read_export_lines
from ridgeline.sources.model_store import load_model
from ridgeline.sources.predictions import write_positioned
from ridgeline.sources.stage import release, scratch_path, stage
from ridgeline.sources.tables import read_table, table_path
from ridgeline.spec import CAR_LISTINGS, LISTING_COLUMNS

SPEC = CAR_LISTINGS


def _lines(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "listing_csv_lines")


def _classified(spark, tables_dir) -> DataFrame:
    return csv_lines.classify_lines(_lines(spark, tables_dir))


_KEPT_STATUSES = (csv_lines.ROW, csv_lines.FIELD_COUNT, csv_lines.BAD_NUMBER)


def ingest_lines(lines: DataFrame, rows_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed rows and rejected lines as two Parquet tables; returns both, read back.

    Fails before writing when a file's header is not the expected one.
    """
    spark = lines.sparkSession
    csv_lines.check_headers(lines)
    # Parse every line once; both tables are then written from the staged result.
    made: list[str] = []
    classified = stage(csv_lines.classify_lines(lines).where(F.col("status").isin(*_KEPT_STATUSES)), "classified", made)
    csv_lines.typed_rows(classified).write.mode("overwrite").parquet(rows_path)
    csv_lines.quarantine(classified).write.mode("overwrite").parquet(quarantine_path)
    release(spark, made)
    return spark.read.parquet(rows_path), spark.read.parquet(quarantine_path)


def ingest_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listings parsed from the export lines, as written to the listings table."""
    rows, _ = ingest_lines(
        _lines(spark, tables_dir), scratch_path(spark, "ingested-rows"), scratch_path(spark, "quarantine")
    )
    return rows


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines the ingest rejects, with the reason, as written to the side table."""
    _, rejected = ingest_lines(
        _lines(spark, tables_dir), scratch_path(spark, "ingested-rows"), scratch_path(spark, "quarantine")
    )
    return rejected


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines as text fields in file order, with a gapless file_order."""
    text = csv_lines.text_rows(_classified(spark, tables_dir))
    indexed = with_row_index(text, ["file_name", "line_no"], name="file_order")
    return indexed.select("file_name", "line_no", "file_order", *LISTING_COLUMNS)


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column, the type pandas would infer once missing tokens are nulls."""
    return csv_lines.infer_types(_classified(spark, tables_dir))


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, ingested rows, rejections by reason, blank lines, header check."""
    return csv_lines.file_summary(_classified(spark, tables_dir))


def _ingested(spark, tables_dir) -> DataFrame:
    return csv_lines.typed_rows(_classified(spark, tables_dir))


def unit_parse_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested unit text that the training parse rules would reject."""
    rows = _ingested(spark, tables_dir)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                quantity_status(F.col(c), SPEC.units[c]).alias("status"),
            )
            for c in SPEC.units
        ]
    )
    return (
        rows.select("file_name", "line_no", F.explode(cells).alias("cell"))
        .where(F.col("cell.status") == ERROR)
        .select("file_name", "line_no", "cell.column_name", "cell.raw_value")
    )


def unseen_level_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values in the ingested exports that the trained model has never seen.

    The known levels (the dropped one included) are a bounded set already held by
    the model, so they are tested with ``isin`` in a narrow filter after a
    map-side-combined count per value; nothing is joined.
    """
    model = model_for(spark, table_path(tables_dir, "train_listings"), SPEC)[1].model
    rows = _ingested(spark, tables_dir)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SPEC.categorical])
    counted = (
        rows.select(F.explode(cells).alias("cell"))
        .groupBy("cell.column_name", "cell.value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = F.lit(False)
    for c in SPEC.categorical:
        known = known | ((F.col("column_name") == F.lit(c)) & F.coalesce(F.col("value").isin(*model.levels[c]), F.lit(False)))
    return counted.where(~known).select("column_name", "value", "n_rows")


def dedup_ingested_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copy in file order of each listing ingested from the exports."""
    rows = _ingested(spark, tables_dir)
    group_by = [c for c in LISTING_COLUMNS if c != SPEC.label]
    return keep_first(rows, group_by, ["file_name", "line_no"])


# Jobs straight from CSV files ----------------------------------------------------


def row_problem(model) -> Column:
    """Why a typed row cannot be scored by ``model``, or null when it can.

    Unit text the parse rules reject, or a text value that is not a training level
    (null included), names the first such column.
    """
    problem = F.lit(None).cast("string")
    for c in reversed(list(model.spec.categorical)):
        known = F.col(c).isin(*model.levels[c])
        problem = F.when(F.coalesce(~known, F.lit(True)), F.lit(f"unseen {c} level")).otherwise(problem)
    for c in reversed(list(model.spec.units)):
        bad = quantity_status(F.col(c), model.spec.units[c]) == ERROR
        problem = F.when(bad, F.lit(f"unparsable {c}")).otherwise(problem)
    return problem


def _unusable_for_training(spec=SPEC) -> Column:
    """Rows the training job cannot use: unit text it rejects, or a missing text feature."""
    bad = F.lit(False)
    for c, rule in spec.units.items():
        bad = bad | (quantity_status(F.col(c), rule) == ERROR)
    for c in spec.categorical:
        bad = bad | F.col(c).isNull()
    return bad


def train_from_export_files(spark: SparkSession, path: str, model_path: str) -> DataFrame:
    """Train and save the price model on CSV export files, as the original job reads its file.

    Lines are read, typed and quarantined as the ingest does.  Rows whose unit text
    the parse rules reject, or that miss a text feature, are set aside and counted
    instead of stopping the job.  Rows keep file order as their order key.  Returns
    one row: alpha, n_rows, n_set_aside, r2 and mse.
    """
    lines = read_export_lines(spark, path)
    csv_lines.check_headers(lines)
    rows = csv_lines.typed_rows(csv_lines.classify_lines(lines))
    made: list[str] = []  # typed rows are staged, as counting and numbering read them again
    flagged = stage(rows.withColumn("_rejected", _unusable_for_training()), "typed-rows", made)
    set_aside = flagged.where("_rejected").count()
    usable = flagged.where(~F.col("_rejected")).drop("_rejected")
    numbered = with_row_index(usable, ["file_name", "line_no"], name=SPEC.key, made=made)
    result = train_job(spark, numbered.select(SPEC.key, *LISTING_COLUMNS), model_path, SPEC, keep_staged=False)
    release(spark, made)
    r = result.report
    return spark.createDataFrame(
        [(float(r["alpha"]), r["n_rows"], set_aside, r["r2"], r["mse"])],
        "alpha double, n_rows bigint, n_set_aside bigint, r2 double, mse double",
    )


def score_export_files(spark: SparkSession, path: str, model_path: str, output_path: str) -> DataFrame:
    """Score CSV export files with a saved model and write the original predictions file.

    Every ingested row keeps its place: rows the model cannot score (unit text that
    does not parse, a text level it has never seen) get no prediction and say why.
    The predictions file has a ``,0`` header and one ``position,prediction`` line per
    row in file order.  Returns file_name, line_no, prediction, reason.
    """
    model = load_model(spark, model_path, SPEC)
    lines = read_export_lines(spark, path)
    csv_lines.check_headers(lines)
    rows = csv_lines.typed_rows(csv_lines.classify_lines(lines))
    problem = row_problem(model)
    scored = rows.select(
        "file_name",
        "line_no",
        problem.alias("reason"),
        F.when(problem.isNull(), model.prediction(rows)).alias("prediction"),
    )
    scored = stage(scored, "scored-lines")
    made: list[str] = []
    write_positioned(with_row_index(scored, ["file_name", "line_no"], name="position", made=made), output_path)
    release(spark, made)
    return scored.select("file_name", "line_no", "prediction", "reason")
