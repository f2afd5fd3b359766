"""Structured Streaming jobs over the listing feeds.

Every job reads Parquet files as a stream, keeps its progress in a checkpoint
folder and writes through a sink that tolerates replays, so it can be stopped and
restarted any number of times without losing or repeating rows:

* scoring appends to Spark's file sink, whose commit log makes each batch
  visible exactly once;
* the other jobs write per-batch folders with ``BatchTable`` and resolve keys
  when read, or keep one row per key with ``MergedTable``.

Each job runs until the available input is processed, or, given a ``trigger``,
keeps running and returns the started query.  The ``(spark, tables_dir)``
functions at the end run a job to completion over
the given tables (``availableNow``) in fresh folders under the session's shared
checkpoint folder, and return what a reader of the job's output sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.units import ERROR, GAP, quantity_status
from ridgeline.operators.dedup import in_bounded_parts, keep_first
from ridgeline.plans.jobs import model_for
from ridgeline.sources import csv_lines
from ridgeline.sources.model_store import load_model
from ridgeline.sources.stage import release, scratch_path, stage
from ridgeline.sources.tables import table_path
from ridgeline.spec import CAR_LISTINGS, ListingSpec
from ridgeline.streaming.sinks import BatchTable, MergedTable, file_stream
from ridgeline.streaming.state import disk_backed_state

SPEC = CAR_LISTINGS


def _run(writer, checkpoint_path: str, trigger: dict | None = None):
    """Start the query.  Without ``trigger`` it processes everything available and
    returns when done; with one (``{"processingTime": "1 minute"}``) it keeps
    running and the started ``StreamingQuery`` is returned."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(**trigger).start()


# Scoring -------------------------------------------------------------------------


def score_stream(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: ListingSpec = CAR_LISTINGS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Score listings as they arrive with the model saved at ``model_path`` (loaded once)."""
    model = load_model(spark, model_path, spec)
    stream = file_stream(spark, source_path, max_files_per_trigger)
    scored = stream.select(spec.key, "received_at", model.prediction(stream).alias("prediction"))
    return _run(scored.writeStream.format("parquet").option("path", output_path), checkpoint_path, trigger)


# Deduplication -------------------------------------------------------------------


def dedup_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: ListingSpec = CAR_LISTINGS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Keep, per group of copies, the row with the lowest key seen so far.

    The state store holds one running minimum per group; each batch writes the
    groups whose minimum changed, so a late row with a lower key replaces the one
    kept before.
    """
    stream = file_stream(spark, source_path, max_files_per_trigger)
    group_by = spec.dedup_columns(stream.columns, with_label=False)
    table = BatchTable(output_path)
    updates = keep_first(stream, group_by, spec.key)
    with disk_backed_state(spark):
        return _run(updates.writeStream.outputMode("update").foreachBatch(table.write), checkpoint_path, trigger)


def read_dedup(spark: SparkSession, output_path: str, columns: list[str], spec: ListingSpec = CAR_LISTINGS) -> DataFrame:
    """The kept rows: per group, the lowest-key row over all written updates."""
    updates = BatchTable(output_path).read(spark).select(*columns)
    return keep_first(updates, spec.dedup_columns(columns, with_label=False), spec.key)


# CSV ingest ------------------------------------------------------------------------


def ingest_stream(
    spark: SparkSession,
    source_path: str,
    rows_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Parse export lines as they arrive into the listings table and the quarantine.

    Lines are independent, so lines of one file may arrive in any order and in
    different batches.  A batch holding a bad header line fails the stream.
    """
    rows, rejected = BatchTable(rows_path), BatchTable(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        made: list[str] = []
        classified = stage(csv_lines.classify_lines(batch), "classified-lines", made)
        try:
            csv_lines.check_headers(classified)
            rows.write(csv_lines.typed_rows(classified), batch_id)
            rejected.write(csv_lines.quarantine(classified), batch_id)
        finally:
            release(batch.sparkSession, made)

    stream = file_stream(spark, source_path, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write), checkpoint_path, trigger)


# Monitoring --------------------------------------------------------------------------


def hourly_prediction_stream(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: ListingSpec = CAR_LISTINGS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Per batch, partial sums per (posting hour, ad) of scored listings.

    Late rows land in their own hour however late they arrive: there is no
    watermark and no state to expire, and the summary adds the partials up.
    """
    model = load_model(spark, model_path, spec)
    stream = file_stream(spark, source_path, max_files_per_trigger)
    scored = stream.select(
        F.window("listed_at", "1 hour").start.alias("window_start"),
        "ad_id",
        model.prediction(stream).alias("prediction"),
    )
    table = BatchTable(output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = in_bounded_parts(batch, ["window_start", "ad_id"]).groupBy("window_start", "ad_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("total")
        )
        table.write(partial, batch_id)

    return _run(scored.writeStream.foreachBatch(write), checkpoint_path, trigger)


def read_hourly_summary(spark: SparkSession, output_path: str) -> DataFrame:
    partials = in_bounded_parts(BatchTable(output_path).read(spark), ["window_start", "ad_id"])
    per_ad = partials.groupBy("window_start", "ad_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return per_ad.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_listings"),
        F.count(F.lit(1)).alias("n_ads"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_prediction"),
    )


QUALITY_COLUMNS = ("selling_price", "mileage", "engine", "max_power", "torque", "seats")


def quality_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: ListingSpec = CAR_LISTINGS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Running counts of rows, gaps and unparsable unit text per column.

    A global streaming aggregate in complete mode: its state is one row, and each
    batch writes the running totals as a new snapshot.
    """
    stream = file_stream(spark, source_path, max_files_per_trigger)
    # Classify every cell once in a projection; the running aggregate only counts.
    cells = []
    for c in QUALITY_COLUMNS:
        if c in spec.units:
            status = quantity_status(F.col(c), spec.units[c])
        else:
            status = F.when(F.col(c).isNull(), F.lit(GAP)).otherwise(F.lit("value"))
        cells.append(status.alias(c))
    statuses = stream.select(*cells)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in QUALITY_COLUMNS:
        aggs += [F.count_if(F.col(c) == GAP).alias(f"null_{c}"), F.count_if(F.col(c) == ERROR).alias(f"bad_{c}")]
    table = BatchTable(output_path)
    return _run(statuses.agg(*aggs).writeStream.outputMode("complete").foreachBatch(table.write), checkpoint_path, trigger)


def read_quality(spark: SparkSession, output_path: str) -> DataFrame:
    snapshots = BatchTable(output_path).read(spark)
    latest = snapshots.where(F.col("batch_id") == snapshots.agg(F.max("batch_id")).first()[0])
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"null_{c}").cast("bigint").alias("n_null"),
                F.col(f"bad_{c}").cast("bigint").alias("n_unparsable"),
            )
            for c in QUALITY_COLUMNS
        ]
    )
    return latest.select(F.explode(cells).alias("c")).select("c.*")


# Upserts ------------------------------------------------------------------------------


def latest_prediction_stream(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: ListingSpec = CAR_LISTINGS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Merge scored listings into a table keyed by ad_id; the latest posting wins.

    "Latest" is the greatest (listed_at, row_id), a maximum, so the merged table
    does not depend on arrival order, batch sizes or replayed batches.
    """
    model = load_model(spark, model_path, spec)
    stream = file_stream(spark, source_path, max_files_per_trigger)
    scored = stream.select("ad_id", "listed_at", spec.key, model.prediction(stream).alias("prediction"))
    table = MergedTable(output_path, lambda rows: _latest_per_ad(rows, spec.key))
    return _run(scored.writeStream.foreachBatch(table.write), checkpoint_path, trigger)


def _latest_per_ad(df: DataFrame, key: str) -> DataFrame:
    best = F.max(F.struct("listed_at", key, "prediction")).alias("_best")
    return df.groupBy("ad_id").agg(best).select("ad_id", "_best.listed_at", f"_best.{key}", "_best.prediction")


def read_latest_predictions(spark: SparkSession, output_path: str, key: str = "row_id") -> DataFrame:
    table = MergedTable(output_path, lambda rows: _latest_per_ad(rows, key))
    return table.read(spark).select("ad_id", key, "listed_at", "prediction")


# Queries over the tables ----------------------------------------------------------------


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def _model_path(spark: SparkSession, tables_dir: str) -> str:
    return model_for(spark, table_path(tables_dir, "train_listings"), SPEC)[0]


def stream_score_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score listings read as a stream; the sink's committed rows, one per listing."""
    out, ck = _folders(spark, "stream-score")
    score_stream(spark, table_path(tables_dir, "score_listings"), _model_path(spark, tables_dir), out, ck)
    return spark.read.parquet(out)


def stream_dedup_train_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate training listings read as a stream; the kept rows once drained."""
    out, ck = _folders(spark, "stream-dedup")
    source = table_path(tables_dir, "train_listings")
    dedup_stream(spark, source, out, ck)
    return read_dedup(spark, out, spark.read.parquet(source).columns)


def stream_ingest_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest export lines read as a stream; the typed listings table once drained."""
    base = scratch_path(spark, "stream-ingest")
    rows, rejected = f"{base}/rows", f"{base}/quarantine"
    ingest_stream(spark, table_path(tables_dir, "listing_csv_lines"), rows, rejected, f"{base}/checkpoint")
    return BatchTable(rows).read(spark).drop("batch_id")


def stream_hourly_prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-hourly")
    hourly_prediction_stream(spark, table_path(tables_dir, "score_listings"), _model_path(spark, tables_dir), out, ck)
    return read_hourly_summary(spark, out)


def stream_data_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-quality")
    quality_stream(spark, table_path(tables_dir, "score_listings"), out, ck)
    return read_quality(spark, out)


def upsert_latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current prediction per ad, merged from the scored feed; latest posting wins."""
    out, ck = _folders(spark, "latest-predictions")
    latest_prediction_stream(spark, table_path(tables_dir, "score_listings"), _model_path(spark, tables_dir), out, ck)
    return read_latest_predictions(spark, out)

