"""The two jobs of the price model: train and save, load and score.

``train_job`` fits on raw training listings and writes the complete state as one
model version.  ``score_job`` loads the newest complete state (it never fits) and
writes one prediction per input row as a CSV folder.  ``model_for`` keeps one saved
model per training table and session, so several reports over the same table
share a single training run instead of refitting.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.model import PriceModel
from ridgeline.plans.training import TrainResult, train
from ridgeline.sources.model_store import load_model, save_model
from ridgeline.sources.predictions import write_predictions_csv
from ridgeline.sources.stage import checkpoint_root
from ridgeline.spec import CAR_LISTINGS, ListingSpec


def train_job(
    spark: SparkSession, rows: DataFrame, model_path: str, spec: ListingSpec | None = None, keep_staged: bool = True
) -> TrainResult:
    """Fit, save the complete state under ``model_path`` and return the result.

    Without ``spec``, every column of ``rows`` that the preset doesn't drop is a feature:
    text is encoded, the rest scaled.  With ``keep_staged=False`` the staged training rows
    are removed once the model is saved (the result's ``base`` and ``clean`` can then no
    longer be read).
    """
    result = train(rows, spec or ListingSpec.for_table(rows))
    save_model(spark, result.model, model_path)
    if not keep_staged:
        result.release()
    return result


def score_job(
    spark: SparkSession, rows: DataFrame, model_path: str, output_path: str, spec: ListingSpec | None = None
) -> str:
    """Score ``rows`` with the saved model, by its own spec unless one is given; returns the folder of predictions."""
    model = load_model(spark, model_path, spec)
    return write_predictions_csv(model.score(rows), output_path, key=model.spec.key)


_TRAINED: dict[str, TrainResult] = {}


def _table_key(spark: SparkSession, path: str, spec: ListingSpec) -> str:
    """Changes with the spec and with path, size or time of any file of the table."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)  # contents aren't read
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{path}|{found[0]}|{found[1]}|{spec!r}".encode()).hexdigest()[:16]


def model_for(spark: SparkSession, table_path: str, spec: ListingSpec = CAR_LISTINGS) -> tuple[str, TrainResult]:
    """Path of the saved model trained on the Parquet table at ``table_path``.

    Trains and saves on first use in this session; later calls reuse the result.
    """
    key = _table_key(spark, table_path, spec)
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for models")
    model_path = f"{root.rstrip('/')}/ridgeline/models/{key}"
    cache_key = f"{spark.sparkContext.applicationId}|{key}"
    if cache_key not in _TRAINED:
        _TRAINED[cache_key] = train_job(spark, spark.read.parquet(table_path), model_path, spec)
    return model_path, _TRAINED[cache_key]


def forget_trained_models() -> None:
    """Drop the in-session memory of trained models, so the next use trains again."""
    _TRAINED.clear()


def loaded_model(spark: SparkSession, table_path: str, spec: ListingSpec = CAR_LISTINGS) -> PriceModel:
    """The model trained on ``table_path``, read back from its saved state."""
    path, _ = model_for(spark, table_path, spec)
    return load_model(spark, path, spec)
