"""Price models that use more of a listing than the standard one: its variant name, its torque."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.torque import torque_nm, torque_rpm
from ridgeline.plans.jobs import loaded_model, train_job
from ridgeline.sources.model_store import load_model
from ridgeline.sources.stage import scratch_path
from ridgeline.sources.tables import read_table, table_path
from ridgeline.spec import CAR_LISTINGS

# The variant name is one more text feature, compared exactly; the model may not know a new one.
WITH_NAMES = replace(
    CAR_LISTINGS, dropped=("torque",), kept_for_reports=(), categorical=("name", *CAR_LISTINGS.categorical), open_text=("name",)
)
WITH_TORQUE = replace(CAR_LISTINGS, numeric=(*CAR_LISTINGS.numeric, "torque_nm", "torque_rpm"))


def price_with_variant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price for every score listing from a saved model that knows all variant names.

    A name that the training listings don't have gives a null price.
    """
    model = loaded_model(spark, table_path(tables_dir, "train_listings"), WITH_NAMES)
    return model.score(read_table(spark, tables_dir, "score_listings"))


def with_torque(listings: DataFrame) -> DataFrame:
    """The listings with the numbers in their ``torque`` text as two columns.

    Equal texts give equal numbers, so the added columns don't change which listings are copies.
    """
    return listings.withColumns({"torque_nm": torque_nm(F.col("torque")), "torque_rpm": torque_rpm(F.col("torque"))})


def price_with_torque(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price for every score listing from a saved model with torque and engine speed as features."""
    path = scratch_path(spark, "torque-model")
    train_job(spark, with_torque(read_table(spark, tables_dir, "train_listings")), path, WITH_TORQUE, keep_staged=False)
    model = load_model(spark, path)
    score = with_torque(read_table(spark, tables_dir, "score_listings"))
    return score.select(model.spec.key, "torque_nm", "torque_rpm", model.prediction(score).alias("prediction"))
