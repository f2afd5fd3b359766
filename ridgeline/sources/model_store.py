"""Save and load the fitted model as one small table.

Layout: ``(kind, position, column, level, value)`` with kind one of median, mean,
scale, level, weight or intercept.  Every save writes a new version folder
``model-<nanoseconds>-<id>`` in one Spark job; the output committer writes ``_SUCCESS``
only after all rows are in place, and the loader reads the newest version that
has it.  A save that stops midway is therefore never read, and an earlier model
stays readable until a complete new one exists.  The column ``kind`` carries the
model's spec as metadata, so a saved model says itself which columns it reads.

A model with a wide text feature has a second table, the weight of each of its levels.  It is
written first, in a folder of its own that the state then names, so both appear at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.model import PriceModel
from ridgeline.sources.files import new_version, newest_complete
from ridgeline.spec import ListingSpec

STATE_SCHEMA = "kind string, position int, column string, level string, value double"


def state_frame(spark: SparkSession, model: PriceModel) -> DataFrame:
    return spark.createDataFrame(model.state_rows(), STATE_SCHEMA)


def save_model(spark: SparkSession, model: PriceModel, path: str) -> str:
    """Write the whole state as a new version under ``path``; returns the version folder."""
    about = {"spec": model.spec.to_json()}
    if model.wide:
        levels = new_version(path, "levels")
        model.level_weights.write.parquet(levels)
        about |= {"wide": model.wide, "levels": levels.rsplit("/", 1)[1]}
    version = new_version(path, "model")
    described = state_frame(spark, model).withMetadata("kind", about)
    described.coalesce(1).write.parquet(version)
    return version


def latest_version(spark: SparkSession, path: str) -> str:
    return newest_complete(spark, path, "model")


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The state table of the newest complete model under ``path``."""
    return spark.read.schema(STATE_SCHEMA).parquet(latest_version(spark, path))


def load_model(spark: SparkSession, path: str, spec: ListingSpec | None = None) -> PriceModel:
    """The newest complete model under ``path``, with the spec saved in it unless one is given."""
    state = spark.read.parquet(latest_version(spark, path))
    about = state.schema["kind"].metadata
    spec = spec or ListingSpec.from_json(about["spec"])
    rows = state.select("kind", "position", "column", "level", "value").collect()
    levels = spark.read.parquet(f"{path.rstrip('/')}/{about['levels']}") if "levels" in about else None
    return PriceModel.from_state_rows([tuple(r) for r in rows], spec, about.get("wide"), levels)
