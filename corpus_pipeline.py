"""From raw documents to training batches.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame; all but the last keep the columns of ``docs``.  ``run`` applies them to the
table ``documents``, writing every result before the next step reads it, so that a lost
executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.documents import unused_name
from ridgeline.llm.exact_dedup import drop_exact_copies
from ridgeline.llm.near_dedup import drop_near_copies
from ridgeline.llm.packing import pack
from ridgeline.llm.personal_data import find_personal_data, redact
from ridgeline.llm.quality import fit_quality, score_quality
from ridgeline.sources.stage import stage
from ridgeline.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the table ``labels``, rejects.

    Null and empty texts are scored too; equal texts, and so repeated rows, share their fate.  Without labels of
    both kinds every document stays.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    score = unused_name(docs, "quality_score")
    return score_quality(docs, model, into=score).filter(F.col(score) >= 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id, and one row of it if it is repeated.

    Null and empty texts are equal.
    """
    return drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of it if it is repeated.

    Null and empty texts are copies of each other.
    """
    return drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters again.

    Every row stays, repeated ones too; null and empty texts stay as they are.
    """
    spans = unused_name(docs, "personal_data")
    redacted = find_personal_data(docs, into=spans).withColumn("text", redact(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.drop(spans)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Arrange the texts in training batches of similar length.

    Every row is packed, repeated ones too; null and empty texts have no tokens.
    """
    return pack(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_copies),
    ("near copies", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents`` after all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
