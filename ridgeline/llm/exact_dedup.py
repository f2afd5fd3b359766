"""Exact copies of texts, found by a stateful stream that remembers every text it has seen.

The stream reads rows of (digest, doc_id) and keeps one entry per SHA-256 digest in disk-backed
state without expiry: how many rows had it, and the largest id among them, which both
identifies the document that stays and says where its content is.  New documents can be
streamed into the same checkpoint later.  Digests that were hit more than once are then
checked on their full texts.

Copies are counted before the shuffle, so one text with a third of all rows is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.documents import keep_documents, text_digest
from ridgeline.sources.stage import release, scratch_path, stage
from ridgeline.streaming.sinks import BatchTable, file_stream
from ridgeline.streaming.state import disk_backed_state


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_digest().alias("digest"))


def stream_digests(spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str) -> None:
    """Add the ``digest`` and ``doc_id`` rows at ``source_path`` that are new to the state.

    Every batch writes the changed entries to ``output_path``; a replayed batch replaces
    its earlier attempt.
    """
    seen = file_stream(spark, source_path).groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    with disk_backed_state(spark):
        query = (
            seen.writeStream.outputMode("update")
            .foreachBatch(BatchTable(output_path).write)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def read_groups(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest entry of every digest; both values only ever grow."""
    written = BatchTable(output_path).read(spark, "digest string, keep_id bigint, group_size bigint")
    return written.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))


def _check_texts(docs: DataFrame, groups: DataFrame) -> None:
    """Fail if two different texts share a digest that was hit more than once."""
    hits = groups.filter("group_size > 1").select("digest")
    texts = _with_digest(docs).join(hits, "digest", "left_semi").groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    found = texts.agg(F.count(F.lit(1))).first()[0]
    if found != hits.count():
        raise RuntimeError("two different texts have the same SHA-256 digest; their copies can't be told apart")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each document: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when all their bytes are; a null text counts as empty.  Of equal texts
    the one with the largest ``doc_id`` is kept.  Rows that repeat both id and text
    are one document, counted each time in ``group_size``.  A null id loses to any other.
    """
    spark = docs.sparkSession
    digests_path = scratch_path(spark, "digests")
    made = [digests_path]
    _with_digest(docs).select("doc_id", "digest").write.parquet(digests_path)
    output_path, checkpoint_path = scratch_path(spark, "digest-groups"), scratch_path(spark, "digest-state")
    stream_digests(spark, digests_path, output_path, checkpoint_path)
    made += [output_path, checkpoint_path]
    groups = stage(read_groups(spark, output_path), "copy-groups")
    _check_texts(docs, groups)
    digests = stage(spark.read.parquet(digests_path).dropDuplicates(), "document-digests")
    release(spark, made)
    return digests.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, one of each text, with all their columns."""
    return keep_documents(docs, exact_copies(docs).filter("kept"))
