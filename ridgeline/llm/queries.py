"""Corpus reports: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.bpe import configured_vocabulary, decode_ids, encode_texts
from ridgeline.llm.decontamination import find_contamination
from ridgeline.llm.exact_dedup import exact_copies
from ridgeline.llm.language import fit_languages, predict_language
from ridgeline.llm.near_dedup import near_copies
from ridgeline.llm.packing import pack
from ridgeline.llm.personal_data import BASE_KINDS, find_personal_data, spans_text
from ridgeline.llm.quality import fit_quality, score_quality
from ridgeline.llm.repeated_passages import remove_repeated_passages
from ridgeline.llm.whitening import whiten, whole_steps
from ridgeline.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """A fold number from 0 on, by the checksum of the id written out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(_fold(4) != 2))
    found = predict_language(docs, model, carry=["doc_id"])
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two of three folds of the labels."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").filter(_fold(3) != 1)
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = score_quality(docs, model, carry=["doc_id"])
    return scored.select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    copies = exact_copies(read(spark, tables_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and all positions."""
    found = find_personal_data(read(spark, tables_dir, "documents")).select("doc_id", "personal_data")
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(spans).alias("spans")
    )


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the group of near copies it is in, named by the one that stays."""
    copies = near_copies(read(spark, tables_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as padded training batches."""
    return pack(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again."""
    vocabulary = configured_vocabulary(tokenizer_dir)
    encoded = encode_texts(read(spark, tables_dir, "documents"), vocabulary, carry=["doc_id"])
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    left = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in up to 32 uncorrelated components, a row for each.

    ``deviation`` is null where it exceeds a bigint, from about a hundred million vectors on.
    """
    vector = whole_steps(F.col("embedding"), steps=64, offset=1_000_000)
    found = whiten(read(spark, tables_dir, "embeddings").select("vec_id", vector.alias("vector")), components=32)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return found.select("vec_id", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
