"""Identify documents by id and text, since either may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digest() -> Column:
    """SHA-256 of the column ``text`` in UTF-8; a null text counts as empty."""
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front for as long as ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text ``digest`` are in ``kept``, each once.

    Of rows with the same id and text but other values elsewhere, the one with the lowest hash of
    all its columns (but for maps, which have no hash) stays.
    """
    key = unused_name(docs, "document")
    # Structs compare null ids as equal, which a plain join would drop.
    chosen = kept.select(F.struct("doc_id", "digest").alias(key))
    keyed = docs.withColumn(key, F.struct("doc_id", text_digest().alias("digest"))).join(chosen, key, "left_semi")
    hashed = [f"`{field.name}`" for field in docs.schema if "map<" not in field.dataType.simpleString()]
    row = F.struct(*[f"`{c}`" for c in docs.columns])
    return keyed.groupBy(key).agg(F.min_by(row, F.xxhash64(*hashed)).alias("row")).select("row.*")


def hash_sample(value: Column, share: float) -> Column:
    """True for about ``share`` of all distinct values, always the same ones, however small the share."""
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(value) < F.lit(int(share * 2**64) - 2**63)
