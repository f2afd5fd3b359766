"""Near copies by weighted MinHash (BagMinHash) over word shingles.

A text is the multiset of its five-word shingles, and two texts are near copies when their
weighted Jaccard similarity is 0.8 or more.

1. **Signatures.**  A shingle that occurs w times stands for the weights from 0 to w.  Cut
   into doubling steps (0-1, 1-2, 2-4, 4-8, ...), each step carries a Poisson process of
   points that depends on the shingle alone: a time, a register and a weight.  A register
   takes the earliest point whose weight is within w.  Two texts agree in a register with
   exactly the probability of their weighted Jaccard similarity.  Points are only made up
   to the time by which all registers are full, so long texts cost little more than short.
2. **Bands.**  Equal runs of registers put texts into a common bucket.  At a similarity of
   0.8, fewer than one pair in 20,000 shares no bucket.
3. **Verified links.**  Every member of a bucket is compared with its first member on the
   exact multisets.  Where a bucket is left in several groups, the members outside its
   largest group are compared with other members of that group, twice.  A bucket of near
   copies is never expanded into pairs.
4. **The rest.**  Texts that share a bucket and are still apart mostly share a frequent passage.
   Two of them can only be similar enough if they also share one of their rarest shingles,
   a fifth of each text.  All pairs that do and aren't connected are compared.
5. **Groups** are the connected components of the links.

Exact copies are collapsed first and take no part in steps 2 to 5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.blocks import mix, text_blocks, text_bytes
from ridgeline.llm.components import components, joined_components
from ridgeline.llm.documents import keep_documents, text_digest
from ridgeline.llm.words import shingle_counts
from ridgeline.sources.stage import release, stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 26, 5
_ROWS_PER_TASK = 10_000  # texts; tables of ids need no more tasks, whatever the number of shuffle partitions


def _uniform(x: np.ndarray) -> np.ndarray:
    """Values above 0 and up to 1 from scrambled 64-bit values."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(
    owners: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_texts: int, registers: int = BANDS * BAND_ROWS
) -> np.ndarray:
    """Earliest time per text (row) and register; infinite for a text without shingles."""
    times = np.full((n_texts, registers), np.inf)
    flat = times.ravel()
    weights = np.bincount(owners, counts, n_texts)
    limit = (np.log(registers) + 4) / np.maximum(weights, 1)
    waiting = weights > 0
    while waiting.any():
        # One entry for each doubling step of weight that a shingle reaches.
        chosen = np.flatnonzero(waiting[owners])
        text, weight = owners[chosen], counts[chosen].astype(float)
        seed, low = mix(shingles[chosen]), np.zeros(len(chosen))
        while len(text):
            width = np.maximum(low, 1.0)
            _scatter_points(flat, registers, text, seed, weight, low, width, limit[text])
            low = low + width
            more = weight > low
            text, weight, seed, low = text[more], weight[more], mix(seed[more] + np.uint64(1)), low[more]
        waiting &= np.isinf(times).any(axis=1)
        limit = limit * 2
    return times


def _scatter_points(flat, registers, text, seed, weight, low, width, limit) -> None:
    """Run the Poisson process of each entry up to its limit and keep the earliest time per register."""
    time = np.zeros(len(text))
    while len(text):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(seed)) / (width * registers)
        on = time <= limit
        text, seed, weight, low, width, limit, time = (
            a[on] for a in (text, seed, weight, low, width, limit, time)
        )
        draw = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        register = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
        within = low + width * _uniform(draw & np.uint64(0xFFFFFFFF00000000)) <= weight
        np.minimum.at(flat, text[within] * registers + register[within].astype(np.int64), time[within])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, data, bounds in text_blocks(batches):
        n = block.num_rows
        owners, shingles, counts = shingle_counts(data, bounds, SHINGLE_WORDS)
        values = signatures(owners, shingles, counts, n).view(np.uint64).reshape(n, BANDS, BAND_ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
        for k in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + values[:, :, k])
        some = np.bincount(owners, minlength=n) > 0
        offsets = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))]).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text"), bands], ["doc_id", "text", "bands"]
        )


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of each pair of texts."""
    n = len(left)
    sides = [shingle_counts(*text_bytes(column), SHINGLE_WORDS) for column in (left, right)]
    keys, counts = zip(
        *(((owners.astype(np.uint64) << np.uint64(48)) | shingles, c) for owners, shingles, c in sides), strict=True
    )
    common, at_left, at_right = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.minimum(counts[0][at_left], counts[1][at_right])
    shared = np.bincount((common >> np.uint64(48)).astype(np.int64), shared, n)
    total = sum(np.bincount(owners, c, n) for owners, _, c in sides)
    return shared / np.maximum(total - shared, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pairs, _, _ in text_blocks(batches, "text"):
        close = similarities(pairs.column("text"), pairs.column("other_text")) >= MIN_SIMILARITY
        yield pairs.select(["node", "other"]).filter(pa.array(close))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``node``, ``other``) of ``texts`` that are similar enough."""
    others = texts.select(F.col("node").alias("other"), F.col("text").alias("other_text"))
    return pairs.join(texts, "node").join(others, "other").mapInArrow(_verify, "node bigint, other bigint")


def _first_member_pairs(members: DataFrame, tasks: int, made: list[str]) -> DataFrame:
    firsts = members.groupBy("bucket").agg(F.min("node").alias("other")).coalesce(tasks)
    return members.join(stage(firsts, "first-members", made), "bucket").filter("node <> other").select(
        "node", "other"
    ).distinct()


def _mixed_buckets(members: DataFrame, groups: DataFrame, turn: int, tasks: int, made: list[str]) -> DataFrame:
    """Members of buckets with several groups, their group, the largest group and one member of it."""
    labelled = members.join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    labelled = stage(labelled, "bucket-members", made)
    spot = F.xxhash64("node", "bucket", F.lit(turn))
    sizes = labelled.groupBy("bucket", "component").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("node", spot).alias("centre")
    )
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component", "centre")).alias("most"), F.count(F.lit(1)).alias("n_groups")
    )
    largest = largest.filter("n_groups > 1").select("bucket", F.col("most.component").alias("largest"), "most.centre")
    return stage(labelled.join(stage(largest.coalesce(tasks), "mixed-buckets", made), "bucket").coalesce(tasks), "mixed-members", made)


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, data, bounds in text_blocks(batches):
        owners, shingles, counts = shingle_counts(data, bounds, SHINGLE_WORDS)
        nodes, groups = (block.column(c).take(pa.array(owners)) for c in ("node", "component"))
        total = np.bincount(owners, counts, block.num_rows)[owners]
        yield pa.RecordBatch.from_arrays(
            [nodes, groups, pa.array(shingles.astype(np.int64)), pa.array(counts), pa.array(total.astype(np.int64))],
            ["node", "component", "shingle", "n", "total"],
        )


def _pairs_with_rare_shingles(mixed: DataFrame, texts: DataFrame, made: list[str]) -> DataFrame:
    """Pairs of unconnected texts of ``mixed`` that share one of their rarest shingles.

    Similar texts share at least 0.8 of each one's shingles.  With all shingles in one order, rarest first,
    they then share one of the first fifth (and one more) of both.
    """
    listed = texts.join(mixed.select("node", "component").distinct(), "node").mapInArrow(
        _list_shingles, "node bigint, component bigint, shingle bigint, n bigint, total bigint"
    )
    listed = stage(listed, "shingles", made)
    shared = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_texts")).filter("n_texts > 1")
    ranked = listed.join(stage(shared, "shared-shingles", made), "shingle", "left")
    # One text's shingles, rarest first.
    rarest = Window.partitionBy("node").orderBy(F.coalesce("n_texts", F.lit(1)), "shingle")
    before = F.coalesce(F.sum("n").over(rarest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    needed = F.ceil(F.col("total") * MIN_SIMILARITY - 1e-6)
    rare = ranked.withColumn("before", before).filter((F.col("before") <= F.col("total") - needed) & (F.col("n_texts") > 1))
    rare = rare.select("shingle", "node", "component", "total", (F.col("total") - F.col("before")).alias("rest"))
    rare = stage(rare, "rare-shingles", made)
    others = rare.withColumnsRenamed({c: f"other_{c}" for c in ("component", "total", "rest")})
    pairs = rare.join(others.withColumnRenamed("node", "other"), "shingle").filter("node > other")
    # From their first common shingle on, both texts must still have as many as they need to share.
    share = MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    enough = F.least("rest", "other_rest") >= (F.col("total") + F.col("other_total")) * share - 1e-6
    pairs = pairs.filter(enough & (F.col("component") != F.col("other_component")))
    return pairs.select("node", "other").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    The rows of a group are near copies of each other, directly or through others.  One of
    them is kept, the one with the smallest ``doc_id``, which is the ``keep_id`` of all.
    ``digest`` is the SHA-256 of the text.  A null text counts as empty.  Texts without words
    are near copies only of equal ones.  A null id loses to any other.
    """
    spark = docs.sparkSession
    made: list[str] = []
    text = F.coalesce("text", F.lit("")).alias("text")
    signed = docs.select("doc_id", text).mapInArrow(_sign, "doc_id bigint, text string, bands array<bigint>")
    # Numbers written with the rows stay the same however often the rows are read.
    signed = signed.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_digest().alias("digest"), "bands", "text"
    )
    signed = stage(signed, "signatures", made)
    tasks = signed.count() // _ROWS_PER_TASK + 1
    equal = signed.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    equal = stage(equal.filter("n > 1").select("digest", "first").coalesce(tasks), "equal-texts", made)
    rows = signed.select("row", "doc_id", "digest").join(equal, "digest", "left")
    rows = rows.select("row", "doc_id", "digest", F.coalesce("first", "row").alias("node"))
    rows = stage(rows.coalesce(tasks), "text-numbers", made)

    copies = rows.filter("row <> node").select("row")
    buckets = signed.select("row", "bands").join(copies, "row", "left_anti")
    members = stage(buckets.select(F.col("row").alias("node"), F.explode("bands").alias("bucket")), "bands", made)
    shared = stage(members.groupBy("bucket").count().filter("count > 1").select("bucket").coalesce(tasks), "shared-buckets", made)
    members = stage(members.join(shared, "bucket").coalesce(tasks), "shared-bands", made)
    texts = signed.select(F.col("row").alias("node"), "text").join(members.select("node").distinct(), "node")
    texts = stage(texts, "candidate-texts", made)

    links = stage(_verified(_first_member_pairs(members, tasks, made), texts), "links", made)
    groups = components(links, made)
    for turn in range(2):
        mixed = _mixed_buckets(members, groups, turn, tasks, made)
        pairs = mixed.filter("component <> largest").select("node", F.col("centre").alias("other")).distinct()
        groups = joined_components(groups, stage(_verified(pairs, texts), "more-links", made), made)
    mixed = _mixed_buckets(members, groups, 2, tasks, made)
    pairs = _pairs_with_rare_shingles(mixed, texts, made)
    groups = joined_components(groups, stage(_verified(pairs, texts), "last-links", made), made)

    grouped = rows.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    grouped = stage(grouped.select("row", "doc_id", "digest", "group"), "grouped-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    chosen = grouped.groupBy("group").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    chosen = stage(chosen.select("group", "first.row", "first.doc_id", "group_size"), "group-choices")
    chosen = chosen.withColumnsRenamed({"row": "kept_row", "doc_id": "keep_id"})
    release(spark, made)
    return grouped.join(chosen, "group").select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_copies`` keeps, with all their columns."""
    return keep_documents(docs, near_copies(docs).filter("kept"))
